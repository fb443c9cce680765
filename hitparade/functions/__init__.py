"""Column expressions: title cleaning, word splitting and the line grammar."""
