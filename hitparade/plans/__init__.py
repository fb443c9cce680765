"""Whole jobs over a data folder, and where they write their tables."""
