"""DataFrame-to-DataFrame operators over chart entries and lines."""
