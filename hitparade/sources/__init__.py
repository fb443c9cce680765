"""Readers for chart tables and delivered text files."""
