"""Readers and line parsers for tables, message streams and text files."""
