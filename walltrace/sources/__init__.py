"""Readers and writers of the accounting tables, and the log-line parsers."""
