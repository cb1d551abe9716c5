"""Readers of the weather tables, of delivered text lines, and writers of results."""
