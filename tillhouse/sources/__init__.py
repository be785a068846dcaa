"""Readers and writers for input datasets, drop files, stored tables and Markdown documents."""
