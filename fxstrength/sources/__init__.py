"""Readers and writers: bar lines, reference tables and the CSV/text files."""
