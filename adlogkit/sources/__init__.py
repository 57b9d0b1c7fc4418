"""Readers and writers: stored tables, text lines, files, JDBC."""
