"""Readers for the raw tables and for the feeds' source files and responses."""
