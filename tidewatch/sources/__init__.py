"""Readers and writers for input feeds, text lines, topics and output tables."""
