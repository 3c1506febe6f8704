"""Readers and writers for the input datasets and report tables."""
