"""Readers and writers for the rental tables."""
