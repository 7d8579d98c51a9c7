"""Readers and writers for the raw tables."""
