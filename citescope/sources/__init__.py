"""Readers for input tables and writers for published tables."""
