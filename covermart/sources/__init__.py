"""Declared schemas and readers for the eleven source tables."""
