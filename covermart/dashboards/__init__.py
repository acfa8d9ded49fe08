"""Aggregate tables for the dashboard pages."""
