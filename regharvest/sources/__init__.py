"""Readers of the input tables and their checks."""
