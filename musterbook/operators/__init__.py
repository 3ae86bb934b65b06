"""Reusable DataFrame transformations. Nothing in this package reads input files."""
