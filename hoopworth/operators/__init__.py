"""Reusable DataFrame transformations, independent of where the data is stored."""
