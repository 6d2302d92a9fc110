"""Reusable DataFrame transformations, independent of storage paths and file names."""
