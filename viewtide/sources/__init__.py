"""Readers for input tables, directory trees of raw files and published job outputs."""
