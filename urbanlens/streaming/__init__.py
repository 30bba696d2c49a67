"""Incremental jobs over newly stored pages."""
