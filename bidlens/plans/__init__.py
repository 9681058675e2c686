"""Composite builds and named jobs over a folder of bid tables."""
