"""Reusable DataFrame transformations, written with built-in Spark SQL operators only."""
