"""Readers and writers for input tables, text corpora, reports, models and versioned tables."""
