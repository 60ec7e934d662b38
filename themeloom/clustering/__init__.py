"""Clustering algorithms and evaluation metrics."""
