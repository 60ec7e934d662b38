"""Document vector representations optimized for iterative jobs."""
