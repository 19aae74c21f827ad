"""Input table readers and shared scratch storage for intermediate results."""
