"""Spatial algorithms on feature vectors: clustering, projection, nearest-neighbour search and 2D embeddings."""
