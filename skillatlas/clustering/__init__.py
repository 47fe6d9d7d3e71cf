"""Distributed feature preparation, K-Means, silhouette scoring and density-based clustering."""
