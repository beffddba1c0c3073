"""Audience analytics: segmentation, engagement, retention and application affinity."""
