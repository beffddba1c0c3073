"""Approximate metrics with known error bounds, much cheaper to compute than exact ones."""
