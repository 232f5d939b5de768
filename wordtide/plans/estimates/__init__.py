"""Estimates with known error bounds, from sketches or samples far smaller than the full counts."""
