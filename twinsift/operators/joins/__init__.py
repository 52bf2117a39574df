"""Skew-resistant joins that pair records by equal or similar values."""
