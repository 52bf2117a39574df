"""Matchers that turn cleaned records into scored record pairs."""
