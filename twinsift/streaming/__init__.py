"""Structured Streaming jobs that incrementally update records, scores, verdicts and clusters."""
