"""Column expressions for text, scores, JSON and string similarity."""
