"""End-to-end pipelines that chain operators and write their outputs."""
