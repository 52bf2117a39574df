"""Resolve matched pairs into entities: clustering, cluster explanations and record survivorship."""
