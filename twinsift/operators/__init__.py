"""DataFrame transformations for entity resolution."""
