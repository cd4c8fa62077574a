"""DataFrame transformations, grouped by topic."""
