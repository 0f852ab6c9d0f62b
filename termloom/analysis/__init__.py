"""DataFrame transformations that produce reports and derived tables."""
