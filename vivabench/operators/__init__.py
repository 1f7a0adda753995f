"""DataFrame transformations that neither call external services nor write output."""
