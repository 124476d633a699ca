"""Tag performance and co-occurrence analysis."""
