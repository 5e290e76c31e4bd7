"""DataFrame -> DataFrame transforms of the consolidation."""
