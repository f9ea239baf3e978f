"""Storage for job outputs: the statement store, the search index and exports. Files are never overwritten."""
