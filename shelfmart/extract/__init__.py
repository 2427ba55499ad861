"""Record extraction from fetched pages: HTML cards and JSON products."""
