"""DataFrame-to-DataFrame operators of the warehouse, extraction and analytics."""
