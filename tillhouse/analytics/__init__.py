"""Sales, stock, catalog and basket analytics on the cleaned data, for merchandising and planning."""
