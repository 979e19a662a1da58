"""Storage for output and intermediate tables: folders, databases and shared scratch space."""
