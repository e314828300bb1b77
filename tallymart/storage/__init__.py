"""Storage for results, intermediate tables and commit markers."""
