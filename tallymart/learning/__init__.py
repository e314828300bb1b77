"""Models trained on order data. Jobs with a cutoff train only on data from before the cutoff."""
