"""Reports over the stored races and results."""
