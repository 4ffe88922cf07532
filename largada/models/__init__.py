"""Rating, forecasting, segmentation and record linkage models trained on the stored races and results."""
