"""Models trained on the mart: segmentation, prediction, forecasting and recommendation."""
