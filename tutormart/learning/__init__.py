"""Models trained on the message fact table: segmentation, feedback scoring and token forecasts."""
