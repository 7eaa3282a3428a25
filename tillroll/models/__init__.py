"""Models trained on purchase lines: segmentation, categorisation, recommendations and forecasts."""
