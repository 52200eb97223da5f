"""Next-day forecast models: feature preparation, training, comparison, persistence and serving."""
