"""Models built from the logs: spam scoring, release forecasting and error message clustering."""
