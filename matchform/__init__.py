"""Tennis match analytics on Spark: computes player form and upset forecasts from match logs and weather data."""

__version__ = "0.1.0"
