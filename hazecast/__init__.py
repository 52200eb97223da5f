"""Air-quality analytics and next-day AQI forecasting on Apache Spark."""

__version__ = "0.1.0"
