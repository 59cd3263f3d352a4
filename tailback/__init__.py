"""Road-incident analytics on Spark: identify affected commuters in streaming and historical data."""

__version__ = "0.1.0"
