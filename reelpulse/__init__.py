"""Analytics engine for a video catalog and its audience, built on Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
