"""Transaction features and event-stream metrics on Apache Spark."""

__version__ = "0.1.0"
