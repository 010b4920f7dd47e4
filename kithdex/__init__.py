"""Friend-graph analytics and inverted indexes on Apache Spark."""

__version__ = "0.1.0"
