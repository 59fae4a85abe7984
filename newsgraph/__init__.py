"""Load, maintain and analyse a news knowledge-graph feed with Apache Spark."""

__version__ = "0.1.0"
