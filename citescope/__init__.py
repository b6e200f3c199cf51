"""Brand visibility and citation analytics for AI answer engines, on Apache Spark."""

__version__ = "0.1.0"
