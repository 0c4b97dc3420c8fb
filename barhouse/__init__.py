"""A Spark warehouse for daily stock bars: ingestion, models, screens, analytics and streaming."""

__version__ = "0.1.0"
