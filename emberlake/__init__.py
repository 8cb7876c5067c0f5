"""emberlake: analytics jobs for a retail store, its web logs, a bike-share and a Q&A forum,
written on Spark's DataFrame, SQL, ML and Structured Streaming APIs."""

__version__ = "0.1.0"
