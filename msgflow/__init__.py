"""msgflow: JSON message pipelines on Spark.

Enrich, derive, count, relay and fan out messages from topics or tables,
as batch jobs or Structured Streaming queries with checkpointed recovery.
"""

__version__ = "0.1.0"
