"""keyflow: keyed event streams and changelog tables on Spark.

Topic archives (key, value, topic, partition, offset, timestamp) are read as
DataFrames, decoded strictly, joined as streams and tables, counted and folded
per key. Every operator is a plain DataFrame-to-DataFrame function, so the same
code serves batch replay and Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
