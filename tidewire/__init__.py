"""tidewire: headline analytics on Spark.

Turns RSS/Atom feed documents and JSON Lines folders into a headline table,
counts it by source, time window and keyword, and builds length-capped keyword
summaries with a deterministic fallback. Every transform is a DataFrame to
DataFrame function, so the same code serves batch tables and Structured
Streaming.
"""

__version__ = "0.1.0"
