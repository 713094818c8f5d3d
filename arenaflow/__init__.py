"""Match-log analytics on Spark.

Flattens fetched match documents into one event per player, decodes the
event topic, and builds hero, player and match statistics, dashboard
breakdowns and keyed serving tables, in batch or with Structured Streaming.
Every transform is a DataFrame -> DataFrame function; I/O sits at the edges.
"""

__all__ = ["schemas"]
