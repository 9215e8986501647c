"""dockline: Spark jobs for snapshot feeds such as bike-share station availability.

The library reads nested JSON feed messages from a stream or from files,
flattens them into typed station readings, lands them in a checkpointed
Parquet lake, loads the lake incrementally into a partitioned warehouse
table and builds a staging view and a per-station mart on top.  It also
covers the batch work around such a feed: CSV ingest and export, column
profiling, feature derivation, null filling, joins and caching.

Every transform is a ``DataFrame -> DataFrame`` function, so the same code
serves batch and Structured Streaming.  End-to-end jobs live in
``dockline.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session", "workspace"]
