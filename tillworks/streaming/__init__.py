"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Each job takes paths and returns its running query. By default it processes the available data and
stops; with a trigger interval in `every`, such as "30 seconds", it keeps running.

Rows may arrive arbitrarily late, so no watermark could safely evict Spark's state. The queries are
therefore stateless and keep their state in tables alongside the checkpoint, partitioned so that a
micro-batch reads only the partitions it affects.
"""
