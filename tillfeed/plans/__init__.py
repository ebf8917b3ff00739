"""Ready-made jobs over a feed folder, each ``(spark, folder) -> DataFrame``.

The folder holds the feed's Parquet tables: ``price_messages`` (the topic as a
consumer reads it), ``price_lines`` (store dump lines), ``price_catalog`` (the
keyed table before the feed), ``consumer_offsets`` and ``record_layout``.
"""
