"""tillfeed: retail price feeds of fixed-width records, decoded and kept current with Spark.

Stores send one fixed-width record per item, either as messages on a topic
(``ac01_<source>_m<stamp>|<body>``) or as dump files of bare bodies.  This
package decodes them against a declared layout with DataFrame expressions
only, sets bad records aside with a reason, keeps a keyed table of the current
record per store and item, and exports delimited files, in batch and with
Structured Streaming.

Modules:

* :mod:`tillfeed.layout`: layouts as data, and the lenient and strict presets;
* :mod:`tillfeed.functions`: column functions for parsing, scaling, rounding, trimming;
* :mod:`tillfeed.sources`: topics, message files, dump files, stored tables;
* :mod:`tillfeed.operators`: envelope, decode, rejects, upsert, export;
* :mod:`tillfeed.streaming`: the ingest stream and its change-log table;
* :mod:`tillfeed.plans`: the ready-made jobs, each ``(spark, folder) -> DataFrame``.
"""

__version__ = "0.1.0"
