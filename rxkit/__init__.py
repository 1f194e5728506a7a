"""rxkit: Spark-native batch and streaming analytics for prescriber claim data.

The package turns raw prescriber-by-drug claim files, a US city dimension, a
prescriber registry change feed and a pharmacy fill event stream into clean
tables and reports.  Everything is expressed with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial
aggregation before every shuffle.

Layout:

* ``rxkit.functions``  column expressions (parsing, normalisation, tokens)
* ``rxkit.operators``  reusable DataFrame -> DataFrame steps
* ``rxkit.sources``    file and folder readers, declared schemas
* ``rxkit.sinks``      file, catalog-table and JDBC writers, atomic publishing
* ``rxkit.plans``      the composed jobs and reports
* ``rxkit.streaming``  Structured Streaming jobs over the fill feed and claim files
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
