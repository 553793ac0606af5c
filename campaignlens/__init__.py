"""Campaign engagement analytics on Spark.

The package turns the saved responses of an e-mail marketing API (contact
list pages, campaign list pages and per-contact statistics) into flat
``events`` and ``campaigns`` tables, and computes engagement reports over
them.  Every job is a composition of DataFrame operations, so Catalyst
plans it and the work is spread over the cluster.

Subpackages:

* ``functions`` - column expressions: ISO-8601 time parsing, mailing type,
  threshold flags, URL hosts, subject markers.
* ``sources`` - table readers, listing scans, the paged API data source and
  statistics fetch, response decoding and the table sinks (full refresh and
  keyed merges).
* ``operators`` - reusable DataFrame building blocks: flattening, validation,
  salted top-k, exact quantiles, gap detection.
* ``plans`` - the reports and analytics jobs, each a function of DataFrames,
  with a ``*_job(spark, tables_dir)`` entry point.
* ``streaming`` - Structured Streaming versions of the ingest and of two
  aggregates.
* ``cli`` - ``python -m campaignlens <job> <tables_dir> --out <path>``.
"""

__version__ = "0.1.0"
