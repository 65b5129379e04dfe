"""cairn: data jobs on Spark.

Season leaderboards from ball-by-ball cricket facts, sales ledger posting
(batch and streaming), keyed master-data changes, a restaurant warehouse
built from nested JSON, data profiling, text analytics, and distributed
model training and evaluation. Every job is a Spark DataFrame plan; the
modules are:

* ``cairn.sources``   - declared table schemas, file scans and sinks,
  versioned keyed snapshot tables.
* ``cairn.functions`` - Column-level helpers (dates, text, hashing, ratios).
* ``cairn.operators`` - DataFrame -> DataFrame building blocks.
* ``cairn.plans``     - the jobs, one function per job taking
  ``(spark, tables_dir)``.
* ``cairn.streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
