"""wareflow: a sales data warehouse built on Spark.

The package loads raw sales deliveries into partitioned Parquet tables in
wide or normalised layouts, applies appends and upserts, answers a tiered
revenue query suite, and analyses the warehouse's own operational logs
(load runs, query timings, CPU counters and saved metric replies).

Sub-packages:

* ``sources``   -- declared schemas, table readers, CSV and JSON files.
* ``functions`` -- column expressions (hashing, rounding, scores).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the warehouse jobs and queries built from them.
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
