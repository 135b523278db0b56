"""Streaming forms of the incremental warehouse jobs.

Every job reads an input table as a file stream in stored order, records
its progress in a checkpoint folder and can be stopped and restarted at
any point: a restart resumes after the last committed micro-batch, and a
replayed micro-batch rewrites exactly what it wrote before.

* sales -> wide table: file sink (exactly-once through its commit log).
* revisions -> current table: each micro-batch is merged with the batch
  upsert, which is idempotent.
* running aggregates (monthly revenue, latency profile): stateful
  streaming aggregation after stateful deduplication, the complete result
  rewritten per micro-batch.
* replies -> points and quarantine: per-batch folders keyed by batch id.
* sales -> orphan report: the bad keys of each micro-batch are stored, and
  the report sums what is stored.
* counters -> utilisation per step: samples are stored per batch in tiers that
  keep the number of folders small, and the hours whose steps a batch can change
  are recomputed and overwritten, so samples count however late they arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators import counters as ctr
from wareflow.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from wareflow.plans import loads, quality, replies
from wareflow.plans import warehouse as wh
from wareflow.session import run_scratch
from wareflow.sources import tables
from wareflow.sources.history import path_exists
from wareflow.streaming.tiers import TieredStore

HOUR = 3600
ORPHAN_KEYS_SCHEMA = "key_name string, key_value long, n long, amount decimal(22,2)"


def _is_folder(batch: DataFrame, path: str) -> bool:
    """Whether a table read from ``path`` is a folder of files rather than one file."""
    files = batch.inputFiles()
    return not (len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]))


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an input table (a Parquet folder, or one file of the data folder)."""
    path = tables.table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(batch, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def join_static(stream: DataFrame, dim: DataFrame, key: str, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Stream-static join; the static side is broadcast when its size is checked small."""
    small = checked_broadcast(dim, max_broadcast_rows)
    return stream.join(small if small is not None else dim, key, how)


def denormalize_stream(stream: DataFrame, customers: DataFrame, products: DataFrame,
                       dates: DataFrame) -> DataFrame:
    """The wide form of arriving sales, dealt out by month for a write.

    Without that, one task would write all sales of an input file, however large, and
    every task a file for every month.  Names are attached behind the shuffle.
    """
    wide = join_static(stream, dates.select("date_id", "year", "month"), "date_id").hint("rebalance", "year", "month")
    wide = join_static(wide, customers.select("customer_id", "customer_name", "customer_city"), "customer_id")
    wide = join_static(wide, products.select("product_id", "product_category"), "product_id")
    return wide.select(*tables.WIDE_COLUMNS)


# ------------------------------------------------------------------ jobs

def sales_to_wide(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving sales, left-joined to the static dimensions, to a month-partitioned table."""
    _, customers, products, dates = tables.warehouse_inputs(spark, data_dir)
    wide = denormalize_stream(table_stream(spark, data_dir, "sale_records", max_files_per_trigger),
                              customers, products, dates)
    _run_to_end(wide.writeStream.format("parquet").partitionBy("year", "month")
                .option("path", out_path), checkpoint)
    return spark.read.parquet(out_path).select(*tables.WIDE_COLUMNS)


def revision_upsert(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving revision batches into the current-version table."""
    sales, customers, products, dates = tables.warehouse_inputs(spark, data_dir)
    if not spark.catalog.tableExists(table):
        # Filled under another name first: a table under the final name is always complete.
        base = f"{table}_base_{uuid.uuid4().hex[:10]}"
        loads.create_current_table(spark, sales, customers, products, dates, base)
        spark.sql(f"ALTER TABLE {base} RENAME TO {table}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            loads.merge_latest(spark, table, batch, customers, products, dates)
        finally:
            batch.unpersist()

    stream = table_stream(spark, data_dir, "sale_revisions", max_files_per_trigger)
    _run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)
    return spark.table(table).select(*tables.WIDE_COLUMNS, "update_ts")


def _overwrite_with(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)
    return write


def monthly_revenue(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running revenue per month, each sale counted once however often it is re-sent.

    Deduplication keeps every sale id seen in the state store.
    """
    sales = table_stream(spark, data_dir, "sale_records", max_files_per_trigger).dropDuplicates(["sale_id"])
    dated = join_static(sales, tables.dates(spark, data_dir), "date_id")
    totals = dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_sales"),
                                                F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    _run_to_end(totals.writeStream.outputMode("complete").foreachBatch(_overwrite_with(out_path)), checkpoint)
    return spark.read.parquet(out_path)


def latency_profile(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, mean, min and max latency per tier over valid, deduplicated log lines."""
    lines = table_stream(spark, data_dir, "query_timings", max_files_per_trigger).dropDuplicates(["timing_id"])
    valid = lines.where(F.col("duration_sec").isNotNull() & ~F.isnan("duration_sec"))
    stats = valid.groupBy("type").agg(F.count(F.lit(1)).alias("count"), F.avg("duration_sec").alias("mean"),
                                      F.min("duration_sec").alias("min"), F.max("duration_sec").alias("max"))
    _run_to_end(stats.writeStream.outputMode("complete").foreachBatch(_overwrite_with(out_path)), checkpoint)
    return spark.read.parquet(out_path)


def reply_flatten(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Flatten arriving replies to points; unusable replies go to the quarantine.

    Each micro-batch writes one folder per output, named by batch id, so a
    replayed batch overwrites its own earlier attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = replies.parse_replies(batch).persist()
        try:
            replies.flatten_replies(parsed).write.mode("overwrite").parquet(f"{out_path}/points/batch={batch_id}")
            replies.reply_errors(parsed).write.mode("overwrite").parquet(
                f"{out_path}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    stream = table_stream(spark, data_dir, "range_replies", max_files_per_trigger)
    _run_to_end(stream.writeStream.foreachBatch(write), checkpoint)
    points = spark.read.parquet(f"{out_path}/points").drop("batch")
    quarantine = spark.read.parquet(f"{out_path}/quarantine").drop("batch")
    return points, quarantine


def stored_orphans(spark: SparkSession, out_path: str) -> DataFrame:
    """Orphan report over the micro-batches finished so far; readable while the stream runs."""
    if not path_exists(spark, out_path):
        return quality.orphan_summary(spark.createDataFrame([], ORPHAN_KEYS_SCHEMA))
    stored = spark.read.schema(ORPHAN_KEYS_SCHEMA).parquet(out_path)
    per_key = stored.groupBy("key_name", "key_value").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return quality.orphan_summary(per_key)


def orphan_report(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of null and unmatched keys in arriving sales.

    Each micro-batch stores its bad keys in a folder named by the batch, so a
    replayed batch replaces its earlier attempt and no sale counts twice.
    """
    _, customers, products, dates = tables.warehouse_inputs(spark, data_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        found = quality.orphan_keys(batch, customers, products, dates)
        found.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    stream = table_stream(spark, data_dir, "sale_records", max_files_per_trigger)
    _run_to_end(stream.writeStream.foreachBatch(store), checkpoint)
    return stored_orphans(spark, out_path)


def _runs(hours: list[int]) -> list[tuple[int, int]]:
    """Consecutive hours as (first, last) pairs."""
    runs = []
    for hour in sorted(hours):
        if runs and hour == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], hour)
        else:
            runs.append((hour, hour))
    return runs


def cpu_utilisation(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str, start: int,
                    end: int, step: int = 30, max_files_per_trigger: int | None = None,
                    fan_in: int = 8) -> DataFrame:
    """Utilisation per node and step, maintained as counter samples arrive.

    Every sample counts, however late it comes.  Samples are kept by hour and
    deduplicated when read.  For each micro-batch only the hours whose steps its
    samples can change (their own and those within the lookback after them) are
    recomputed.  Every ``fan_in`` stored batches are merged into one folder.
    """
    store = TieredStore(spark, f"{out_path}/samples", "hour", fan_in)
    steps_path = f"{out_path}/steps"
    stream = table_stream(spark, data_dir, "cpu_counters", max_files_per_trigger).where(~F.isnan("value"))

    def recompute(samples: DataFrame, first_hour: int, last_hour: int) -> None:
        lo, hi = first_hour * HOUR, (last_hour + 1) * HOUR - 1
        stored = samples.where(F.col("hour").between((lo - ctr.LOOKBACK_SEC) // HOUR, last_hour))
        nearby = ctr.clean_samples(stored.where((F.col("ts") > lo - ctr.LOOKBACK_SEC) & (F.col("ts") <= hi)))
        grid_lo = start + -(-(max(lo, start) - start) // step) * step
        steps = (ctr.utilisation_by_step(nearby, grid_lo, min(hi, end), step)
                 .withColumn("hour", F.floor(F.col("step_ts") / HOUR).cast("long"))
                 .where(F.col("hour").between(first_hour, last_hour)))
        with wh.overwrite_mode(spark, "dynamic"):
            steps.write.mode("overwrite").partitionBy("hour").parquet(steps_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.select(*ctr.SERIES, "ts", "value").withColumn("hour", F.floor(F.col("ts") / HOUR).cast("long"))
        store.add(hourly, batch_id)
        changed = F.explode(F.array("ts", F.col("ts") + ctr.LOOKBACK_SEC))
        times = hourly.select(changed.alias("ts")).where(F.col("ts").between(start, end + ctr.LOOKBACK_SEC))
        hours = [r[0] for r in times.select(F.floor(F.least("ts", F.lit(end)) / HOUR).cast("long")).distinct().collect()]
        samples = store.read(batch_id, hourly.schema)
        for first_hour, last_hour in _runs(hours):
            recompute(samples, first_hour, last_hour)

    _run_to_end(stream.writeStream.foreachBatch(update), checkpoint)
    columns = "instance string, step_ts long, n_cpus long, cpu_util double"
    if not path_exists(spark, steps_path):
        return spark.createDataFrame([], columns)
    return spark.read.parquet(steps_path).select("instance", "step_ts", "n_cpus", "cpu_util")


# ------------------------------------------------------------ jobs on a data folder

def run_stream_sales_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_scratch(spark, "stream-sales")
    return sales_to_wide(spark, data_dir, f"{scratch}/wide", f"{scratch}/checkpoint")


def run_stream_revision_upsert(spark: SparkSession, data_dir: str,
                               database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    scratch = run_scratch(spark, "stream-upsert")
    wh.ensure_database(spark, database)
    table = wh.qualified(database, "stream_sales_current")
    wh.drop_table(spark, table)
    return revision_upsert(spark, data_dir, table, f"{scratch}/checkpoint")


def run_stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_scratch(spark, "stream-monthly")
    return monthly_revenue(spark, data_dir, f"{scratch}/out", f"{scratch}/checkpoint")


def run_stream_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_scratch(spark, "stream-latency")
    return latency_profile(spark, data_dir, f"{scratch}/out", f"{scratch}/checkpoint")


def run_stream_reply_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_scratch(spark, "stream-replies")
    points, _ = reply_flatten(spark, data_dir, f"{scratch}/out", f"{scratch}/checkpoint")
    return points


def run_stream_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_scratch(spark, "stream-orphans")
    return orphan_report(spark, data_dir, f"{scratch}/keys", f"{scratch}/checkpoint")


def run_stream_cpu_utilisation(spark: SparkSession, data_dir: str, start: int | None = None,
                               end: int | None = None) -> DataFrame:
    """Streaming utilisation per node and step; the range defaults to the stored sample span."""
    if start is None or end is None:
        span = ctr.clean_samples(tables.read_input(spark, data_dir, "cpu_counters")) \
            .agg(F.min("ts"), F.max("ts")).first()
        start = int(span[0] or 0) if start is None else start
        end = int(span[1] or 0) if end is None else end
    scratch = run_scratch(spark, "stream-cpu")
    return cpu_utilisation(spark, data_dir, f"{scratch}/out", f"{scratch}/checkpoint", start, end)


STREAM_MONTHLY_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT ON (sale_id) * FROM sale_records)
SELECT d.year, d.month, count(*) AS n_sales, CAST(sum(s.amount) AS DECIMAL(22,2)) AS revenue
FROM s LEFT JOIN calendar_days d ON s.date_id = d.date_id GROUP BY d.year, d.month
"""

STREAM_LATENCY_PROFILE_SQL = """
SELECT type, count(*) AS count, avg(duration_sec) AS mean, min(duration_sec) AS min, max(duration_sec) AS max
FROM (SELECT DISTINCT ON (timing_id) * FROM query_timings) t
WHERE duration_sec IS NOT NULL AND NOT isnan(CAST(CAST(duration_sec AS VARCHAR) AS DOUBLE))
GROUP BY type
"""

