"""Incremental landing of newly arrived raw files into the raw layer with Structured Streaming.

Upstream drops new export files for each raw table into that table's landing
path (a file, or a folder searched to any depth). ``land_new_files`` runs one
file stream per table with the ``availableNow`` trigger: it takes every file
that has arrived since the last run, in bounded micro-batches, appends the rows
unchanged to the raw layer and stops, so it is scheduled like a batch job.

Why streaming and not a plain overwrite: the file source records in its
checkpoint which files it has taken, and the Parquet file sink commits each
micro-batch exactly once through its metadata log. A rerun therefore lands only
new files, and a restart after a lost executor or driver neither skips nor
repeats a file. The checkpoints live beside the layer in the warehouse folder,
which must be on shared storage on a cluster.

The raw tables written here are owned by the landing streams; readers see only
committed batches. Do not also write them with the full ``raw_load`` job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.warehouse import RAW_TABLES
from orderlake.sources.raw import CSV_OPTIONS, RawSource, raw_schema
from orderlake.sources.store import Store

LOG_SCHEMA = "run_id int, table_name string, row_count bigint, source_file string"


def landing_stream(spark: SparkSession, source: RawSource, table: str, max_files_per_trigger: int) -> DataFrame:
    """A streaming DataFrame over the landing path of one raw table, with its declared all-text schema."""
    reader = (
        spark.readStream.schema(raw_schema(table))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
    )
    if source.fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    elif source.fmt != "parquet":
        raise ValueError(f"unsupported raw format: {source.fmt}")
    return reader.format(source.fmt).load(source.path(table))


def _landed_rows(spark: SparkSession, store: Store, table: str, stem: str) -> int:
    # A Parquet count reads only file footers, and a sink folder lists only committed files.
    if not store.exists("raw", f"{stem}.parquet"):
        return 0
    return spark.read.schema(raw_schema(table)).parquet(store.path("raw", f"{stem}.parquet")).count()


def land_table(
    spark: SparkSession,
    source: RawSource,
    table: str,
    store: Store,
    max_files_per_trigger: int = 1000,
) -> int:
    """Land the files of one table that arrived since the last run; return all rows landed so far."""
    stem = source.input_name(table)
    query = (
        landing_stream(spark, source, table, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", store.path("_landing", stem))
        .trigger(availableNow=True)
        .start(store.path("raw", f"{stem}.parquet"))
    )
    query.awaitTermination()
    return _landed_rows(spark, store, table, stem)


def land_new_files(
    spark: SparkSession,
    source: RawSource,
    store: Store,
    run_id: int | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Land new files of all nine raw tables and append one load-log row per table.

    A table whose landing path does not exist yet is skipped with a count of 0. The others
    count what is landed and in no earlier row of the log, so rows that a stopped run had
    landed are logged by the next one.
    Returns this run's log rows: table name, rows landed, run id and landing path.
    """
    run = store.next_run_id() if run_id is None else run_id
    logged = dict(store.read_log("load_log").groupBy("table_name").agg(F.sum("row_count")).collect())
    rows = []
    for table in RAW_TABLES:
        known = logged.get(source.input_name(table), 0)
        landed = land_table(spark, source, table, store, max_files_per_trigger) - known if source.exists(table) else 0
        rows.append((run, source.input_name(table), landed, source.path(table)))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    store.append_log(log, "load_log")
    return log.select("table_name", "row_count", "run_id", "source_file")
