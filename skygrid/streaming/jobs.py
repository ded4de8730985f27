"""Streaming jobs over staged photons and landed raw files.

Every job keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off: the file source's log says which input files were processed, and keyed state
(counts, seen photons) lives in the state store.  Sinks only append and never delete:
complete-mode results go to a new snapshot folder per micro-batch attempt, and readers
take the newest finished one; row sinks append, and a micro-batch replayed after a
failure only adds identical rows that the readers' deduplication removes.

Nothing is dropped as late: there is no watermark, because the results are defined over
every row that ever arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators import events as ev
from skygrid.operators import spectra as sp
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.landing import ingest, staged_rows
from skygrid.plans.store import week_counts
from skygrid.plans.workspace import run_dir
from skygrid.sources.files import filesystem_for
from skygrid.sources.store import CountStore
from skygrid.sources.tables import FITS_FILES, PHOTON_EVENTS, count_store, read_parquet_or_none
from skygrid.streaming.sources import table_stream

GRID = Grid(0, "nearest")
AXIS = EnergyAxis()


def _run(query_builder, checkpoint: str) -> None:
    """Run a streaming write until all available input is processed, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _snapshot(path: str):
    """foreachBatch sink: the batch's complete result in a new folder per attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest finished snapshot (one with Spark's ``_SUCCESS`` marker) under ``path``."""
    from pyarrow import fs as pafs

    filesystem, inner = filesystem_for(path)
    infos = filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    names = sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory and i.base_name.startswith("batch="))
    for name in reversed(names):
        if filesystem.get_file_info(f"{inner}/{name}/_SUCCESS").type == pafs.FileType.File:
            return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{name}")
    return spark.createDataFrame([], schema)


def _append_rows(path: str, partition_cols: tuple[str, ...] = ()):
    """foreachBatch sink: append the batch's rows, tagged with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(*partition_cols, "batch_id").parquet(path)

    return write


# -- running cell counts -----------------------------------------------------------------


def running_cell_counts(stream: DataFrame, grid: Grid = GRID, axis: EnergyAxis = AXIS) -> DataFrame:
    """Streaming count per (cell, in-range bin) of every valid row."""
    return sp.cell_bin_counts(stream, grid, axis)


def cell_counts_into(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the running-count query with its checkpoint and snapshot under ``base``; running
    it again with the same ``base`` continues from where it stopped."""
    stream = table_stream(spark, tables_dir, PHOTON_EVENTS, max_files_per_trigger).select(*ev.CORE)
    counts = running_cell_counts(stream)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_snapshot(f"{base}/counts")), f"{base}/checkpoint")
    return latest_snapshot(spark, f"{base}/counts", "ra_ix BIGINT, dec_ix BIGINT, bin INT, n BIGINT")


def streaming_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running photon counts per nearest one-degree cell and 10 GeV bin over the stream.

    The state holds one count per (cell, bin), bounded by the grid, so the complete result
    is rewritten as a snapshot after every micro-batch."""
    return cell_counts_into(spark, tables_dir, run_dir(spark, "stream_cell_counts"))


# -- dedup ------------------------------------------------------------------------------

DEDUP_COLUMNS = ["week_id", "time_s", "ra_deg", "dec_deg", "energy_mev", "ingested_at"]


def first_copies(stream: DataFrame) -> DataFrame:
    """Streaming state of each photon's earliest-staged copy, passed on when it arrives.

    The state notes in which micro-batch the kept copy came: the current time is the same for
    all rows of a micro-batch.  Later copies touch the state but pass nothing on; only an
    earlier copy that arrives late is passed on as a correction."""
    picked = F.min_by(F.struct(*DEDUP_COLUMNS, "arrived"), F.struct("ingested_at", "arrived")).alias("_c")
    kept = stream.withColumn("arrived", F.current_timestamp()).groupBy(*ev.PHOTON_KEY).agg(picked)
    return kept.where(F.col("_c.arrived") == F.current_timestamp()).select(*ev.PHOTON_KEY, *[F.col(f"_c.{c}").alias(c) for c in DEDUP_COLUMNS])


def streaming_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photon passed on once, from its earliest-staged copy, however copies arrive.

    New photons of each micro-batch are written to that batch's partition; the seen photons
    live in the state store across restarts.  Reading back keeps, per photon, the earliest
    copy emitted, which settles corrections and replayed micro-batches."""
    return dedup_into(spark, tables_dir, run_dir(spark, "stream_dedup"))


def dedup_into(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dedup query with its checkpoint and output under ``base`` (restartable)."""
    stream = table_stream(spark, tables_dir, PHOTON_EVENTS, max_files_per_trigger).select(*ev.PHOTON_KEY, *DEDUP_COLUMNS)
    _run(first_copies(stream).writeStream.outputMode("update").foreachBatch(_append_rows(f"{base}/emitted")),
         f"{base}/checkpoint")
    emitted = spark.read.schema(stream.schema).parquet(f"{base}/emitted")
    picked = F.min_by(F.struct(*DEDUP_COLUMNS), "ingested_at").alias("_c")
    return emitted.groupBy(*ev.PHOTON_KEY).agg(picked).select(
        *ev.PHOTON_KEY, *[F.col(f"_c.{c}").alias(c) for c in DEDUP_COLUMNS]
    )


# -- weekly summary by arrival time ------------------------------------------------------


def streaming_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photons and rows per mission week of arrival time, late rows included.

    Two streaming aggregates over the same source: rows per week, and distinct
    (week, photon) keys (streaming deduplication) counted per week.  Both results have
    one row per week, so each is rewritten as a snapshot after every micro-batch."""
    base = run_dir(spark, "stream_weekly_summary")
    stream = table_stream(spark, tables_dir, PHOTON_EVENTS).select(
        ev.week_of_time("time_s").alias("window_week"), *ev.PHOTON_KEY
    )
    rows = stream.groupBy("window_week").agg(F.count(F.lit(1)).alias("n_rows"))
    photons = stream.dropDuplicates(["window_week", *ev.PHOTON_KEY]).groupBy("window_week").agg(
        F.count(F.lit(1)).alias("n_photons")
    )
    _run(rows.writeStream.outputMode("complete").foreachBatch(_snapshot(f"{base}/rows")), f"{base}/ck_rows")
    _run(photons.writeStream.outputMode("complete").foreachBatch(_snapshot(f"{base}/photons")), f"{base}/ck_photons")
    r = latest_snapshot(spark, f"{base}/rows", "window_week INT, n_rows BIGINT")
    p = latest_snapshot(spark, f"{base}/photons", "window_week INT, n_photons BIGINT")
    return p.join(r, "window_week", "full_outer").select(
        F.col("window_week").cast("int").alias("window_week"),
        F.coalesce("n_photons", F.lit(0)).cast("long").alias("n_photons"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


# -- store updates -----------------------------------------------------------------------


def store_updater(store: CountStore, seen_path: str):
    """foreachBatch function: keep the batch's rows, then recount every week it touched.

    Each batch's rows are appended to ``seen/week_id=W/batch_id=N``.  Every touched week is
    then recounted from all of its seen rows, each photon once from its latest copy, so a
    later copy correctly replaces an earlier one and rows appended twice by a replayed
    batch count once; the recount becomes the week's current version in the store.
    Totals stay exact across restarts."""

    def update(batch: DataFrame, batch_id: int) -> None:
        _append_rows(seen_path, ("week_id",))(batch, batch_id)
        weeks = sorted(int(r[0]) for r in batch.select("week_id").distinct().collect() if r[0] is not None)
        seen = read_parquet_or_none(batch.sparkSession, seen_path, batch.schema)
        for w in weeks:
            store.write_week(w, week_counts(seen.where(F.col("week_id") == w), w))

    return update


def streaming_store_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each newly staged week into the cumulative store as rows stream in; return
    the cumulative totals after all rows (equal to a week-by-week backfill)."""
    return store_update_into(spark, tables_dir, run_dir(spark, "stream_store"))


def store_update_into(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The store-update query with its store, seen rows and checkpoint under ``base``."""
    store = CountStore.under(spark, base, GRID, AXIS)
    store.import_history(count_store(spark, tables_dir))
    stream = table_stream(spark, tables_dir, PHOTON_EVENTS, max_files_per_trigger).select(
        *ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE
    )
    _run(stream.writeStream.foreachBatch(store_updater(store, f"{base}/seen")), f"{base}/checkpoint")
    return store.positive_totals()


# -- raw file ingest ---------------------------------------------------------------------


def streaming_fits_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode raw files as they land and append their valid rows to a staged table.

    Each micro-batch runs the batch ingest on its files; a file already staged by an
    earlier (possibly replayed) batch is skipped, so every file is staged once."""
    return fits_ingest_into(spark, tables_dir, run_dir(spark, "stream_ingest"))


def fits_ingest_into(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw-file ingest query with its checkpoint and staged table under ``base``."""
    out = f"{base}/staged"
    empty_staged = spark.createDataFrame([], "source_file STRING")

    def batch_ingest(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, empty_staged, out)

    files = table_stream(spark, tables_dir, FITS_FILES, max_files_per_trigger)
    _run(files.writeStream.foreachBatch(batch_ingest), f"{base}/checkpoint")
    return staged_rows(spark, out)


STREAMING_EVENT_DEDUP_SQL = """
SELECT run_id, event_id, week_id, time_s, ra_deg, dec_deg, energy_mev, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at) AS rn FROM photon_events)
WHERE rn = 1
"""

STREAMING_WEEKLY_SUMMARY_SQL = """
SELECT CAST(floor((time_s - 745000000.0) / 604800.0) + 860 AS INTEGER) AS window_week,
       count(DISTINCT (run_id, event_id)) AS n_photons, count(*) AS n_rows
FROM photon_events GROUP BY 1
"""
