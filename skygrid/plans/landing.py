"""Landing and ingest jobs: expected files, raw-file checks, decoding and staging."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import all_finite, week_of_path
from skygrid.plans.workspace import run_dir
from skygrid.sources import fits_scan
from skygrid.sources.files import list_names, write_small
from skygrid.sources.landing import manifest_for, observed_weeks, pending, reconcile
from skygrid.sources.tables import fits_files, landed_files, photon_events, read_parquet_or_none

FIRST_WEEK, LAST_WEEK = 856, 875


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly photon and spacecraft files of weeks 856-875 that have not landed."""
    return pending(landed_files(spark, tables_dir), FIRST_WEEK, LAST_WEEK)


PENDING_FILES_SQL = f"""
WITH expected AS (SELECT CAST(w AS INTEGER) AS week_id, k AS kind
                  FROM range({FIRST_WEEK}, {LAST_WEEK + 1}) t(w), (VALUES ('photon'), ('spacecraft')) v(k)),
landed AS (SELECT DISTINCT CAST(unnest(regexp_extract_all(path, 'w(\\d{{4}})', 1)) AS INTEGER) AS week_id,
                  CASE WHEN contains(path, '/photon/') THEN 'photon' WHEN contains(path, '/spacecraft/') THEN 'spacecraft' END AS kind
           FROM landed_files WHERE ends_with(path, '.fits') AND length > 0)
SELECT week_id, kind FROM expected EXCEPT SELECT week_id, kind FROM landed
"""


def weekly_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photon and spacecraft files (archive name, URL, staged name) of every week from
    the first to the last week seen in the staged rows or the landing listing."""
    weeks = observed_weeks(photon_events(spark, tables_dir).select("week_id"), landed_files(spark, tables_dir))
    return manifest_for(weeks)


WEEKLY_MANIFEST_SQL = """
WITH w AS (SELECT week_id FROM photon_events
           UNION ALL SELECT CAST(unnest(regexp_extract_all(path, 'w(\\d{4})', 1)) AS INTEGER) FROM landed_files),
span AS (SELECT CAST(g AS INTEGER) AS week_id FROM range((SELECT min(week_id) FROM w), (SELECT max(week_id) FROM w) + 1) t(g))
SELECT week_id, kind, file_name,
       'https://heasarc.gsfc.nasa.gov/FTP/fermi/data/lat/weekly/' || kind || '/' || file_name AS url,
       'photon_events_data_' || week_id || '.txt' AS staged_name
FROM (SELECT week_id, 'photon' AS kind, printf('lat_photon_weekly_w%03d_p305_v001.fits', week_id) AS file_name FROM span
      UNION ALL SELECT week_id, 'spacecraft', printf('lat_spacecraft_weekly_w%03d_p310_v001.fits', week_id) FROM span)
"""


def landed_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed raw file classified as usable or not, with the reason."""
    return fits_scan.check_files(fits_files(spark, tables_dir))


def fits_header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete header/data unit of every landed raw file."""
    return fits_scan.header_inventory(fits_files(spark, tables_dir))


def staging_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed photon files against staged source files."""
    return reconcile(landed_files(spark, tables_dir), photon_events(spark, tables_dir).select("source_file"))


STAGING_RECONCILE_SQL = """
WITH landed AS (SELECT path, length FROM landed_files WHERE contains(path, '/photon/') AND ends_with(path, '.fits')),
staged AS (SELECT source_file AS path, count(*) AS n FROM photon_events GROUP BY source_file)
SELECT coalesce(l.path, s.path) AS path, l.path IS NOT NULL AS landed, s.path IS NOT NULL AS staged,
       CASE WHEN l.path IS NOT NULL AND s.path IS NOT NULL THEN 'staged' WHEN l.path IS NOT NULL THEN 'not_staged' ELSE 'orphan' END AS status,
       l.length AS landed_length, coalesce(s.n, 0) AS staged_rows
FROM landed l FULL OUTER JOIN staged s ON l.path = s.path
"""


def fits_events_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photon rows of every landed raw file's last EVENTS table.

    Unreadable files are skipped and listed with their reason in a table of their own."""
    return scan_and_list(fits_files(spark, tables_dir), f"{run_dir(spark, 'fits_scan')}/skipped")


def scan_and_list(files: DataFrame, skipped: str) -> DataFrame:
    """Photon rows of ``files``; files without any are written to ``skipped`` with their status."""
    fits_scan.check_files(files).where(F.col("status") != "ok").select("path", "status").write.parquet(skipped)
    rows = fits_scan.scan_events(files, skip_bad=True)
    return rows.select("path", "row_in_file", "time_s", "ra_deg", "dec_deg", "energy_mev")


STAGED_COLUMNS = ["week_id", "source_file", "row_in_file", "time_s", "ra_deg", "dec_deg", "energy_mev"]


def decoded_rows(candidates: DataFrame) -> DataFrame:
    """Decoded rows of candidate files (path, content) with their staging outcome."""
    return validated(fits_scan.scan_events(candidates, skip_bad=True))


def validated(rows: DataFrame) -> DataFrame:
    """Scanned event rows as staged columns, each with its quarantine reason or null.

    Single-precision values become the DOUBLE of their shortest decimal text; a row with a
    null or non-finite value among the four is quarantined with reason ``null`` or
    ``not_finite``."""
    vals = [fits_scan.as_text_double(n, f"{n.split('_')[0]}_single").alias(n) for n in fits_scan.OUT_NAMES]
    out = rows.select(
        week_of_path("path").alias("week_id"), F.col("path").alias("source_file"), "row_in_file", *vals
    )
    names = list(fits_scan.OUT_NAMES)
    reason = F.when(
        F.col(names[0]).isNull() | F.col(names[1]).isNull() | F.col(names[2]).isNull() | F.col(names[3]).isNull(), "null"
    ).when(~all_finite(*names), "not_finite")
    return out.withColumn("reason", reason)


STAGED_SCHEMA = (
    "week_id INT, source_file STRING, row_in_file BIGINT, time_s DOUBLE, ra_deg DOUBLE, dec_deg DOUBLE, energy_mev DOUBLE"
)
OUTCOME_SCHEMA = "path STRING, status STRING"
# Pending paths are broadcast up to this many; beyond that the files are shuffled.
BROADCAST_PATHS = 1_000_000


def staged_batches(out_dir: str) -> list[str]:
    """Names of the batches committed under ``out_dir``: one for each run that found files."""
    return [n.removesuffix(".json") for n in list_names(f"{out_dir}/commits") if n.endswith(".json")]


def weeks_of_batches(spark: SparkSession, out_dir: str, batches: list[str]) -> list[int | None]:
    """The weeks with rows in any of ``batches`` (a short list of folder names)."""
    rows = read_parquet_or_none(spark, f"{out_dir}/rows", f"{STAGED_SCHEMA}, reason STRING, batch STRING")
    return [] if rows is None else [r[0] for r in rows.where(F.col("batch").isin(batches)).select("week_id").distinct().collect()]


def _committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """One table of all committed batches under ``out_dir``.

    A batch counts only once its commit file exists, so what a stopped run leaves behind
    is never read."""
    batches = staged_batches(out_dir)
    held = read_parquet_or_none(spark, f"{out_dir}/{table}", f"{schema}, batch STRING") if batches else None
    if held is None:
        return spark.createDataFrame([], schema)
    return held.where(F.col("batch").isin(batches)).select(*[c.split()[0] for c in schema.split(", ")])


def _append(rows: DataFrame, out_dir: str, table: str, batch: str, *by: str) -> None:
    """Add a batch's rows to a table, in folders by the columns ``by`` and the batch."""
    rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy(*by, "batch").parquet(f"{out_dir}/{table}")


def staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid rows staged under ``out_dir``."""
    return _committed(spark, out_dir, "rows", f"{STAGED_SCHEMA}, reason STRING").where("reason IS NULL").drop("reason")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows kept out of the staged table under ``out_dir``, with their reason."""
    return _committed(spark, out_dir, "rows", f"{STAGED_SCHEMA}, reason STRING").where("reason IS NOT NULL")


def file_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Status of every file handled under ``out_dir``: ``ok``, or why it was rejected."""
    return _committed(spark, out_dir, "files", OUTCOME_SCHEMA)


def _not_handled(files: DataFrame, staged_sources: DataFrame, out_dir: str) -> DataFrame:
    """The photon ``.fits`` files of ``files`` that no earlier run or table accounts for."""
    known = staged_sources.select(F.col("source_file").alias("path")).unionByName(
        file_outcomes(files.sparkSession, out_dir).select("path")
    )
    wanted = files.where(F.col("path").contains("/photon/") & F.col("path").endswith(".fits"))
    return wanted.join(known.distinct(), "path", "left_anti")


def _commit(out_dir: str, batch: str) -> None:
    write_small(f"{out_dir}/commits/{batch}.json", b"{}")


def ingest(files: DataFrame, staged_sources: DataFrame, out_dir: str) -> DataFrame:
    """Decode landed photon files that are not yet staged and stage their valid rows.

    A run writes a batch: its rows (those with a null or non-finite value carry a reason)
    and the outcome of each of its files.  A small file written last commits the batch; one
    stopped before that is not read, and its files are taken up again.  Files in
    ``staged_sources`` or in a committed batch, whatever their outcome, are skipped, so
    reruns add nothing.  Returns all staged rows under ``out_dir``."""
    spark, out_dir = files.sparkSession, out_dir.rstrip("/")
    batch = f"batch-{uuid.uuid4().hex[:12]}"
    # Paths are matched without the files' contents.
    _not_handled(files.select("path"), staged_sources, out_dir).distinct().write.parquet(f"{out_dir}/{batch}/pending")
    pending = spark.read.schema("path STRING").parquet(f"{out_dir}/{batch}/pending")
    n = pending.count()
    if n:
        candidates = files.join(F.broadcast(pending) if n <= BROADCAST_PATHS else pending, "path", "left_semi")
        _append(fits_scan.check_files(candidates).select("path", "status"), out_dir, "files", batch)
        _append(decoded_rows(candidates).select(*STAGED_COLUMNS, "reason"), out_dir, "rows", batch, "week_id")
        _commit(out_dir, batch)
    return staged_rows(spark, out_dir)


def ingest_from_storage(spark: SparkSession, landing: str, staged_sources: DataFrame, out_dir: str,
                        split_bytes: int = 128 << 20) -> DataFrame:
    """Stage landed photon files read straight from storage under ``landing``.

    A header-only pass finds the usable files among those not yet handled, and the FITS data
    source decodes them in byte-range splits.  Batches are committed as in :func:`ingest`."""
    from skygrid.sources.fits_source import file_report, read_fits_events

    out_dir, batch = out_dir.rstrip("/"), f"batch-{uuid.uuid4().hex[:12]}"
    outcomes = _not_handled(file_report(spark, landing), staged_sources, out_dir).select("path", "status")
    _append(outcomes, out_dir, "files", batch)
    outcomes = spark.read.schema(f"{OUTCOME_SCHEMA}, batch STRING").parquet(f"{out_dir}/files").where(F.col("batch") == batch)
    paths = [r.path for r in outcomes.where(F.col("status") == "ok").select("path").collect()]
    if paths:
        rows = validated(read_fits_events(spark, "\n".join(paths), split_bytes=split_bytes))
    else:
        rows = spark.createDataFrame([], f"{STAGED_SCHEMA}, reason STRING")
    _append(rows.select(*STAGED_COLUMNS, "reason"), out_dir, "rows", batch, "week_id")
    _commit(out_dir, batch)
    return staged_rows(spark, out_dir)


def weekly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the valid rows of newly landed photon files not yet staged; reject unreadable
    files and quarantine invalid rows."""
    out = f"{run_dir(spark, 'ingest')}/staged"
    return ingest(fits_files(spark, tables_dir), photon_events(spark, tables_dir).select("source_file"), out)
