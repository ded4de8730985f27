"""The landing area: which weekly files are expected, which have landed, which are staged.

Listings are tables of ``(path, length, modified_at)``.  Weeks are read from the names
(``w0866``); kinds from the folder (``/photon/``, ``/spacecraft/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Public archive layout of the weekly files: file names, the archive folder URL and the
# name of the staged CSV; these must match the archive exactly.
ARCHIVE_URL = "https://heasarc.gsfc.nasa.gov/FTP/fermi/data/lat/weekly"
PHOTON_NAME = "lat_photon_weekly_w%03d_p305_v001.fits"
SPACECRAFT_NAME = "lat_spacecraft_weekly_w%03d_p310_v001.fits"
STAGED_NAME = "photon_events_data_%d.txt"


def weekly_manifest(spark: SparkSession, first_week: int, last_week: int) -> DataFrame:
    """Both files of every week in ``first_week..last_week``: kind, file name and URL."""
    weeks = spark.range(first_week, last_week + 1).select(F.col("id").cast("int").alias("week_id"))
    return manifest_for(weeks)


def landed_weeks(listing: DataFrame) -> DataFrame:
    """(week_id, kind) pairs that have a complete file: a ``.fits`` name, positive length.

    Uploads in progress (``._COPYING_``), checksum files and zero-byte files do not count.
    A path naming several weeks counts for each of them.
    """
    kind = F.when(F.col("path").contains("/photon/"), F.lit("photon")).when(
        F.col("path").contains("/spacecraft/"), F.lit("spacecraft")
    )
    files = listing.where(F.col("path").endswith(".fits") & (F.col("length") > 0)).select(
        kind.alias("kind"),
        F.transform(F.regexp_extract_all(F.col("path"), F.lit(r"w(\d{4})"), 1), lambda w: w.cast("int")).alias("_weeks"),
    )
    return (
        files.where(F.col("kind").isNotNull())
        .select(F.explode("_weeks").alias("week_id"), "kind")
        .distinct()
    )


def pending(listing: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """(week_id, kind) of every expected file that has not landed, each kind on its own.

    The expected set is generated (two rows per week) and the landed set is an aggregate
    of the listing; the anti-join compares one row per (week, kind) on each side."""
    spark = listing.sparkSession
    expected = weekly_manifest(spark, first_week, last_week).select("week_id", "kind")
    return expected.join(landed_weeks(listing), ["week_id", "kind"], "left_anti")


def reconcile(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Landed photon files against staged source files: staged, not_staged or orphan.

    Staged rows are first reduced to one count per source file (partial aggregation), so
    the full outer join sees one row per file on each side."""
    landed = listing.where(F.col("path").contains("/photon/") & F.col("path").endswith(".fits")).select(
        "path", F.col("length").alias("landed_length"), F.lit(True).alias("landed")
    )
    per_file = staged.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("staged_rows")).withColumn(
        "staged", F.lit(True)
    )
    j = landed.join(per_file, "path", "full_outer")
    is_l, is_s = F.coalesce("landed", F.lit(False)), F.coalesce("staged", F.lit(False))
    status = F.when(is_l & is_s, "staged").when(is_l, "not_staged").otherwise("orphan")
    return j.select(
        "path", is_l.alias("landed"), is_s.alias("staged"), status.alias("status"),
        F.col("landed_length").cast("long").alias("landed_length"),
        F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
    )


def observed_weeks(staged: DataFrame, listing: DataFrame) -> DataFrame:
    """Every week from the first to the last one seen in the staged rows or the listing."""
    named = listing.select(F.explode(F.transform(F.regexp_extract_all("path", F.lit(r"w(\d{4})"), 1), lambda w: w.cast("int"))).alias("week_id"))
    weeks = staged.select(F.col("week_id").cast("int").alias("week_id")).unionByName(named)
    span = weeks.agg(F.min("week_id").alias("lo"), F.max("week_id").alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi")).alias("week_id"))


def manifest_for(weeks: DataFrame) -> DataFrame:
    """Both weekly files of each week: kind, archive file name, URL and staged name."""
    kinds = F.explode(
        F.array(
            F.struct(F.lit("photon").alias("kind"), F.format_string(PHOTON_NAME, "week_id").alias("file_name")),
            F.struct(F.lit("spacecraft").alias("kind"), F.format_string(SPACECRAFT_NAME, "week_id").alias("file_name")),
        )
    )
    out = weeks.select("week_id", kinds.alias("f")).select("week_id", "f.kind", "f.file_name")
    return out.withColumn("url", F.concat_ws("/", F.lit(ARCHIVE_URL), "kind", "file_name")).withColumn(
        "staged_name", F.format_string(STAGED_NAME, "week_id")
    )
