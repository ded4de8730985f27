"""Loading the input tables.

Every table is one Parquet dataset named after it inside a tables folder.  Readers select
only the columns a job needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PHOTON_EVENTS = "photon_events"
FITS_FILES = "fits_files"
LANDED_FILES = "landed_files"
COUNT_STORE = "count_store"
SKY_MARKERS = "sky_markers"
PHOTON_RUNS = "photon_runs"
STORE_WEEKS = "store_weeks"
REPROCESSED_EVENTS = "reprocessed_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def photon_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PHOTON_EVENTS)


def fits_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, FITS_FILES)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, LANDED_FILES)


def count_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, COUNT_STORE)


def store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, STORE_WEEKS)


def reprocessed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons of the newer processing, with ``processed_at`` named as in the staged events."""
    return load(spark, tables_dir, REPROCESSED_EVENTS).withColumnRenamed("processed_at", "ingested_at")


def sky_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SKY_MARKERS)


def is_missing_path(err: Exception) -> bool:
    """True when an analysis error says the path does not exist (and nothing else)."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(err))


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when the path does not exist.

    Any other problem (an unreadable file, a bad schema) is raised."""
    from pyspark.errors import AnalysisException

    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise
