"""Photon event hygiene: validity, copies, quarantine, week checks and staging summaries.

A photon is a ``(run_id, event_id)``.  The staging step can land the same photon more than
once; copies staged at the same ``ingested_at`` are identical, so "the copy with the latest
ingested_at" is well defined.  Every reduction here is a hash aggregate with map-side
partial aggregation, keyed on the photon or on small dimensions (week, file), so a hot sky
cell never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.columns import all_finite, energy_bin, is_finite, widen
from skygrid.params import EnergyAxis

_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)

PHOTON_KEY = ["run_id", "event_id"]
COPY_KEY = ["run_id", "event_id", "ingested_at"]
CORE = ["ra_deg", "dec_deg", "energy_mev"]

# Mission time: week w starts at 745,000,000 s + (w - 860) weeks.
MISSION_EPOCH_S = 745_000_000.0
MISSION_EPOCH_WEEK = 860
WEEK_S = 604_800.0


def valid(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose sky position and energy are non-null and finite."""
    return df.where(all_finite(*(cols or CORE)))


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per (run_id, event_id, ingested_at): exact copies staged together collapse."""
    return df.dropDuplicates(COPY_KEY)


def latest_copies(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per photon: ``cols`` taken from its copy with the latest ``ingested_at``.

    ``max_by`` is a declarative aggregate, so this is a single hash aggregate with a
    partial (map-side) stage and one shuffle on the photon key.  ``keys`` adds grouping
    columns in front of the photon key (per-week deduplication uses ``week_id``).
    """
    keys = [*(keys or []), *PHOTON_KEY]
    cols = [c for c in cols if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in cols):
        # One max_by per column keeps every buffer fixed-width, so Spark can use its hash
        # aggregate; copies with the same ingested_at are identical, so the columns agree.
        picked = [F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in cols]
        return df.groupBy(*keys).agg(*picked)
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("ingested_at")).alias("_c")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_c.{c}").alias(c) for c in cols])


def dedup_latest(df: DataFrame) -> DataFrame:
    """Every column of each photon's most recently staged copy, nulls and NaN unchanged."""
    others = [c for c in df.columns if c not in PHOTON_KEY]
    return latest_copies(df, others).select(*df.columns)


def valid_latest(df: DataFrame, extra: list[str] | None = None, per_week: bool = False) -> DataFrame:
    """The latest copy of each photon, kept only when its position and energy are valid.

    Validity is judged on the latest copy, so a photon whose newest copy is broken is
    dropped even if an older copy was fine.
    """
    cols = list(dict.fromkeys(["week_id", *CORE, *(extra or [])]))
    return valid(latest_copies(df, cols, ["week_id"] if per_week else None))


def projection(df: DataFrame) -> DataFrame:
    """The four core fields plus week, widened exactly to DOUBLE; rows with a missing or
    non-finite value among them are dropped; out-of-range values are kept."""
    return df.where(all_finite("time_s", *CORE)).select(
        "week_id",
        F.col("time_s").cast("double").alias("time_s"),
        *[widen(c).alias(c) for c in CORE],
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest rows in a repeatable order, ranked 1..n.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own top n and
    only those reach the final merge.
    """
    order = [F.col("time_s").asc(), F.col("run_id").asc(), F.col("event_id").asc(), F.col("ingested_at").asc()]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("time_s").cast("double").alias("time_s"),
        "run_id",
        "event_id",
        *[widen(c).alias(c) for c in CORE],
    )


def duplicates(df: DataFrame) -> DataFrame:
    """Photons staged more than once, with copy counts, staging times and whether all
    copies agree in every column but ``ingested_at``.

    The first aggregate is keyed on (photon, ingested_at): copies staged together are
    identical and collapse map-side, so even a group of copies holding a large share of
    all rows is reduced before any shuffle; the second aggregate then sees at most one
    row per staging time of each photon.  Agreement compares the smallest and largest
    value struct null-safely (nulls equal, NaN equal).
    """
    others = [c for c in df.columns if c not in COPY_KEY]
    vals = F.struct(*[F.col(c) for c in others])
    per_ingest = (
        df.groupBy(*COPY_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(vals).alias("_lo"), F.max(vals).alias("_hi"))
    )
    out = per_ingest.groupBy(*PHOTON_KEY).agg(
        F.sum("_n").alias("n_copies"),
        F.count(F.lit(1)).alias("n_ingests"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return out.where(F.col("n_copies") > 1).select(
        *PHOTON_KEY,
        F.col("n_copies").cast("long").alias("n_copies"),
        F.col("n_ingests").cast("long").alias("n_ingests"),
        "first_ingested_at",
        "last_ingested_at",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"),
    )


def quarantine_reason(ra: str = "ra_deg", dec: str = "dec_deg", energy: str = "energy_mev"):
    """The first rule a row breaks, or null for a usable row.

    Order: a null value, a NaN or infinite value, a negative energy, RA outside 0..360,
    DEC outside -90..90 (RA 360 and DEC +-90 pass)."""
    r, d, e = F.col(ra), F.col(dec), F.col(energy)
    return (
        F.when(r.isNull() | d.isNull() | e.isNull(), F.lit("null"))
        .when(~(is_finite(r) & is_finite(d) & is_finite(e)), F.lit("not_finite"))
        .when(e < 0, F.lit("negative_energy"))
        .when((r < 0) | (r > 360), F.lit("ra_range"))
        .when((d < -90) | (d > 90), F.lit("dec_range"))
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, broken rows with their reason)."""
    tagged = df.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def distinct_broken(broken: DataFrame) -> DataFrame:
    """One row per distinct staged copy among ``broken`` rows, with the first rule broken."""
    return broken.select(*COPY_KEY, "reason", *CORE).distinct().select(*COPY_KEY, "reason")


def week_of_time(t: str = "time_s"):
    """Mission week whose span holds a time, as INT."""
    return (F.floor((F.col(t) - F.lit(MISSION_EPOCH_S)) / F.lit(WEEK_S)) + F.lit(MISSION_EPOCH_WEEK)).try_cast("int")


def week_time_mismatches(df: DataFrame) -> DataFrame:
    """Distinct staged copies whose arrival time lies outside their file's week."""
    rows = distinct_copies(df.select(*COPY_KEY, "week_id", "time_s"))
    return rows.select(*COPY_KEY, "week_id", week_of_time().alias("time_week")).where(
        F.col("time_week").isNull() | (F.col("time_week") != F.col("week_id"))
    )


def weekly_summary(df: DataFrame, axis: EnergyAxis) -> DataFrame:
    """Per-week rows, distinct photons, valid and in-range photons, files and time range.

    One aggregate per (week, photon) judges each photon's latest copy; a second, tiny
    aggregate per (week, file) counts files.  Both collapse map-side before shuffling.
    """
    b = energy_bin("energy_mev", axis)
    ok = all_finite(*CORE)
    in_rng = ok & (b >= 0) & (b < axis.n_bins)
    per_photon = df.groupBy("week_id", *PHOTON_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(ok, F.col("ingested_at")).alias("_ok"),
        F.max_by(in_rng, F.col("ingested_at")).alias("_in"),
        F.min("time_s").alias("_t0"),
        F.max("time_s").alias("_t1"),
    )
    weeks = per_photon.groupBy("week_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_photons"),
        F.count_if(F.col("_ok")).cast("long").alias("n_valid"),
        F.count_if(F.col("_in")).cast("long").alias("n_in_range"),
        F.min("_t0").alias("first_time_s"),
        F.max("_t1").alias("last_time_s"),
    )
    files = (
        df.select("week_id", "source_file").distinct().groupBy("week_id").agg(F.count("source_file").cast("long").alias("n_files"))
    )
    return weeks.join(files, "week_id", "left").select(
        "week_id", "n_rows", "n_photons", "n_valid", "n_in_range",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), "first_time_s", "last_time_s",
    )


# Wall clock: week w ends at 2024-06-01 00:00 plus (w - 859) weeks.
WALL_EPOCH = "2024-06-01 00:00:00"
WALL_EPOCH_WEEK = 859


def late_batches(df: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per staged batch (source_file, ingested_at): hours between the end of its week and
    its staging time, and whether it came more than a week late."""
    batches = df.groupBy("source_file", "ingested_at").agg(
        F.min("week_id").alias("week_id"), F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    epoch = F.to_timestamp_ntz(F.lit(WALL_EPOCH))
    week_end = F.timestamp_add("WEEK", F.col("week_id") - F.lit(WALL_EPOCH_WEEK), epoch)
    lag_us = F.timestamp_diff("MICROSECOND", week_end, F.col("ingested_at"))
    lag_h = lag_us.cast("double") / F.lit(3_600_000_000.0)
    return batches.select(
        "source_file", "ingested_at", "week_id", lag_h.alias("lag_hours"), (lag_h > late_hours).alias("late"), "n_rows"
    )
