"""CSV staging of events and CSV interchange of count tables.

- Staged events: CSV with header ``TIME,RA,DEC,ENERGY``, one folder per week
  (``week_id=865``), each value as the shortest text that reads back to the same value at
  its own precision.  Rewriting a week replaces only that week's folder.
- The count store interchange form: headerless CSV, ``RA, DEC`` and one float count per
  bin, as older stores were kept.  Counts are read as DOUBLE and then made BIGINT, so
  ``3.0`` is read as 3 (a direct BIGINT read would make it null).
- Wide exports: ``RA, DEC`` and one column per energy bin labelled ``0.0-10.0 GeV`` ...,
  rows ascending by DEC then RA, the parameters carried in the name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.columns import no_negative_zero
from skygrid.params import EnergyAxis, Grid
from skygrid.sources.tables import is_missing_path

EVENT_HEADER = ["TIME", "RA", "DEC", "ENERGY"]


def stage_events_csv(events: DataFrame, path: str) -> None:
    """Write events as CSV under ``path/week_id=W/`` with header TIME,RA,DEC,ENERGY.

    Float columns keep single precision so their text is the shortest float32 form;
    nulls are empty fields; NaN and infinities are written as ``NaN``, ``Infinity`` and
    ``-Infinity``.  Restaging replaces the folders of the weeks present in ``events``
    (dynamic partition overwrite) and leaves every other week's folder as it is.
    """
    out = events.select(
        F.col("time_s").alias("TIME"),
        F.col("ra_deg").alias("RA"),
        F.col("dec_deg").alias("DEC"),
        F.col("energy_mev").alias("ENERGY"),
        "week_id",
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("week_id")
        .csv(path)
    )


def read_events_csv(spark: SparkSession, path: str, single_precision: bool = False) -> DataFrame:
    """Read staged event CSV with a declared schema (no inference); ``week_id`` comes from
    the folder.  Values are the DOUBLE nearest their text unless ``single_precision``."""
    t = T.FloatType() if single_precision else T.DoubleType()
    schema = T.StructType(
        [
            T.StructField("TIME", T.DoubleType()),
            T.StructField("RA", t),
            T.StructField("DEC", t),
            T.StructField("ENERGY", t),
            T.StructField("week_id", T.IntegerType()),
        ]
    )
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return df.select(
        "week_id",
        F.col("TIME").alias("time_s"),
        F.col("RA").alias("ra_deg"),
        F.col("DEC").alias("dec_deg"),
        F.col("ENERGY").alias("energy_mev"),
    )


def counts_store_schema(axis: EnergyAxis) -> T.StructType:
    return T.StructType(
        [T.StructField("ra", T.DoubleType()), T.StructField("dec", T.DoubleType())]
        + [T.StructField(c, T.DoubleType()) for c in axis.column_names()]
    )


def write_counts_store_csv(wide: DataFrame, path: str) -> None:
    """Write wide stored rows as headerless CSV (the interchange form) to a new path."""
    wide.write.mode("errorifexists").option("header", False).csv(path)


def read_counts_store_csv(spark: SparkSession, path: str, axis: EnergyAxis = EnergyAxis()) -> DataFrame:
    """Read the headerless count store with its fixed schema.

    ``ra, dec`` are DOUBLE with -0.0 returned as 0.0; counts are BIGINT (``3.0`` -> 3, an
    empty field -> null).  A path that does not exist is an empty table; any other read
    problem, including a malformed line, fails the job.
    """
    schema = counts_store_schema(axis)
    try:
        df = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)
        df.schema  # resolve now so a missing path surfaces here
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(
        no_negative_zero("ra").alias("ra"),
        no_negative_zero("dec").alias("dec"),
        *[F.col(c).try_cast("long").alias(c) for c in axis.column_names()],
    )


def export_name(kind: str, grid: Grid, axis: EnergyAxis, week: int | None = None) -> str:
    w = f"_week{week}" if week is not None else ""
    return f"{kind}{w}_p{grid.precision}_{axis.tag()}.csv"


def export_wide_csv(wide: DataFrame, path: str, axis: EnergyAxis, value_prefix: str = "n_",
                    single_file: bool = True) -> None:
    """Write a wide table ``(ra, dec, <prefix>00 ..)`` as CSV with header ``RA, DEC`` and the
    bin labels, rows ascending by DEC then RA.

    ``single_file`` sorts and writes in one task, for exports bounded by the grid (65,341
    cells at precision 0).  Exports that grow with the photons take ``single_file=False``:
    a range-partitioned sort whose parts, in the order of their names, are the sorted table.
    An existing export is never replaced: the path must be new.
    """
    cols = axis.column_names(value_prefix)
    rows = wide.select("ra", "dec", *cols)
    ordered = rows.repartition(1).sortWithinPartitions("dec", "ra") if single_file else rows.orderBy("dec", "ra")
    labelled = ordered.toDF("RA", "DEC", *axis.labels())
    labelled.write.mode("errorifexists").option("header", True).option("emptyValue", "").csv(path)


def read_wide_csv(spark: SparkSession, path: str, axis: EnergyAxis, leading: int | None = None) -> DataFrame:
    """Read a wide count export back as ``ra, dec`` DOUBLE and ``n_00 ..`` BIGINT.

    ``leading`` keeps only the first ``leading`` columns (RA, DEC and ``leading - 2`` bins);
    the CSV parser then converts only those columns.
    """
    schema = counts_store_schema(axis)
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    names = ["ra", "dec", *axis.column_names()]
    keep = names[: leading or len(names)]
    return df.select(
        *[F.col(c) if c in ("ra", "dec") else F.col(c).try_cast("long").alias(c) for c in keep]
    )
