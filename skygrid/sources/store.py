"""The cumulative count store: per-week counts in Parquet, copy-on-write.

Layout under the store root (whose name carries the grid and energy axis)::

    _params.json                    precision, grid mode, bin width, maximum energy
    counts/week_id=W/version=V/     long rows (ra_ix, dec_ix, bin, n) of week W, version V
    _ledger/<seq>.json              one small commit file per change: (week_id, version, kind)

Writing a week appends a new version folder (a Spark job) and then a commit file naming
it, written by the driver; the commit file is the commit.  A commit file that cannot be
read whole (a stop while writing it) does not count.  Readers take, for every week, the version named by its latest ledger
row, so a rewritten week replaces the old one without anything being deleted, and a
version whose ledger row was never written (a stop in between) is simply never read.
A week the ledger records is not added again, so reruns and restarts never count a week
twice.  Cumulative totals are summed over the current versions when read, so no job
overwrites a path it is reading.  Overwrite mode appends a reset row: weeks committed
before it are no longer current.

Imported history (the older wide store) is kept as week ``-1``.

Plain Parquet has no transactions: one writer per store at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.operators.history import history_long, merge_long, positive_bins
from skygrid.operators.spectra import CELL
from skygrid.params import EnergyAxis, Grid
from skygrid.sources.files import list_names, read_small, write_small
from skygrid.sources.tables import read_parquet_or_none

HISTORY_WEEK = -1
RESET = "reset"

LONG_SCHEMA = T.StructType(
    [
        T.StructField("ra_ix", T.LongType()),
        T.StructField("dec_ix", T.LongType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("week_id", T.IntegerType()),
        T.StructField("version", T.StringType()),
    ]
)


class StoreDamaged(RuntimeError):
    """A commit file of the store cannot be read, so its totals are unknown."""


class StoreMismatch(ValueError):
    """The store was built with other grid or energy-axis parameters."""


def store_name(grid: Grid, axis: EnergyAxis) -> str:
    return f"counts_p{grid.precision}_{grid.mode}_{axis.tag()}"


class CountStore:
    def __init__(self, spark: SparkSession, root: str, grid: Grid = Grid(), axis: EnergyAxis = EnergyAxis()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grid = grid
        self.axis = axis
        self._current: dict[int, str] | None = None

    @classmethod
    def under(cls, spark: SparkSession, base: str, grid: Grid = Grid(), axis: EnergyAxis = EnergyAxis()) -> "CountStore":
        """The store for these parameters inside ``base`` (the path names them)."""
        return cls(spark, f"{base.rstrip('/')}/{store_name(grid, axis)}", grid, axis).open()

    # -- paths ---------------------------------------------------------------------------
    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def params_path(self) -> str:
        return f"{self.root}/_params.json"

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        return read_parquet_or_none(self.spark, path, schema)

    # -- parameters --------------------------------------------------------------------
    def _params(self) -> dict:
        return {"precision": self.grid.precision, "grid_mode": self.grid.mode,
                "bin_width_mev": self.axis.width_mev, "max_energy_mev": self.axis.max_mev}

    def open(self) -> "CountStore":
        """Create the store, or check that an existing one has the same parameters."""
        existing = read_small(self.params_path)
        if existing is None:
            write_small(self.params_path, json.dumps(self._params(), sort_keys=True).encode())
            return self
        held = json.loads(existing)
        if held != self._params():
            raise StoreMismatch(f"store {self.root} holds {held}, not {self._params()}")
        return self

    # -- ledger ------------------------------------------------------------------------
    def _entries(self) -> list[dict]:
        """All ledger entries in the order of their commits."""
        entries = []
        for name in list_names(self.ledger_path):
            if name.endswith(".json"):
                try:
                    entries += json.loads(read_small(f"{self.ledger_path}/{name}") or b"")
                except ValueError as err:
                    raise StoreDamaged(f"commit file {self.ledger_path}/{name} cannot be read") from err
        return entries

    def current_versions(self, refresh: bool = False) -> dict[int, str]:
        """Week -> current version, from the ledger (a small metadata read, kept after the
        first one; this object is the store's only writer)."""
        if self._current is None or refresh:
            current: dict[int, str] = {}
            for e in self._entries():
                if e["kind"] == RESET:
                    current = {}
                else:
                    current[int(e["week_id"])] = e["version"]
            self._current = current
        return dict(self._current)

    def added_weeks(self) -> list[int]:
        """Weeks with counts of their own, in the order in which they came; weeks that came
        with the history are not among them."""
        current = self.current_versions()
        return [w for w, version in current.items() if version != current.get(HISTORY_WEEK)]

    def recorded_weeks(self, refresh: bool = False) -> set[int]:
        """Weeks the store has committed."""
        return set(self.current_versions(refresh))

    def _record(self, entries: list[tuple[int | None, str | None, str]]) -> None:
        """Commit ledger entries ``(week_id, version, kind)`` as one new commit file."""
        if not entries:
            return
        current = self.current_versions()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
        body = [{"week_id": w, "version": v, "kind": k, "committed_at": now} for w, v, k in entries]
        numbers = [int(x.split("-")[0]) for x in list_names(self.ledger_path) if x.endswith(".json")]
        name = f"{max(numbers, default=0) + 1:020d}-{uuid.uuid4().hex[:8]}.json"
        write_small(f"{self.ledger_path}/{name}", json.dumps(body).encode())
        for w, v, k in entries:
            if k == RESET:
                current = {}
            else:
                current[int(w)] = v
        self._current = current

    # -- writing -----------------------------------------------------------------------
    def _write_version(self, long_with_week: DataFrame) -> str:
        """Append the rows as a new version of every week they hold; returns the version."""
        version = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        out = long_with_week.select(
            *CELL, F.col("bin").cast("int").alias("bin"), F.col("n").cast("long").alias("n"),
            F.col("week_id").cast("int").alias("week_id"), F.lit(version).alias("version"),
        )
        out.write.mode("append").partitionBy("week_id", "version").parquet(self.counts_path)
        return version

    def write_week(self, week_id: int, long: DataFrame) -> str:
        """Make ``long`` (ra_ix, dec_ix, bin, n) the current counts of week ``week_id``;
        returns the version by which these counts stay readable."""
        return self.write_weeks(long.withColumn("week_id", F.lit(week_id)), [week_id])

    def write_weeks(self, long_with_week: DataFrame, weeks: list[int]) -> str:
        """Make the batch the current counts of every week in ``weeks``, in one job; returns
        its version.

        Weeks absent from the batch are untouched, so an empty batch changes nothing."""
        version = self._write_version(long_with_week)
        self._record([(w, version, "week") for w in weeks])
        return version

    def add_week(self, week_id: int, long: DataFrame) -> bool:
        """Add a week unless the store already records it.  Returns whether it was added."""
        if week_id in self.recorded_weeks():
            return False
        self.write_week(week_id, long)
        return True

    def import_history(self, stored_wide: DataFrame, weeks: list[int] | None = None) -> bool:
        """Bring an older wide store in as the history week (once).

        ``weeks`` are those that the older store holds; they are recorded with it, so they
        are never added again."""
        if HISTORY_WEEK in self.recorded_weeks():
            return False
        long = history_long(stored_wide, self.axis, Grid(self.grid.precision))
        version = self._write_version(long.withColumn("week_id", F.lit(HISTORY_WEEK)))
        self._record([(w, version, "import") for w in (HISTORY_WEEK, *(weeks or []))])
        return True

    def replace_all(self, week_id: int, long: DataFrame) -> None:
        """Overwrite mode: afterwards the store holds only this week (earlier weeks stop
        being current; their files stay until an administrator removes them)."""
        version = self._write_version(long.withColumn("week_id", F.lit(week_id)))
        self._record([(None, None, RESET), (week_id, version, "replace")])

    # -- reading -----------------------------------------------------------------------
    def counts(self) -> DataFrame:
        """Current per-week long rows ``(ra_ix, dec_ix, bin, n, week_id)``.

        Only the version each week's latest ledger row names is read (partition pruning
        on week and version)."""
        current = self.current_versions()
        df = self._read(self.counts_path, LONG_SCHEMA)
        if df is None or not current:
            return self.spark.createDataFrame([], LONG_SCHEMA).drop("version")
        keys = [f"{w}/{v}" for w, v in sorted(current.items())]
        picked = df.where(F.col("week_id").isin(sorted(current)) & F.concat_ws("/", "week_id", "version").isin(keys))
        return picked.drop("version")

    def version_counts(self, version: str) -> DataFrame:
        """The long rows of one version with their ``week_id``, current or replaced."""
        committed = {e["version"] for e in self._entries()}
        if version not in committed:
            raise ValueError(f"store {self.root} has no committed version {version!r}")
        return self._read(self.counts_path, LONG_SCHEMA).where(F.col("version") == version).drop("version")

    def totals(self) -> DataFrame:
        """Cumulative long counts over every committed week, with presence rows."""
        return merge_long(self.counts())

    def positive_totals(self) -> DataFrame:
        return positive_bins(self.totals())
