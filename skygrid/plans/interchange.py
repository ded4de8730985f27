"""CSV interchange jobs: staging events as CSV and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skygrid.plans.workspace import run_dir
from skygrid.sources.csv_io import read_events_csv, stage_events_csv
from skygrid.sources.tables import photon_events


def stage_csv(spark: SparkSession, tables_dir: str) -> str:
    """Write every staged photon row as CSV, one folder per week; returns the folder."""
    out = f"{run_dir(spark, 'events_csv')}/events"
    stage_events_csv(photon_events(spark, tables_dir).select("week_id", "time_s", "ra_deg", "dec_deg", "energy_mev"), out)
    return out


def events_csv_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the events as CSV (header TIME,RA,DEC,ENERGY, one folder per week) and read
    the files back at their own precision."""
    return read_events_csv(spark, stage_csv(spark, tables_dir), single_precision=True)


EVENTS_CSV_STAGE_SQL = "SELECT week_id, time_s, ra_deg, dec_deg, energy_mev FROM photon_events"
