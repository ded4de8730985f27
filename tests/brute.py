"""Plain pandas/NumPy versions of jobs, for checking results that SQL cannot state."""

import numpy as np
import pandas as pd


def photons(tables_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/photon_events.parquet")


def valid(df: pd.DataFrame) -> pd.DataFrame:
    ok = np.isfinite(df["ra_deg"].astype("float64")) & np.isfinite(df["dec_deg"].astype("float64")) & np.isfinite(
        df["energy_mev"].astype("float64")
    )
    return df[ok.fillna(False).astype(bool)]


def nearest_cells(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    out["ra_ix"] = np.rint(df["ra_deg"].astype("float64")).astype("int64")
    out["dec_ix"] = np.rint(df["dec_deg"].astype("float64")).astype("int64")
    out["bin"] = np.floor(df["energy_mev"].astype("float64") / 10000.0)
    return out


def latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("ingested_at").groupby(["run_id", "event_id"], as_index=False).tail(1)


def shortest(x: float) -> str:
    return np.format_float_positional(np.float32(x), unique=True, trim="0")
