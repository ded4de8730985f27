"""Energy lists as text against a NumPy brute force (shortest float32 text)."""

from skygrid.plans import spectra
from tests import brute


def _expected(df):
    v = brute.valid(df)
    v = v.assign(ra=v["ra_deg"].astype("float64") + 0.0, dec=v["dec_deg"].astype("float64") + 0.0,
                 e=v["energy_mev"].astype("float64"))
    v = v.assign(bin=(v["e"] // 10000.0)).sort_values(["ra", "dec", "e"])
    text = {x: brute.shortest(x) for x in v["e"].unique()}
    v = v.assign(t=v["e"].map(text))
    joined = v[(v["bin"] >= 0) & (v["bin"] <= 39)].groupby(["ra", "dec", "bin"])["t"].agg(";".join)
    out = {pos: [""] * 40 for pos in v.groupby(["ra", "dec"]).groups}
    for (ra, dec, b), t in joined.items():
        out[(ra, dec)][int(b)] = t
    return out


def test_energy_lists_wide_text(spark, odd):
    exp = _expected(brute.photons(odd))
    got = spectra.energy_lists_wide(spark, odd).collect()
    assert len(got) == len(exp)
    for r in got:
        assert [r[f"bin_{k:02d}"] for k in range(40)] == exp[(r.ra_deg, r.dec_deg)]


def test_weekly_energy_lists_text(spark, odd):
    df = brute.photons(odd)
    exp = _expected(df[df["week_id"] == 865])
    got = spectra.weekly_energy_lists(spark, odd).collect()
    assert len(got) == len(exp)
    for r in got:
        assert [r[f"bin_{k:02d}"] for k in range(40)] == exp[(r.ra_deg, r.dec_deg)]
