"""Physical plans: pushdown, pruning, one exchange per counting job and no Python
evaluation outside the decoding and tile-writing jobs."""

import contextlib
import io

from skygrid.plans import image, photons, spectra, store


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _shuffles(plan: str) -> int:
    return plan.count("Arguments: hashpartitioning(")


def test_cell_counts_prune_push_and_shuffle_once(spark, small):
    plan = _plan(spectra.cell_bin_counts(spark, small))
    assert "ReadSchema: struct<ra_deg:float,dec_deg:float,energy_mev:float>" in plan
    assert "PushedFilters: [IsNotNull(ra_deg), IsNotNull(dec_deg), IsNotNull(energy_mev)" in plan
    assert _shuffles(plan) == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_wide_counts_single_exchange(spark, small):
    plan = _plan(spectra.bin_counts_wide(spark, small))
    assert _shuffles(plan) == 1


def test_week_filter_pushed_down(spark, small):
    plan = _plan(spectra.weekly_mean_energy(spark, small))
    assert "EqualTo(week_id,865)" in plan


def test_latest_copy_dedup_then_count_two_shuffles(spark, small):
    plan = _plan(spectra.brightest_cells(spark, small))
    assert _shuffles(plan) == 2
    assert "TakeOrderedAndProject" in plan


def test_duplicates_collapse_copies_before_shuffling(spark, small):
    plan = _plan(photons.duplicate_photons(spark, small))
    assert _shuffles(plan) == 2
    assert "REPARTITION" not in plan
    assert plan.count("partial_") >= 2


def test_wide_energy_lists_read_the_collected_photons_once(spark, small):
    plan = _plan(spectra.energy_lists_wide(spark, small))
    assert _shuffles(plan) == 1
    assert plan.count("split(") == 1


def test_rgb_normalize_uses_scalar_subquery_not_join(spark, small):
    plan = _plan(image.rgb_normalize(spark, small))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_store_totals_read_committed_partitions(spark, small):
    df = store.cumulative_counts(spark, small)
    plan = _plan(df)
    assert "Python" not in plan


def test_painting_is_a_hash_aggregate(spark, small):
    plan = _plan(image.raster_splat(spark, small))
    assert "SortAggregate" not in plan
    assert "max_by" in plan
