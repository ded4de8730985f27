"""Every library job that has reference SQL, with that SQL."""

from skygrid.plans import estimates, image, interchange, landing, photons, rates, regions, spectra, store, updates
from skygrid.streaming import jobs as streaming

WITH_SQL = {
    "running_total_updates": (updates.running_total_updates, updates.RUNNING_TOTAL_UPDATES_SQL),
    "store_week_diff": (updates.store_week_diff, updates.STORE_WEEK_DIFF_SQL),
    "reprocessed_totals": (updates.reprocessed_totals, updates.REPROCESSED_TOTALS_SQL),
    "reprocessing_migration": (updates.reprocessing_migration, updates.REPROCESSING_MIGRATION_SQL),
    "marker_spectra": (regions.marker_spectra, regions.MARKER_SPECTRA_SQL),
    "updated_sky_image": (store.updated_sky_image, store.UPDATED_SKY_IMAGE_SQL),
    "cell_week_significance": (rates.cell_week_significance, rates.CELL_WEEK_SIGNIFICANCE_SQL),
    "cell_exposure_rates": (rates.cell_exposure_rates, rates.CELL_EXPOSURE_RATES_SQL),
    "cell_truncate": (photons.cell_truncate, photons.CELL_TRUNCATE_SQL),
    "cell_nearest": (photons.cell_nearest, photons.CELL_NEAREST_SQL),
    "energy_bin": (photons.energy_bin_edges, photons.ENERGY_BIN_SQL),
    "energy_range_filter": (photons.energy_range_filter, photons.ENERGY_RANGE_FILTER_SQL),
    "event_projection": (photons.event_projection, photons.EVENT_PROJECTION_SQL),
    "event_preview": (photons.event_preview, photons.EVENT_PREVIEW_SQL),
    "event_dedup": (photons.event_dedup, photons.EVENT_DEDUP_SQL),
    "duplicate_photons": (photons.duplicate_photons, photons.DUPLICATE_PHOTONS_SQL),
    "event_quarantine": (photons.event_quarantine, photons.EVENT_QUARANTINE_SQL),
    "week_time_check": (photons.week_time_check, photons.WEEK_TIME_CHECK_SQL),
    "weekly_summary": (photons.weekly_summary, photons.WEEKLY_SUMMARY_SQL),
    "late_files": (photons.late_files, photons.LATE_FILES_SQL),
    "cell_bin_counts": (spectra.cell_bin_counts, spectra.CELL_BIN_COUNTS_SQL),
    "cell_bin_counts_fine": (spectra.cell_bin_counts_fine, spectra.CELL_BIN_COUNTS_FINE_SQL),
    "cell_bin_counts_truncate": (spectra.cell_bin_counts_truncate, spectra.CELL_BIN_COUNTS_TRUNCATE_SQL),
    "cell_bin_counts_coarse": (spectra.cell_bin_counts_coarse, spectra.CELL_BIN_COUNTS_COARSE_SQL),
    "cell_mean_energy": (spectra.cell_mean_energy, spectra.CELL_MEAN_ENERGY_SQL),
    "weekly_mean_energy": (spectra.weekly_mean_energy, spectra.WEEKLY_MEAN_ENERGY_SQL),
    "all_sky_spectrum": (spectra.all_sky_spectrum, spectra.ALL_SKY_SPECTRUM_SQL),
    "cell_energy_lists": (spectra.cell_energy_lists, spectra.CELL_ENERGY_LISTS_SQL),
    "bin_counts_wide": (spectra.bin_counts_wide, spectra.BIN_COUNTS_WIDE_SQL),
    "weekly_position_counts": (spectra.weekly_position_counts, spectra.WEEKLY_POSITION_COUNTS_SQL),
    "brightest_cells": (spectra.brightest_cells, spectra.BRIGHTEST_CELLS_SQL),
    "cell_week_lightcurve": (spectra.cell_week_lightcurve, spectra.CELL_WEEK_LIGHTCURVE_SQL),
    "weekly_count_update": (store.weekly_count_update, store.WEEKLY_COUNT_UPDATE_SQL),
    "cumulative_counts": (store.cumulative_counts, store.CUMULATIVE_COUNTS_SQL),
    "counts_union": (store.counts_union, store.COUNTS_UNION_SQL),
    "replace_counts": (store.replace_counts, store.REPLACE_COUNTS_SQL),
    "store_backfill_resume": (store.store_backfill_resume, store.STORE_BACKFILL_RESUME_SQL),
    "result_csv_export": (store.result_csv_export, store.RESULT_CSV_EXPORT_SQL),
    "store_validation": (store.store_validation, store.STORE_VALIDATION_SQL),
    "sky_order": (store.sky_order, store.SKY_ORDER_SQL),
    "cell_total_counts": (image.cell_total_counts, image.CELL_TOTAL_COUNTS_SQL),
    "band_sums": (image.band_sums, image.BAND_SUMS_SQL),
    "band_maxima": (image.band_maxima, image.BAND_MAXIMA_SQL),
    "pixel_rectangular": (image.pixel_rectangular, image.PIXEL_RECTANGULAR_SQL),
    "pixel_sinusoidal": (image.pixel_sinusoidal, image.PIXEL_SINUSOIDAL_SQL),
    "rgb_channels": (image.rgb_channels, image.RGB_CHANNELS_SQL),
    "rgb_normalize": (image.rgb_normalize, image.RGB_NORMALIZE_SQL),
    "raster_splat": (image.raster_splat, image.RASTER_SPLAT_SQL),
    "raster_canvas": (image.raster_canvas, image.RASTER_CANVAS_SQL),
    "raster_grayscale": (image.raster_grayscale, image.RASTER_GRAYSCALE_SQL),
    "raster_marker": (image.raster_marker, image.RASTER_MARKER_SQL),
    "raster_splat_fine": (image.raster_splat_fine, image.RASTER_SPLAT_FINE_SQL),
    "sky_image_render": (image.sky_image_render, image.SKY_IMAGE_RENDER_SQL),
    "pending_files": (landing.pending_files, landing.PENDING_FILES_SQL),
    "staging_reconcile": (landing.staging_reconcile, landing.STAGING_RECONCILE_SQL),
    "events_csv_stage": (interchange.events_csv_stage, interchange.EVENTS_CSV_STAGE_SQL),
    "approx_heavy_cells": (estimates.approx_heavy_cells, estimates.APPROX_HEAVY_CELLS_SQL),
    "weekly_manifest": (landing.weekly_manifest, landing.WEEKLY_MANIFEST_SQL),
    "energy_axis": (spectra.energy_axis, spectra.ENERGY_AXIS_SQL),
    "streaming_cell_counts": (streaming.streaming_cell_counts, spectra.CELL_BIN_COUNTS_SQL),
    "streaming_event_dedup": (streaming.streaming_event_dedup, streaming.STREAMING_EVENT_DEDUP_SQL),
    "streaming_weekly_summary": (streaming.streaming_weekly_summary, streaming.STREAMING_WEEKLY_SUMMARY_SQL),
    "streaming_store_update": (streaming.streaming_store_update, store.STORE_BACKFILL_RESUME_SQL),
}
