"""skygrid: photon event tables to sky-grid spectra, cumulative count maps and sky images.

Every job is a DataFrame transformation that runs on the cluster.  The packages are:

- ``functions``: column expressions (sky cells, energy bins, validity, text forms) and the
  small per-task helpers for FITS headers and PNG encoding.
- ``sources``: table loading, FITS decoding, CSV staging and export, the week-partitioned
  count store and the landing-area listings.
- ``operators``: DataFrame -> DataFrame building blocks (spectra, history, bands, raster,
  approximate summaries, clusters, event hygiene).
- ``plans``: the end-to-end jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the counting, dedup and ingest jobs.
"""

from skygrid.params import Bands, EnergyAxis, Grid

__all__ = ["Bands", "EnergyAxis", "Grid"]
