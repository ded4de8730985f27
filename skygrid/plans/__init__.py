"""End-to-end jobs.  Each public job is a function of ``(spark, tables_dir)`` that reads the
input tables from ``tables_dir`` and returns a DataFrame."""
