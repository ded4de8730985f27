"""Helpers for comparing job output with reference SQL run by DuckDB."""
