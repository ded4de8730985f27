"""Streaming reads of the input tables.

A table is watched as a file stream: every new Parquet file of the table becomes input of
a later micro-batch, and the checkpoint records which files were processed, so a
restarted query neither skips nor repeats a file.  A table stored as a folder of part
files is watched as that folder; a table stored as one file is watched through its parent
folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skygrid.sources.files import filesystem_for
from skygrid.sources.tables import load, table_path


def _is_folder(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, p = filesystem_for(path)
    return filesystem.get_file_info(p).type == pafs.FileType.Directory


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` inside ``tables_dir`` as a stream, with the table's schema."""
    schema = load(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
