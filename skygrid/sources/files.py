"""Filesystem access for the few places that touch files directly: the FITS data source,
PNG tiles, streaming snapshots and the count store's commit files."""

from __future__ import annotations

import os
import uuid


def filesystem_for(path: str):
    """(pyarrow filesystem, path inside it) for a local path, a file: URI or a remote URI."""
    from pyarrow import fs as pafs

    p = path.replace("s3a://", "s3://", 1) if path.startswith("s3a://") else path
    if p.startswith("file:"):
        p = p[len("file:"):]
    if "://" in p:
        return pafs.FileSystem.from_uri(p)
    return pafs.LocalFileSystem(), os.path.abspath(p)


def read_small(path: str) -> bytes | None:
    """The bytes of a small file, or None when it does not exist."""
    from pyarrow import fs as pafs

    filesystem, p = filesystem_for(path)
    if filesystem.get_file_info(p).type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(p) as f:
        return f.read()


def write_small(path: str, data: bytes) -> None:
    """Write a small file (creating its folder).  It gets its name only once it is whole."""
    filesystem, p = filesystem_for(path)
    filesystem.create_dir(p.rsplit("/", 1)[0], recursive=True)
    part = f"{p}.{uuid.uuid4().hex[:8]}.part"
    with filesystem.open_output_stream(part) as f:
        f.write(data)
    filesystem.move(part, p)


def list_names(folder: str) -> list[str]:
    """Names of the files directly inside ``folder`` (empty if it does not exist)."""
    from pyarrow import fs as pafs

    filesystem, p = filesystem_for(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.File)
