"""Small filesystem helpers for the few steps Spark's writers cannot express.

Spark names its own part files, so writing one CSV per listener and day under a chosen name,
or flipping a pointer to a finished folder, goes through `pyarrow.fs`, which speaks to local
disks, HDFS and object stores from the driver and from executors alike.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path inside it for a local path or a URI (file:, hdfs:, s3:, gs:, ...)."""
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def join(root: str, relative: str) -> str:
    return root.rstrip("/") + "/" + relative.lstrip("/")


def write_text(path: str, text: str) -> None:
    """Write a small text file atomically where the filesystem renames atomically (temp file, then move)."""
    filesystem, p = resolve(path)
    parent = p.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    filesystem.move(tmp, p)


def read_text(path: str) -> str | None:
    filesystem, p = resolve(path)
    if filesystem.get_file_info(p).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(p) as src:
        return src.read().decode("utf-8")


def exists(path: str) -> bool:
    filesystem, p = resolve(path)
    return filesystem.get_file_info(p).type != pafs.FileType.NotFound
