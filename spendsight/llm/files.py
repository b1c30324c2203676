"""Binary files in the shared folder, written and read by tasks.

Spark's writers cover tables only. Archives and token shards are plain binary
files, so tasks open them through Arrow's file systems, which take local paths
and the URIs of common stores. Each attempt of a task writes under a name of its
own and reports it in its result rows; Spark keeps the rows of one successful
attempt, so what a lost or repeated attempt wrote is never referred to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_name(stem: str, ending: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}{ending}"


def create(folder: str, name: str):
    """An output stream for a new file; the folder is made if need be."""
    store, path = store_of(folder)
    store.create_dir(path, recursive=True)
    return store.open_output_stream(f"{path}/{name}", compression=None)
