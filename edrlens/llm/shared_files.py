"""Read and write plain files in folders that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it. Takes a URI, also as Spark writes it, or an absolute path."""
    if uri.startswith("file:/"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A name that no other attempt of a task uses: as a URI, and within its file system.

    A task that is tried again writes another file. What counts is the table that lists the
    files of the attempts that ended well.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system, f"{path.rstrip('/')}/{name}"
