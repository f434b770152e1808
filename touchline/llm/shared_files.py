"""Binary files on the cluster's shared storage, written by tasks that may be repeated.

Every attempt writes a file of its own name and reports it in its output rows; only the
files that the stored rows name count, so a lost or repeated attempt does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path is a local or mounted one."""
    if urlparse(uri).scheme:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def new_file(folder: str, stem: str, suffix: str) -> tuple[str, Callable]:
    """A fresh file name below ``folder`` and an open stream to write it."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Random-access reader of a file below ``folder``."""
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")
