"""Binary files in storage that all executors share.

Tasks write each file under a name of their own attempt and then move it into
place, so a task that is repeated after a lost executor leaves one whole file.
Files of a local or mounted folder are memory-mapped; files of another store
are first copied to the worker's own temporary folder.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs

_ALIGN = 8


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def write_arrays(uri: str, head: dict, arrays: dict[str, np.ndarray]) -> None:
    """Write ``head`` (JSON values) and named arrays to one file, in place as a whole."""
    store, path = _open(uri)
    head = {"values": head, "arrays": [[n, a.dtype.str, len(a)] for n, a in arrays.items()]}
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % _ALIGN)
    attempt = f"{os.path.dirname(path)}/_{uuid.uuid4().hex}"
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(attempt) as out:
        out.write(len(text).to_bytes(8, "little") + text)
        for array in arrays.values():
            out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
            out.write(b"\0" * (-array.nbytes % _ALIGN))
    store.move(attempt, path)


@lru_cache(maxsize=1)
def _own_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="folio-maps-")


def map_arrays(uri: str) -> tuple[dict, dict[str, np.ndarray]]:
    """``head`` and the arrays of a file, memory-mapped."""
    store, path = _open(uri)
    if not isinstance(store, fs.LocalFileSystem):
        own = os.path.join(_own_folder().name, uuid.uuid4().hex)
        fs.copy_files(path, own, source_filesystem=store,
                      destination_filesystem=fs.LocalFileSystem())
        path = own
    # A plain view: each look-up in a memmap would take several times as long.
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    at = 8 + int.from_bytes(data[:8].tobytes(), "little")
    head = json.loads(data[8:at].tobytes())
    arrays = {}
    for name, kind, size in head["arrays"]:
        nbytes = np.dtype(kind).itemsize * size
        arrays[name] = data[at:at + nbytes].view(kind)
        at += nbytes + -nbytes % _ALIGN
    return head["values"], arrays
