"""Files that tasks write and read themselves, in a folder that all executors share."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is whole, so that a task can be run again."""
    files, path = fs.FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    files.create_dir(folder)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. On a mounted file system it is mapped into memory, not copied."""
    files, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(files, fs.LocalFileSystem)
        else files.open_input_file(path)
    )
