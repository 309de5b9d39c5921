"""Binary files in the cluster's shared work folder.

They outlive the executor that made them. Files are written under a name that no other task
attempt uses; a list of the finished files, returned through Spark, says which count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A new binary file in ``folder`` (a path or URI) as (its URI, an output stream)."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out


@contextmanager
def stored_file(uri: str) -> Iterator[object]:
    """Random access to a stored binary file."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        yield file
