"""Binary files in the shared folder, written and read inside tasks.

A task writes under a name of its own and reports it in its result rows. Only
reported files count, so a task that is run again leaves at most an unused file.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def _place(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_new(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` to a new file of ``folder`` and return the file's name."""
    fs, path = _place(folder)
    fs.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    with fs.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return f"{folder}/{name}"


def read_part(uri: str, start: int = 0, size: int | None = None) -> bytes:
    """``size`` bytes of a file from ``start``; a negative ``start`` counts from its end."""
    fs, path = _place(uri)
    with fs.open_input_file(path) as file:
        begin = start if start >= 0 else file.size() + start
        return file.read_at(file.size() - begin if size is None else size, begin)
