"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class NewFile:
    """A file of its own for one task attempt.

    The name is new each time, so a rerun task never touches what another attempt
    wrote. Readers go by the index that Spark keeps of successful tasks, so files of
    lost attempts are never read.
    """

    def __init__(self, folder: str, suffix: str):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
        system, path = _located(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream, self.size = system.open_output_stream(path, compression=None), 0

    def write(self, data: bytes) -> int:
        """Append ``data``; returns the offset at which it begins."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        self.stream.close()


def read_range(path: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` on."""
    system, name = _located(path)
    with system.open_input_file(name) as file:
        return file.read_at(length, offset)


def read_whole(path: str) -> bytes:
    """All bytes of a small file."""
    system, name = _located(path)
    with system.open_input_stream(name, compression=None) as file:
        return file.read()
