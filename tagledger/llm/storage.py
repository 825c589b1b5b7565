"""Files that tasks read and write themselves, in any store that the cluster shares.

Paths are written as Spark writes them (``file:/...``, ``hdfs://...``, ``s3://...``).
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


class NewFile:
    """A file that appears under its name only when it is complete, so that a lost task leaves none.

    A task that runs twice writes the same file twice; the last one stays.
    """

    def __init__(self, path: str):
        self.store, self.path = opened(path)
        folder, _, name = self.path.rpartition("/")
        self.store.create_dir(folder, recursive=True)
        self.draft = f"{folder}/_{name}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.stream = self.store.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.store.move(self.draft, self.path)
