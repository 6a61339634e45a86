"""Numbered records of which stored folders make up a table, so that changes take effect all at once.

Data is written to new folders first and never over old ones. A change then
adds one small record that names the folders in use from now on. Readers
follow the newest record: they see the table before or after the change, and
a run stopped on the way leaves nothing but folders that no record names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Ledger:
    """The records below ``root``, one small JSON file each, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._files = self._path("records").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.fs.Path(f"{self.root}/{name}")

    def new_folder(self) -> str:
        """Name of a folder for new data, relative to the root; nothing else uses it."""
        return f"data/{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def size(self, folder: str) -> int:
        """Bytes stored in a folder."""
        return self._files.getContentSummary(self._path(folder)).getLength()

    def numbers(self) -> list[int]:
        """Numbers of all records, oldest first."""
        folder = self._path("records")
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def read(self, number: int) -> dict:
        stream = self._files.open(self._path(f"records/{number:08d}.json"))
        try:
            return json.loads(bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)))
        finally:
            stream.close()

    def latest(self) -> dict:
        """The newest record, or an empty one."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else {}

    def add(self, record: dict, after: int | None = None) -> int:
        """Make ``record`` the newest one and return its number.

        The file is written under another name and renamed, so no reader meets
        half of it. ``after`` is the number of the record that this one builds
        on; if another writer was faster, the call fails and changes nothing.
        """
        after = (self.numbers() or [0])[-1] if after is None else after
        draft, number = self._path(f"drafts/{uuid.uuid4().hex}"), after + 1
        stream = self._files.create(draft)
        stream.write(json.dumps(record).encode())
        stream.close()
        self._files.mkdirs(self._path("records"))
        target = self._path(f"records/{number:08d}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise RuntimeError(f"record {number} of {self.root} was added by another writer")
        return number
