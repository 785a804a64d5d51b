"""Which folder holds the valid content of each warehouse table.

A table that is replaced wholly gets a new folder.  One small record names the
folders of all tables, and writing the next record switches every replaced
table at once: a job that stops before it leaves all old tables, one that
stops after it all new ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class TableVersions:
    """The numbered records below ``root``; the last complete one is valid."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._root = root
        self._path = self._context._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(self._context._jsc.hadoopConfiguration())
        self._records = f"{root}/versions/records"
        self._written: list[int] = []

    def new_folder(self, table: str) -> str:
        return f"{self._root}/versions/{table}-{uuid.uuid4().hex[:12]}"

    def current(self) -> tuple[int, dict[str, str]]:
        """Number and content of the valid record: table name to folder name (none at first)."""
        for number in sorted(self._numbers(), reverse=True):
            stream = self._files.open(self._record(number))
            try:
                text = self._context._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                return number, json.loads(text)
            except ValueError:  # its writer stopped part way, so the record before it holds
                continue
        return 0, {}

    def switch(self, folders: dict[str, str]) -> tuple[int, dict[str, str]]:
        """Make ``folders`` the content of their tables, in one step.

        Fails when another job writes a record at the same time.  Of the
        records of this run only the last two stay.
        """
        _, valid = self.current()
        number = max(self._numbers(), default=0) + 1
        valid = valid | folders
        stream = self._files.create(self._record(number), False)
        stream.write(bytearray(json.dumps(valid).encode()))
        stream.close()
        self._written.append(number)
        if len(self._written) > 2:
            self._files.delete(self._record(self._written.pop(0)), False)
        return number, valid

    def remove_at_end(self, folder: str) -> None:
        """Remove a folder of this run when the application ends; until then its readers go on."""
        self._files.deleteOnExit(self._path(folder))

    def _record(self, number: int):
        return self._path(f"{self._records}/{number:012d}.json")

    def _numbers(self) -> list[int]:
        if not self._files.exists(self._path(self._records)):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(self._records))]
        return [int(name.split(".")[0]) for name in names if name.endswith(".json")]
