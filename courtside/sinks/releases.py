"""Releases: several tables that change together.

A release is one small file that names the data folder of every table.  It appears under its final
name in a single rename once all tables are complete, so readers see all new tables or none, and a
build that fails leaves the releases before it as they were.  Every release stays readable by its
label; publishing a label again adds a newer file, which readers then take.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Releases:
    """The releases kept under one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.folder = spark, f"{root.rstrip('/')}/releases"
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _pointers(self) -> dict[str, tuple[int, str]]:
        """Newest number and file of every label."""
        newest: dict[str, tuple[int, str]] = {}
        if self._files.exists(self._path(self.folder)):
            for entry in self._files.listStatus(self._path(self.folder)):
                label, _, number = entry.getPath().getName().removesuffix(".json").rpartition("-v")
                if label and number.isdigit():
                    newest[label] = max(newest.get(label, (0, "")), (int(number), entry.getPath().toString()))
        return newest

    def labels(self) -> list[str]:
        return sorted(self._pointers())

    def publish(self, label: str, locations: dict[str, str]) -> None:
        """Show the complete data in ``locations`` (table name to folder) as release ``label``."""
        number = self._pointers().get(label, (0, ""))[0] + 1
        draft = self._path(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(locations).encode()))
        stream.close()
        if not self._files.rename(draft, self._path(f"{self.folder}/{label}-v{number}.json")):
            raise RuntimeError(f"release {label} was published by another run at the same time")

    def locations(self, label: str | None = None) -> dict[str, str]:
        """Data folder of every table of a release, by default the one with the greatest label."""
        pointers = self._pointers()
        _, path = pointers[label or max(pointers)]
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, table: str, label: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.locations(label)[table])
