"""Parquet tables that change from one state to the next in a single step.

The rows lie in folders below the table's path, and small numbered lists in
``_versions`` name the folders that make up the table.  New rows go to new
folders first; they appear, and what they replace disappears, when the next list
does.  A reader therefore sees the table before or after a change and never a mix,
and a writer that dies half-way has changed nothing.

Folders that are no longer listed stay for readers that still use them.  A writer
removes those that it wrote itself some versions later; what a stopped
writer left behind can be found with ``unlisted``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Further versions for which a writer keeps a replaced folder.
KEEP_VERSIONS = 10


class VersionedTable:
    """One table, for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, keep: int = KEEP_VERSIONS):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self._fs = self._hadoop_path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._number = 0
        # What this writer made, with the last version that listed it.
        self._own: dict[str, int] = {}

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, folder: str) -> list[str]:
        place = self._hadoop_path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(place)] if self._fs.exists(place) else []

    def folders(self) -> list[str]:
        """The folders that make up the table now, relative to its path."""
        lists = [n for n in self._names("_versions") if n.endswith(".json")]
        if not lists:
            return []
        self._number = int(max(lists)[: -len(".json")])
        stream = self._fs.open(self._hadoop_path(f"_versions/{max(lists)}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, schema: str, folders: list[str] | None = None) -> DataFrame:
        """The rows of the table, or of some of its folders, with the columns of ``schema``."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", self.path).parquet(*(f"{self.path}/{f}" for f in folders))
        return rows.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)))

    def new_folder(self) -> str:
        """A name for a folder to write to; its subfolders may be listed one by one."""
        name = f"version={uuid.uuid4().hex[:12]}"
        self._own[name] = self._number
        return name

    def parts(self, folder: str) -> list[str]:
        """The partitions that a folder was written in, such as ``day=2026-03-01``."""
        return sorted(n for n in self._names(folder) if "=" in n)

    def switch(self, folders: list[str]) -> None:
        """Make the table consist of these folders.

        Fails, changing nothing, if another writer changed the table after
        this one last looked at its folders.
        """
        number = self._number + 1
        name, draft = f"_versions/{number:012}.json", self._hadoop_path(f"_versions/.{uuid.uuid4().hex}")
        out = self._fs.create(draft)
        out.write(json.dumps(folders).encode())
        out.close()
        if self._fs.exists(self._hadoop_path(name)) or not self._fs.rename(draft, self._hadoop_path(name)):
            self._fs.delete(draft, False)
            raise RuntimeError(f"another writer has changed {self.path}")
        self._number = number
        self._own[name] = number
        self._remove_replaced({f.split("/")[0] for f in folders})

    def _remove_replaced(self, listed: set[str]) -> None:
        for name, last in list(self._own.items()):
            if name in listed:
                self._own[name] = self._number
            elif last < self._number - self.keep:
                self._fs.delete(self._hadoop_path(name), True)
                del self._own[name]

    def unlisted(self) -> list[str]:
        """Folders that are not part of the table: replaced, being written, or left by a stopped writer."""
        listed = {f.split("/")[0] for f in self.folders()}
        return sorted(n for n in self._names("") if n.startswith("version=") and n not in listed)
