"""Stored tables that change by whole versions.

A table folder holds ``data``, with one folder for each write, and ``versions``, numbered files that list the partition
folders a reader opens.  Every change writes new data first and then one version file:

* readers see the table before or after a change, never between, and keep reading the version they began with;
* a write that stops half-way leaves folders that no version lists, and can simply be repeated;
* properties such as "rows up to this time are in" change in the same step as the rows.

Nothing is changed in place and nothing is deleted, so a table may be kept up by processes that did not create it.
:meth:`VersionedTable.unlisted_folders` names the data folders that the newest version has left behind, for the storage's
own clean-up.  One process at a time writes to a table; a second one fails when it meets the version of the first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    """A table at ``path``, partitioned by the date column ``partition`` (added to rows by ``date_of``)."""

    def __init__(self, spark: SparkSession, path: str, partition: str, date_of: Callable[[DataFrame], F.Column]):
        self.spark, self.path, self.partition, self.date_of = spark, path.rstrip("/"), partition, date_of

    # --- versions -----------------------------------------------------------

    def _file(self, *parts: str):
        """The file system and Hadoop path of a file of the table."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.path, *parts)))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, *parts: str) -> list[str]:
        files, folder = self._file(*parts)
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the newest version; 0 and an empty table before the first one."""
        names = [n for n in self._names("versions") if n.endswith(".json")]
        if not names:
            return 0, {"schema": None, "properties": {}, "folders": []}
        files, path = self._file("versions", names[-1])
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].split(".")[0]), json.loads(text)

    def _commit(self, number: int, state: dict) -> None:
        """Make ``state`` version ``number``: written under another name first, so that no reader meets half a file."""
        files, draft = self._file("versions", f"draft-{uuid.uuid4().hex}")
        _, final = self._file("versions", f"{number:09d}.json")
        stream = files.create(draft, False)
        stream.write(json.dumps(state).encode())
        stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"{self.path}: another process wrote version {number} meanwhile")

    # --- reading ------------------------------------------------------------

    @property
    def exists(self) -> bool:
        return self._newest()[0] > 0

    @property
    def properties(self) -> dict:
        return self._newest()[1]["properties"]

    def dates(self) -> list[str]:
        """The dates (ISO text) that hold rows."""
        return sorted({date for date, _ in self._newest()[1]["folders"]})

    def read(self, since: str | None = None, until: str | None = None, dates: Iterable[str] | None = None) -> DataFrame:
        """The newest version's rows, with the partition column; only folders of the wanted dates are opened."""
        state = self._newest()[1]
        if state["schema"] is None:
            raise FileNotFoundError(f"{self.path} has no version yet")
        schema = T.StructType.fromJson(state["schema"]).add(self.partition, T.DateType())
        wanted = None if dates is None else set(dates)
        folders = [f for d, f in state["folders"] if (since is None or d >= since) and (until is None or d <= until) and (wanted is None or d in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        data = f"{self.path}/data"
        return self.spark.read.schema(schema).option("basePath", data).parquet(*(f"{data}/{f}" for f in folders)).select(*schema.names)

    def file_sizes(self) -> dict[str, list[int]]:
        """Sizes of the data files that a reader of each date opens."""
        sizes: dict[str, list[int]] = {}
        for date, folder in self._newest()[1]["folders"]:
            files, path = self._file("data", folder)
            found = [s.getLen() for s in files.listStatus(path) if s.getPath().getName().endswith(".parquet")]
            sizes.setdefault(date, []).extend(found)
        return sizes

    def unlisted_folders(self) -> list[str]:
        """Partition folders that the newest version does not read: replaced, expired, or of a write that never ended."""
        listed = {folder for _, folder in self._newest()[1]["folders"]}
        found = [f"{write}/{part}" for write in self._names("data") for part in self._names("data", write) if "=" in part]
        return [f"{self.path}/data/{folder}" for folder in found if folder not in listed]

    # --- changes ------------------------------------------------------------

    def _write(self, rows: DataFrame, sort: list[str], spread: Callable[[DataFrame], DataFrame] | None, options: dict) -> list[list[str]]:
        """Write rows into a new data folder; returns [date, folder] of each partition that came out."""
        write = f"write=w-{uuid.uuid4().hex[:12]}"
        dated = rows.withColumn(self.partition, self.date_of(rows))
        # By default the planner deals each date to as few tasks as its size allows, and so to as few files.
        dealt = spread(dated) if spread else dated.hint("rebalance", self.partition)
        ordered = dealt.sortWithinPartitions(self.partition, *sort)
        ordered.write.options(**options).partitionBy(self.partition).parquet(f"{self.path}/data/{write}")
        parts = [n for n in self._names("data", write) if n.startswith(self.partition + "=")]
        return [[part.split("=", 1)[1], f"{write}/{part}"] for part in parts]

    def append(self, rows: DataFrame, sort: list[str], spread: Callable[[DataFrame], DataFrame] | None = None, **properties) -> None:
        """Add rows and set properties, both or neither."""
        self.replace([], rows, sort, spread, **properties)

    def replace(self, dates: Iterable[str], rows: DataFrame | None, sort: list[str] = (),
                spread: Callable[[DataFrame], DataFrame] | None = None, options: dict | None = None, **properties) -> None:
        """Put ``rows`` in place of everything stored for ``dates``; without rows, the dates are dropped."""
        number, state = self._newest()
        gone = set(dates)
        added = [] if rows is None else self._write(rows, list(sort), spread, options or {})
        schema = state["schema"] or (None if rows is None else json.loads(rows.schema.json()))
        folders = [[d, f] for d, f in state["folders"] if d not in gone] + added
        self._commit(number + 1, {"schema": schema, "properties": state["properties"] | properties, "folders": folders})
