"""Append-only tables made of immutable batches, and their compaction.

Each append writes a new sub-folder, so appends from concurrent runs never
share a staging directory, and a batch is either fully there or absent.
Readers take the union of all batches.

Compaction writes one new file set and then a small file that names it and the
batches it holds. That file makes the switch: until it is complete, readers see
the old batches, afterwards the new files and what was appended meanwhile. A
stop at any moment therefore loses no row and doubles none.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.export import create_new_text, hadoop_path, path_exists, read_small_text, write_small_text

#: Last line of a complete switch file.
END = "."
#: Folder of batches that no reader needs any more.
ASIDE = "_superseded"


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _names(self, pattern: str) -> list[str]:
        p, fs = hadoop_path(self.spark, f"{self.path}/{pattern}")
        return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])

    def _switch(self) -> tuple[int, str | None, set[str]]:
        """Number of the newest switch file, the file set that it names and the batches that this one holds."""
        switches = self._names("_compacted-*")
        newest = int(switches[-1].rsplit("-", 1)[1]) if switches else 0
        for path in reversed(switches):
            lines = (read_small_text(self.spark, path) or "").split("\n")
            if lines[-1] == END:
                return newest, lines[0], set(lines[1:-1])
        return newest, None, set()

    def _parts(self) -> tuple[list[str], int, set[str]]:
        """What readers see, the number of the newest switch file and the batches that they no longer see."""
        number, packed, held = self._switch()
        # one listing call: the success markers of all complete batches
        done = [m.rsplit("/", 2)[1] for m in self._names("batch-*/_SUCCESS")]
        return [*([packed] if packed else []), *(b for b in done if b not in held)], number, held

    def _rows(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{p}" for p in parts))

    def read(self) -> DataFrame:
        return self._rows(self._parts()[0] if self.exists() else [])

    def append(self, df: DataFrame) -> None:
        """Adds the rows of ``df`` as one batch; columns it lacks are null."""
        self._write(df, self._new_name())

    def adopt(self, folder: str) -> None:
        """Makes a folder of Parquet files with the table's columns its newest batch; nothing if there is no such folder."""
        src, fs = hadoop_path(self.spark, folder)
        if not fs.exists(src):
            return
        batch = f"{self.path}/{self._new_name()}"
        dst, _ = hadoop_path(self.spark, batch)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {folder} to {self.path}")
        write_small_text(self.spark, f"{batch}/_SUCCESS", "")

    def _new_name(self) -> str:
        return f"batch-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, name: str) -> None:
        columns = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*columns).write.mode("errorifexists").parquet(f"{self.path}/{name}")

    def compact(self, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Rewrites all batches as one file set, of the rows that ``keep`` returns.

        The batches stay on disk until the next compaction, so that running
        queries can finish; that one moves them to the folder ``_superseded``,
        which can be emptied at any time. Of two compactions at once, one
        raises and changes nothing.
        """
        if not self.exists():
            return
        parts, number, held = self._parts()
        left = self._set_aside(held)
        if not parts:
            return
        name = f"packed-{uuid.uuid4().hex}"
        self._write(keep(self._rows(parts)).hint("rebalance"), name)
        switch = "\n".join([name, *parts, *left, END])
        if not create_new_text(self.spark, f"{self.path}/_compacted-{number + 1:09d}", switch):
            raise RuntimeError(f"another compaction of {self.path} has finished meanwhile")

    def _set_aside(self, names: set[str]) -> list[str]:
        """Moves batches out of the table's folder; returns those that could not be moved."""
        left = []
        for name in names:
            old, fs = hadoop_path(self.spark, f"{self.path}/{name}")
            if fs.exists(old):
                aside, _ = hadoop_path(self.spark, f"{self.path}/{ASIDE}/{name}")
                fs.mkdirs(aside.getParent())
                if not fs.rename(old, aside):
                    left.append(name)
        return left
