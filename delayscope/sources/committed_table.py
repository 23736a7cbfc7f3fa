"""A stored table that is read in whole states only.

Every change first writes its rows to a new folder, then adds a small commit
file that lists the folders the table now consists of. The commit file appears
at once, under the next free number, and no file is changed afterwards. A
reader therefore sees the table before a change or after it, never between,
and a writer that stops half way leaves the last state in place. Of two writers
that change the table together, the later one starts again from the other's list.

Folders that no longer belong to the table stay, since a reader may still be at
work on them; delete them when none is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CommittedTable:
    """The table at ``path``, with the columns of ``schema``; empty until it is written to."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._commits = self._hadoop.Path(f"{self.path}/commits")
        self._fs = self._commits.getFileSystem(self._conf)

    def _state(self) -> tuple[int, list[str]]:
        """The number of the last commit (0 if there is none) and the folders it lists."""
        if not self._fs.exists(self._commits):
            return 0, []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._commits)]
        last = max((int(name) for name in names if name.isdigit()), default=0)
        if not last:
            return 0, []
        stream = self._fs.open(self._hadoop.Path(self._commits, f"{last:012}"))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return last, text.split()

    def _commit(self, change: Callable[[list[str]], list[str]]) -> None:
        """List the changed folders in the next commit; begin again if another writer took its number."""
        context = self._hadoop.FileContext.getFileContext(self._commits.toUri(), self._conf)
        kinds = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(kinds, 0)
        while True:
            last, folders = self._state()
            draft = self._hadoop.Path(self._commits, f"draft-{uuid.uuid4().hex}")
            stream = self._fs.create(draft)
            stream.write(bytearray("\n".join(change(folders)).encode()))
            stream.close()
            target = self._hadoop.Path(self._commits, f"{last + 1:012}")
            try:
                context.rename(draft, target, options)
                return
            except Exception:
                self._fs.delete(draft, False)
                if not self._fs.exists(target):
                    raise

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        rows.select(*columns).write.parquet(f"{self.path}/data/{folder}")
        return folder

    def read(self) -> DataFrame:
        """The rows of the last commit; later changes don't reach this DataFrame."""
        _, folders = self._state()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` and keep every earlier row."""
        folder = self._write(rows)
        self._commit(lambda folders: [*folders, folder])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content; they may be read from this table."""
        folder = self._write(rows)
        self._commit(lambda _: [folder])

    def clear(self) -> None:
        """Leave no row in the table."""
        self._commit(lambda _: [])
