"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from proglens.session import checkpoint_dir


_made: ContextVar[list[Scratch] | None] = ContextVar("made", default=None)


@contextmanager
def folders_made() -> Iterator[list[Scratch]]:
    """Lists the folders that the code inside makes, so that a caller who has stored the result can delete them."""
    made: list[Scratch] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


class Scratch:
    """Parquet tables of one job run.

    Storing a table cuts its lineage, so a lost executor never repeats the work
    behind it, and fixes values that depend on how rows were partitioned.
    Tables live in a new folder of their own below the checkpoint folder and
    go when dropped, or when the application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._fs, path = self._open(self._root)
        self._fs.deleteOnExit(path)
        if (made := _made.get()) is not None:
            made.append(self)

    def _open(self, where: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(where)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and return the table read back, columns and types unchanged."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            self._fs.delete(self._open(self.path(name))[1], True)

    def delete(self, reading: DataFrame) -> bool:
        """Delete the whole folder unless `reading` still reads a table in it."""
        name = self._root.rsplit("/", 1)[1]
        if any(f"/{name}/" in file for file in reading.inputFiles()):
            return False
        self._fs.delete(self._open(self._root)[1], True)
        return True
