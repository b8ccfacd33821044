"""Writing job outputs as Parquet tables.

Every write overwrites its target, so rerunning a job over the same inputs
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proglens.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite `path` with `df` and return the table read back from storage.

    Reading back cuts the lineage: callers of the result never recompute the
    job that produced it.
    """
    # Static: partitions that the new data lacks go too.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With its known schema, a table without rows can be read as well.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace only the partitions of `path` that `df` holds rows for.

    `df` may be computed from the table at `path` itself: it is checkpointed
    to the shared checkpoint folder first, so the write never reads the files
    it is replacing.
    """
    staged = cut_lineage(df)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished table (one with a _SUCCESS marker) sits at `path`."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable eager checkpoint of `df` in the shared checkpoint folder.

    The returned frame reads the checkpoint files, so later stages never
    recompute the lineage, even after executors are lost. The job that writes
    the files reuses the shuffle output of the job that counts the rows, so
    only the stages after the last shuffle run twice; persisting `df` first
    to avoid that was measured slower (the columnar cache build costs more).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
