"""Starting a stream with settings under which its state can grow with the feed."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from proglens.session import DEFAULT_CONF

STATE_CONF = {key: value for key, value in DEFAULT_CONF.items() if key.startswith("spark.sql.streaming.stateStore.")} | {
    # Counting the state's rows costs a lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}
# A cluster that is still starting reports few cores.
MIN_PARTITIONS = 8

_starting = Lock()


def start_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start `writer`, a stream of `spark`, and leave the session's settings as they were.

    State goes to RocksDB unless the session names a provider: Spark's default
    keeps all of it on the executors' heaps. Every partition commits files in
    every batch, so the stream gets no more of them than the cluster has cores;
    `proglens.stream.partitions` sets another number. A checkpoint keeps the
    provider and the partitions of its first run.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _starting:
        fitting = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS))
        settings = {key: value for key, value in STATE_CONF.items() if spark.conf.get(key, None) is None}
        settings["spark.sql.shuffle.partitions"] = spark.conf.get("proglens.stream.partitions", str(fitting))
        before = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            return writer.start()   # the stream takes a copy of the settings
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
