"""Checkpoint, trigger and state partition configuration shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def stream_writer(df: DataFrame, folder: str, interval: str | None) -> DataStreamWriter:
    """Return a checkpointed writer triggered every ``interval`` (e.g. ``"1 minute"``), or ``availableNow`` if None."""
    writer = df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state store partitions for queries started inside this block.

    A query captures the session's shuffle partition count at startup and commits one file per
    partition in every batch, which is wasteful when the session is sized for far more data than the state.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
