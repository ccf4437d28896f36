"""Read tokenizer files on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    if (size := os.path.getsize(path)) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
