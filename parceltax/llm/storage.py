"""Shared files: written tables between steps, and files that tasks write themselves."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from parceltax.session import scratch_dir

_LOADED: dict[str, Any] = {}

#: Rows of texts that go to Python at a time.
TEXT_ROWS = 1000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` from a Parquet table written in the shared folder.

    Later steps read the table, so a lost executor never runs the earlier steps again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, for files that tasks write and read directly."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def small_text_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in small batches, for this session from now on.

    Spark counts a batch's rows, not its bytes, and its usual 10,000 long texts fill a worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)


def shipped_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file of a few megabytes, sent once to each executor."""
    system, name = file_system(path)
    with system.open_input_stream(name) as stream:
        return spark.sparkContext.broadcast(stream.read())


def loaded(kind: str, data: bytes, build: Callable[[bytes], Any]) -> Any:
    """What ``build`` makes of a file's bytes, made once in each Python worker."""
    key = f"{kind}:{hashlib.sha256(data).hexdigest()}"
    if key not in _LOADED:
        _LOADED[key] = build(data)
    return _LOADED[key]
