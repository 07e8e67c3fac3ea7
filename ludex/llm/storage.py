"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ludex.runtime import ensure_checkpoint_dir

#: Settings that hold while a step is written.
STEP_SETTINGS = {
    # Otherwise shuffle files stay until the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Otherwise up to 64 MB of texts go to Python at once, and each task holds them several times over.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Queries that end within this block run with ``STEP_SETTINGS``."""
    before = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    try:
        for key, value in STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str, compression: str = "zstd", partition_by: str | None = None) -> DataFrame:
    """``df`` written as a table, in a folder for each value of ``partition_by``, and read back.

    Cuts the lineage, so a lost executor costs the tasks it was running and
    not the steps before them, and every later branch sees the same rows.
    Nothing reads the step's shuffle files after that, so they go at once.
    """
    path = new_folder(df.sparkSession, name)
    with _step_settings(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
