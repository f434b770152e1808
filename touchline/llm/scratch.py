"""Intermediate tables on the cluster's shared storage that are removed after use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import new_scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new shared folder that is deleted, with all it holds, when the block ends."""
    folder = new_scratch_dir(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written once and read back; the files go when the block ends.

    Results that leave the block must be written or checkpointed in it.
    """
    with temporary_folder(df.sparkSession, purpose) as folder:
        df.write.option("compression", "zstd").parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
