"""Storage of the seven model tables as Parquet folders with fixed schemas.

``<model_dir>/<table>`` holds one table.  Writes replace the table (overwrite,
never append: appending a second load would repeat every id and fan out joins).
The seven writes are separate: a stop between them leaves some tables new and some
old, and rerunning the load repairs that, since a load over the same staging rows
writes the same rows and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas


def model_table_path(model_dir: str, name: str) -> str:
    return os.path.join(model_dir, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` reduced and cast to the declared columns of model table ``name``."""
    schema = schemas.MODEL_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_model_table(df: DataFrame, model_dir: str, name: str) -> None:
    conform(df, name).write.mode("overwrite").parquet(model_table_path(model_dir, name))


def read_model_table(spark: SparkSession, model_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_TABLES[name]).parquet(model_table_path(model_dir, name))
