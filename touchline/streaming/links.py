"""Anchors of page fetches, extracted continuously as fetches arrive.

Extraction is row-wise, so the stream is stateless: each new file of fetches is
parsed and its anchors appended to the link table.  The file sink and the
checkpoint together give exactly-once output: a restart resumes after the last
committed batch, and a batch that was cut off is written again under the same
batch id, replacing its partial files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.operators.pages import page_links
from touchline.sources.tables import read_stream


def start_page_links_stream(spark: SparkSession, pages_path: str, links_path: str, checkpoint_path: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream from ``pages_path`` into the link table at ``links_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """
    pages = read_stream(spark, pages_path, schemas.SITE_PAGES, max_files_per_trigger)
    writer = (
        page_links(pages).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(links_path)


def read_links(spark: SparkSession, links_path: str) -> DataFrame:
    """The link table written by the stream (committed batches only)."""
    return spark.read.schema(page_links_schema()).parquet(links_path)


def page_links_schema():
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    return StructType([
        StructField("page_id", LongType(), True),
        StructField("link_pos", IntegerType(), True),
        StructField("href", StringType(), True),
        StructField("text", StringType(), True),
    ])
