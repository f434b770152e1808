"""Parsed page content kept from run to run, so that no page source is parsed twice.

A store folder holds two kinds of content: ``links`` (the anchors of league pages) and
``tables`` (the player and match tables of team pages).  Each kind has two Parquet tables:

* ``<kind>/content``: one row per different page source, keyed by the source's SHA-256 digest;
* ``<kind>/fetches``: the digest of every fetch seen, so that known fetches aren't even read again.

Both only grow.  Content is written before the fetches that refer to it: a run that stops in
between leaves content that the next run finds and uses.  One run at a time may write to a store.
A ``page_id`` names one fetch for good; a fetch that is stored again with another source
needs a new id to be noticed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline import schemas
from touchline.operators.joins import checked_broadcast
from touchline.sources.partitioned import exists

FETCHES = "page_id bigint, digest string"


class ParsedPages:
    """The stored content of one kind: ``parse`` maps pages to their ``page_id`` and parsed columns."""

    def __init__(self, spark: SparkSession, store_dir: str, kind: str, parse: Callable[[DataFrame], DataFrame]):
        self.spark, self.parse = spark, parse
        self.content_path = os.path.join(store_dir, kind, "content")
        self.fetches_path = os.path.join(store_dir, kind, "fetches")
        parsed = [f for f in parse(spark.createDataFrame([], schemas.SITE_PAGES)).schema if f.name != "page_id"]
        self.names = [f.name for f in parsed]
        self.content_schema = StructType([StructField("digest", StringType()), *parsed])

    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def content(self) -> DataFrame:
        """One row per different page source parsed so far."""
        return self._read(self.content_path, self.content_schema)

    def fetches(self) -> DataFrame:
        """``page_id`` and ``digest`` of every fetch seen so far."""
        return self._read(self.fetches_path, FETCHES)

    def add(self, pages: DataFrame, wanted: DataFrame) -> None:
        """Parse and keep the sources of the ``wanted`` page ids that the store doesn't hold yet.

        Only fetches not seen before are read, and of those with one source only one is parsed.
        """
        unseen = wanted.select("page_id").distinct().join(self.fetches(), "page_id", "left_anti")
        unseen = checked_broadcast(unseen)
        if unseen.isEmpty():
            return
        seen_now = pages.join(unseen, "page_id", "left_semi").select("page_id", F.sha2("html", 256).alias("digest")).checkpoint()
        to_parse = seen_now.groupBy("digest").agg(F.min("page_id").alias("page_id")).join(self.content(), "digest", "left_anti")
        to_parse = checked_broadcast(to_parse)
        if not to_parse.isEmpty():
            parsed = self.parse(pages.join(to_parse.select("page_id"), "page_id", "left_semi"))
            parsed.join(to_parse, "page_id").select("digest", *self.names).write.mode("append").parquet(self.content_path)
        seen_now.write.mode("append").parquet(self.fetches_path)

    def of(self, wanted: DataFrame) -> DataFrame:
        """``page_id`` and stored content of the ``wanted`` page ids."""
        ids = wanted.select("page_id").distinct()
        return self.fetches().join(ids, "page_id", "left_semi").join(self.content(), "digest").select("page_id", *self.names)
