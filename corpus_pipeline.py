"""From crawled documents to token files, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of the table ``documents``; the last returns what it wrote.  :func:`run` writes
every stage's result and reads it back for the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, jaccard_join, language_id, source_mixing
from touchline.llm.jobs import write_and_read_tokens
from touchline.session import new_scratch_dir
from touchline.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language: null texts and texts without a letter."""
    found = language_id.language(F.col("text"), language_id.learn_profiles(docs))
    return docs.withColumn("__found", found).filter(F.col("__found.lang") != language_id.UNDETERMINED).drop("__found")


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones."""
    groups = jaccard_join.join_similar(docs)
    repeats = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.filter("benchmark_hits.n_hit = 0").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target sizes; a document taken twice comes as two rows."""
    return source_mixing.emit_copies(docs, source_mixing.mix_sources(docs))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns each written document's place, length and checksum."""
    return write_and_read_tokens(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        folder = new_scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
