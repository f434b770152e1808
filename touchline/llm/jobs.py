"""Jobs over the corpus tables: ``documents``, ``labels``, ``benchmark``, ``conversations``, ``embeddings`` and ``pages``.

Each job takes (spark, data_dir), applies one operator to a whole table and returns a
compact row per record: its decision, or digests of what the operator wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (chat_format, decontamination, jaccard_join, language_id, language_model, quality, source_mixing,
                           token_archive, url_filter, vector_search, warc, whitening)
from touchline.llm.held_out import remainder
from touchline.llm.scratch import temporary_folder
from touchline.sources.tables import table_path

GOOD_FROM = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (("net/", url_filter.BLOCK), ("example.net/en/", url_filter.ALLOW), ("example.com/de/", url_filter.BLOCK),
             ("org/fr/", url_filter.ALLOW))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.7).

    Labels of held-out documents, a quarter of all, are not learned from.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(remainder(F.col("doc_id"), 4) != 2)
    model = quality.learn_quality(docs, labels)
    scored = docs.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, items found and their digest."""
    found = decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (hits["n_hit"] > 0).alias("contaminated"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, one row per turn, and digest what is read back from the output.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` all text under the loss mask.
    """
    chats = chat_format.gather_turns(conversations)
    out = chats.select("conv_id", chat_format.format_chat(chat_format.canonical_turns(chats)).alias("chat"))
    text, mask = F.col("chat.formatted"), F.col("chat.loss_mask")
    read = out.select("conv_id", chat_format.read_turns(text).alias("turns"), chat_format.read_loss_text(text, mask).alias("loss"),
                      F.length(text).cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: each one's size, its source's size and target, and the words taken."""
    mix = source_mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join.join_similar(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL and the rule behind it; pages no rule fits are allowed."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    return pages.withColumn("judged", url_filter.judge_url(F.col("host"), F.col("path"), URL_RULES)).select(
        "page_id", "host", "path", "judged.rule", "judged.verdict")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: start, length and checksum of each.

    The tokenizer's folder is ``tokenizer_dir`` or the environment variable TOKENIZER_DIR.
    """
    return write_and_read_tokens(_table(spark, data_dir, "documents"), tokenizer_dir)


def write_and_read_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """As :func:`token_files`, for any documents."""
    spark = docs.sparkSession
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with temporary_folder(spark, "token-files") as folder:
        blocks = token_archive.write_token_files(docs, folder, tokenizer, END_ID)
        return token_archive.read_documents(spark, folder, blocks).checkpoint()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.whole_steps(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    The language column of held-out documents, a third of all, is not learned from.
    """
    docs = _table(spark, data_dir, "documents")
    profiles = language_id.learn_profiles(docs.filter(remainder(F.col("doc_id"), 3) != 1))
    found = docs.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
                        language_id.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then look every URL up in the index and read its records."""
    pages = _table(spark, data_dir, "pages")
    with temporary_folder(spark, "page-archive") as folder:
        index = warc.write_archive(pages, folder)
        records = warc.read_captures(warc.look_up(pages, index, folder), folder, with_payload=False)
        return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").checkpoint()


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened principal components of every vector, one row each.

    Components become whole steps of 1/64 first, so that sums are exact.  ``deviation`` is
    null where it does not fit 64 bits.
    """
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.stepped(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model, and under word counts alone.

    Held-out documents, a seventh of all, are not learned from.
    """
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), remainder(F.col("doc_id"), 7) != 2)
    return scores.select("doc_id", (remainder(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
