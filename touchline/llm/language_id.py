"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent byte n-grams (one to three bytes of
lower-cased words) by rank.  A document is compared to every profile by the
out-of-place distance: the sum, over the document's own most frequent n-grams, of how
far their ranks lie apart, with the largest distance for an n-gram the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.held_out import sample_rank
from touchline.llm.text_arrays import bounded_slices, text_bytes
from touchline.session import scratch_root

PROFILE_SIZE = 300
TEXTS_PER_LANGUAGE = 2000
BROADCAST_LANGUAGES = 10_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class Profiles:
    """Ranked n-grams of all languages: ``ranks[i, k]`` is the rank of ``grams[i]`` in ``languages[k]``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _letters() -> np.ndarray:
    """Byte map: lower-case ASCII letters and bytes of other scripts stay, the rest becomes a space."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def _text_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams of every text as numbers; runs of other characters count as one space."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    raw = _letters()[raw]
    keep = raw != 32
    keep[1:] |= raw[:-1] != 32
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    raw = raw[keep].astype(np.uint32)
    pairs = (raw[:-1] << 8) | raw[1:]
    triples = (pairs[:-1] << 8) | raw[2:]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        grams = np.concatenate([raw[a:b], pairs[a: max(a, b - 1)], triples[a: max(a, b - 2)]])
        yield grams[grams != 32]


def _most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in n-gram order."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles of every non-null language in ``labelled``.

    Each language is learned from about ``texts_per_language`` whole texts, drawn by a
    hash of the id; a language with fewer uses them all.  Null texts add nothing.
    """
    scratch_root(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    shares = rows.filter("lang IS NOT NULL").groupBy("lang").agg(
        (F.lit(float(texts_per_language)) / F.count("*")).alias("share")).checkpoint()
    if shares.count() <= BROADCAST_LANGUAGES:  # beyond it, texts are shuffled by language
        shares = F.broadcast(shares)
    drawn = rows.join(shares, "lang").filter(sample_rank(F.col("id")) < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.asarray(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch["text"].filter(pa.array(langs == lang))
                for a, b in bounded_slices(texts):
                    found, n = np.unique(np.concatenate([*_text_grams(texts[a:b])]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counts = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).drop("n").collect()
    languages = tuple(sorted({r.lang for r in top}))
    grams = np.unique(np.array([r.gram for r in top], np.uint32))
    ranks = np.full((len(grams), len(languages)), -1, np.int64)
    for r in top:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r["rank"] - 1
    return Profiles(languages, grams, ranks, size)


def _distances(grams: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Out-of-place distance of one ranked n-gram list to every profile, as a share of the largest possible."""
    own = np.arange(len(grams))
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == grams)[:, None], profiles.ranks[at], -1)
    apart = np.where(ranks < 0, profiles.size, np.abs(ranks - own[:, None]))
    return apart.sum(axis=0) / (profiles.size * max(1, len(grams)))


def language(text: Column, profiles: Profiles) -> Column:
    """Struct (lang, score) of a text column.

    ``lang`` is the nearest profile (the first in name order on a tie) and ``score`` one
    minus its distance.  Null texts and texts without a letter of any script give
    ``und`` and 0, as does every text when no language was learned.
    """

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for a, b in bounded_slices(texts):
            for grams, readable in zip(_text_grams(texts[a:b]), has_letter[a:b], strict=True):
                if not readable or not profiles.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                away = _distances(_most_frequent(grams, profiles.size), profiles)
                best = int(np.argmin(away))
                langs.append(profiles.languages[best])
                scores.append(float(1 - away[best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest(text)
