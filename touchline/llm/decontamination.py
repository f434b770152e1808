"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

An item is cut into windows of consecutive words.  A document holds a window only if it
holds all of the window's shingles (pairs of neighbouring words), so looking for one of
them is enough; the join takes the rarest in the corpus.  Where a document has it, the
shingle's place in the window gives the only possible start; bounds on length and
position and then a comparison of all words settle the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_arrays import bounded_slices, gather_ranges, words_of

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20


def plain_word_map() -> np.ndarray:
    """Byte map: A-Z lower-cased; ASCII other than letters and digits becomes a space."""
    table = np.full(256, 32, np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    table[65:91] = np.arange(97, 123)
    return table


@dataclass(frozen=True)
class Windows:
    """Distinct windows of one block of items.

    ``words[i, :size[i]]`` are positions in ``vocabulary``, counted from 1.  The items that
    hold window ``i`` are ``items[first_item[i]:first_item[i + 1]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    size: np.ndarray
    items: np.ndarray
    first_item: np.ndarray

    def shingles(self) -> np.ndarray:
        """Keys of every window's word pairs; a single word is its own shingle; -1 fills up."""
        pairs = self.words[:, :-1] * (len(self.vocabulary) + 1) + self.words[:, 1:]
        pairs[self.words[:, 1:] == 0] = -1
        pairs[self.size == 1, 0] = self.words[self.size == 1, 0]
        return pairs


def cut_windows(texts: pa.Array, ids: list, window_words: int = WINDOW_WORDS) -> Windows:
    """Windows of all items; an item shorter than a window is one window, one without words none."""
    words, offsets = words_of(texts, plain_word_map())
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    rows, owners = [], []
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for start in range(a, max(a + (b > a), b - window_words + 1)):
            row = np.zeros(max(2, window_words), np.int64)
            row[: min(window_words, b - start)] = codes[start: min(b, start + window_words)]
            rows.append(row)
            owners.append(i)
    table = np.array(rows, np.int64).reshape(len(rows), max(2, window_words))
    distinct, which = np.unique(table, axis=0, return_inverse=True)
    held = np.unique(np.stack([which.reshape(-1), np.array(owners, np.int64)], axis=1), axis=0)
    names = np.array([None if x is None else str(x) for x in ids], dtype=object)
    return Windows(coded.dictionary, distinct, (distinct > 0).sum(axis=1), names[held[:, 1]],
                   np.searchsorted(held[:, 0], np.arange(len(distinct) + 1)))


def _codes(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary positions of all document words (0: not in any item) and the word offsets."""
    words, offsets = words_of(texts, plain_word_map())
    found = pc.fill_null(pc.index_in(words, value_set=windows.vocabulary), -1)
    return found.to_numpy(zero_copy_only=False).astype(np.int64) + 1, offsets


def _document_shingles(codes: np.ndarray, windows: Windows) -> np.ndarray:
    """The shingle key starting at every word; 0 where a pair has a word of no item."""
    keys = codes.copy()
    keys[:-1] = np.where((codes[:-1] > 0) & (codes[1:] > 0), codes[:-1] * (len(windows.vocabulary) + 1) + codes[1:], 0)
    keys[-1:] = 0
    return keys


def shingle_counts(docs: DataFrame, text_col: str, windows: Windows) -> dict[int, int]:
    """How often the corpus holds each shingle of the windows, over all documents.

    Tasks count first; what reaches the driver has at most one row per shingle of the block.
    """
    wanted = np.unique(windows.shingles())
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((windows, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, wanted = shared.value
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for a, b in bounded_slices(batch[0]):
                codes, _ = _codes(batch[0][a:b], windows)
                keys = np.concatenate([_document_shingles(codes, windows)])
                keys = keys[keys > 0]
                at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                totals += np.bincount(at[wanted[at] == keys], minlength=len(wanted))
        some = totals > 0
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some]), pa.array(totals[some])], ["shingle", "n"])

    counts = docs.select(text_col).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r.shingle: r.n for r in counts.collect()}


def rarest_shingles(windows: Windows, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix index: sorted shingle keys, and for each its window and its place in the window.

    The order is by corpus count, then key, the same for all windows.
    """
    keys = windows.shingles()
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    distinct, which = np.unique(keys, return_inverse=True)
    count = np.array([counts.get(int(k), 0) for k in distinct], np.float64)
    count[distinct < 0] = np.inf
    place = np.argsort(np.argsort(count, kind="stable"))[which.reshape(keys.shape)].argmin(axis=1)
    rarest = keys[np.arange(len(keys)), place]
    order = np.argsort(rarest, kind="stable")
    return rarest[order], order, place[order]


def _matches(codes: np.ndarray, offsets: np.ndarray, windows: Windows, index: tuple) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence in a slice of documents."""
    shingles, window_of, place_of = index
    keys = _document_shingles(codes, windows)
    found = [(np.flatnonzero(keys > 0), keys), (np.flatnonzero(codes > 0), codes)]  # pairs, then single words
    starts, hits = [], []
    for at, table in found:
        low = np.searchsorted(shingles, table[at], side="left")
        many = np.searchsorted(shingles, table[at], side="right") - low
        some = many > 0
        entry = gather_ranges(low[some], many[some])
        begin, window = np.repeat(at[some], many[some]) - place_of[entry], window_of[entry]
        size = windows.size[window]
        end_of_text = offsets[np.searchsorted(offsets, np.repeat(at[some], many[some]), side="right")]
        start_of_text = offsets[np.searchsorted(offsets, np.repeat(at[some], many[some]), side="right") - 1]
        kept = (begin >= start_of_text) & (begin + size <= end_of_text)
        begin, window, size = begin[kept], window[kept], size[kept]
        for k in range(windows.words.shape[1]):
            same = (k >= size) | (codes[np.minimum(begin + k, len(codes) - 1)] == windows.words[window, k])
            begin, window, size = begin[same], window[same], size[same]
        starts.append(begin)
        hits.append(window)
    return np.concatenate(starts), np.concatenate(hits)


def occurrences(text: Column, windows: Windows, index: tuple, spark) -> Column:
    """Struct (n_words, spans, items): word ranges inside any window, and the items found.

    ``spans`` lists disjoint ranges as start, end, start, end ... in word positions.  Null
    and empty texts have no words.
    """
    shared = spark.sparkContext.broadcast((windows, index))

    @F.arrow_udf("n_words long, spans array<long>, items array<string>")
    def find(texts: pa.Array) -> pa.Array:
        windows, index = shared.value
        n_words, spans, items = [], [], []
        for a, b in bounded_slices(texts):
            codes, offsets = _codes(texts[a:b], windows)
            begin, window = _matches(codes, offsets, windows, index)
            order = np.argsort(begin, kind="stable")
            begin, window = begin[order], window[order]
            first = np.searchsorted(begin, offsets)
            for i in range(b - a):
                n_words.append(int(offsets[i + 1] - offsets[i]))
                own, which = begin[first[i]: first[i + 1]], np.unique(window[first[i]: first[i + 1]])
                ends = np.maximum.accumulate(own + windows.size[window[first[i]: first[i + 1]]]) if len(own) else own
                apart = np.flatnonzero(own[1:] > ends[:-1])
                spans.append(np.stack([own[np.r_[0, apart + 1]], ends[np.r_[apart, len(own) - 1]]], axis=1).reshape(-1)
                             - offsets[i] if len(own) else [])
                held = gather_ranges(windows.first_item[which], windows.first_item[which + 1] - windows.first_item[which])
                items.append(sorted({x for x in windows.items[held] if x is not None}))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "spans", "items"])

    return find(text)


def _merge(spans: Column) -> Column:
    """Number of words covered by ranges of several blocks: flat start, end lists of one document."""

    @F.arrow_udf("long")
    def covered(lists: pa.Array) -> pa.Array:
        out = []
        for flat in lists.to_pylist():
            ranges, total, end = sorted(zip(flat[::2], flat[1::2], strict=True)), 0, 0
            for a, b in ranges:
                total += max(0, b - max(a, end))
                end = max(end, b)
            out.append(total)
        return pa.array(out, pa.int64())

    return covered(spans)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``benchmark_hits`` (n_words, spans, items, n_hit).

    ``spans`` are the word ranges inside an occurrence of a window, ``n_hit`` the number of
    words in them and ``items`` the ids found, as text.  Items of several rows count once
    and items with a null id mark words but are not listed.

    Items are taken in blocks of about ``block_bytes`` of text, each broadcast in turn, so
    a benchmark of any size runs in bounded memory.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = docs
    for i in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == i).select(item_col, item_text_col).toArrow()
        windows = cut_windows(part[1].combine_chunks().cast(pa.string()), part[0].to_pylist(), window_words)
        counts = shingle_counts(docs, text_col, windows) if len(windows.words) else {}
        found = found.withColumn(f"__hits{i}", occurrences(F.col(text_col), windows, rarest_shingles(windows, counts), spark))
    each = [F.col(f"__hits{i}") for i in range(blocks)]
    spans = F.concat(*[h["spans"] for h in each])
    hits = F.struct(each[0]["n_words"].alias("n_words"), spans.alias("spans"),
                    F.array_sort(F.array_distinct(F.concat(*[h["items"] for h in each]))).alias("items"))
    found = found.withColumn("benchmark_hits", hits).drop(*[f"__hits{i}" for i in range(blocks)])
    return found.withColumn("benchmark_hits", F.col("benchmark_hits").withField("n_hit", _merge(F.col("benchmark_hits.spans"))))
