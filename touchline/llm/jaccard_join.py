"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

All documents order their shingles alike, rarest first.  Two documents that are similar
enough must then share shingles near the front: at least one within a short prefix, or at
least l within a prefix that is l - 1 longer.

1. Every document becomes a set of hashed shingles; equal sets form one class.
2. Shingles are dealt into buckets that count in how many classes each occurs.  One found
   in a single class can match nothing, so only classes with enough repeated shingles stay.
3. Classes that share a shingle in their shortest prefixes fall into one cluster; no similar
   pair lies across clusters.
4. Clusters are joined piece by piece.  Each class lengthens its prefix as long as that
   lowers the estimated cost of its candidates; pairs that share enough are verified.

Groups of thousands of near copies are cut into blocks of classes that meet pairwise, and
each piece of work returns a few rows per class, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.scratch import stored
from touchline.llm.text_arrays import bounded_slices, lower_ascii, words_of
from touchline.session import scratch_root

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BUCKET_SHINGLES = 2_500_000
PACK_SHINGLES = 1_000_000
BLOCK_CLASSES = 1024
COMMON_SHARE = 0.01
COMMON_LEVEL = 127
LOW_BITS = np.uint64((1 << 40) - 1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of fewer than
    ``size`` words is one shingle; without words the set is empty.
    """
    words, offsets = words_of(texts, lower_ascii())
    coded = words.dictionary_encode()
    names = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.uint64)
    x = names[coded.indices.to_numpy(zero_copy_only=False)] if len(names) else np.zeros(0, np.uint64)

    def roll(parts: list[np.ndarray]) -> np.ndarray:
        h = np.full_like(parts[0], len(parts))
        for part in parts:
            h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + part
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))

    whole = roll([x[i: len(x) - size + 1 + i] for i in range(size)]) if len(x) >= size else x
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(whole[a: b - size + 1]))
        else:
            out.append(roll([x[i: i + 1] for i in range(a, b)]) if b > a else x[:0])
    return out


def _class_of(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, n, class, common): set size and class; shingles frequent in a slice stand in its first row."""
    for batch in batches:
        for a, b in bounded_slices(batch[1]):
            sets = shingle_sets(batch[1][a:b])
            classes = [_class_of(s) if len(s) else None for s in sets]
            distinct = {c: s for c, s in zip(classes, sets, strict=True) if c is not None}
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct.values()]), return_counts=True)
            often = found[n >= max(8, COMMON_SHARE * len(distinct))].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[0][a:b], pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()),
                 pa.array([often] + [None] * (b - a - 1), pa.list_(pa.int64()))], ["id", "n", "class", "common"])


def _deal(buckets: int, common: np.ndarray):
    """Map step that sends every class's shingles to buckets, packed by the million.

    A shingle of the ``common`` list, found in more than one in a hundred documents, would
    overfill its bucket; it goes to an extra bucket chosen by class instead.
    """

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        classes, n = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int64)
        shingles, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(n), dtype=np.uint32), n)
        bucket = ((shingles >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            often = common[at] == shingles
            bucket[often] = buckets + classes[owner[often]] % buckets
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(2 * buckets + 1))
        rows = []
        for k in np.flatnonzero(np.diff(edges)):
            part = order[edges[k]: edges[k + 1]]
            who, count = np.unique(owner[part], return_counts=True)
            rows.append({
                "bucket": int(k), "class": classes[who].tobytes(), "n": n[who].astype(np.uint32).tobytes(),
                "count": count.astype(np.uint32).tobytes(), "low": shingles[part].astype(np.uint32).tobytes(),
                "high": (shingles[part] >> np.uint64(32)).astype(np.uint8).tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("bucket", pa.int32()), *((c, pa.binary()) for c in ("class", "n", "count", "low", "high"))]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for a, b in bounded_slices(batch[0]):
                found = {_class_of(s): s for s in shingle_sets(batch[0][a:b]) if len(s)}
                held += sum(len(s) for c, s in found.items() if c not in sets)
                sets.update(found)
                if held >= PACK_SHINGLES:
                    yield pack(sets)
                    sets, held = {}, 0
        if sets:
            yield pack(sets)

    return deal


def _unpack(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) for name, kind in kinds.items()]


def _rank(buckets: int):
    """Reduce step of a bucket: shingles of two classes or more, numbered so that rarer ones are smaller."""

    def rank(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        classes, n, count, low, high = _unpack(table, **{
            "class": np.int64, "n": np.uint32, "count": np.uint32, "low": np.uint32, "high": np.uint8})
        shingles = (high.astype(np.uint64) << np.uint64(32)) | low
        first = np.zeros(len(classes), bool)
        first[np.unique(classes, return_index=True)[1]] = True  # copies of a set count once
        shingles, classes, n, count = shingles[np.repeat(first, count)], classes[first], n[first], count[first]
        owner = np.repeat(np.arange(len(classes)), count)
        if bucket < buckets:
            order = np.argsort(shingles)
            begins = np.flatnonzero(np.r_[True, shingles[order][1:] != shingles[order][:-1]])
            times = np.diff(np.r_[begins, len(order)])
            spread = np.empty(len(order), np.int64)
            spread[order] = np.repeat(times, times)
            kept = spread > 1
            level = np.minimum(COMMON_LEVEL - 1, 2 * np.log2(spread[kept])).astype(np.uint64)
            number = (np.uint64(bucket * 0x9E3779B97F4A7C15 % (1 << 56)) ^ shingles[kept]) | (level << np.uint64(56))
        else:
            kept = np.ones(len(shingles), bool)
            number = shingles | np.uint64(COMMON_LEVEL << 56)
        owner = owner[kept]
        block = (classes[owner] % buckets).astype(np.uint32)
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(buckets + 1))
        rows = []
        for k in np.flatnonzero(np.diff(edges)):
            part = order[edges[k]: edges[k + 1]]
            who, count = np.unique(owner[part], return_counts=True)
            rows.append({"block": int(k), "class": classes[who].tobytes(), "n": n[who].tobytes(),
                         "count": count.astype(np.uint32).tobytes(), "number": number[part].astype(np.int64).tobytes()})
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("block", pa.int32()), *((c, pa.binary()) for c in ("class", "n", "count", "number"))]))

    return rank


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles a set of ``n`` shares with any partner."""
    return -(-percent * n // 100)


def _assemble(percent: int):
    """Gather each class's repeated shingles, rarest first; drop classes with too few to match any other."""

    def assemble(table: pa.Table) -> pa.Table:
        classes, n, count, number = _unpack(table, **{"class": np.int64, "n": np.uint32, "count": np.uint32, "number": np.int64})
        distinct, first, which = np.unique(classes, return_index=True, return_inverse=True)
        n, owner = n[first].astype(np.int64), np.repeat(which, count)
        held = np.bincount(owner, minlength=len(distinct))
        possible = held >= _needed(n, percent)
        keep = possible[owner]
        owner, number = owner[keep], number[keep]
        order = np.lexsort((number, owner))
        lists = np.split(number[order], np.searchsorted(owner[order], np.flatnonzero(possible))[1:]) if possible.any() else []
        kept, n = distinct[possible], n[possible]
        prefix = [x[: len(x) - need + 1] for x, need in zip(lists, _needed(n, percent), strict=True)]
        return pa.table({"class": pa.array(kept, pa.int64()), "n": pa.array(n, pa.int64()),
                         "shingles": pa.array([x.tobytes() for x in lists], pa.binary()),
                         "prefix": pa.array(prefix, pa.list_(pa.int64()))})

    return assemble


def _shared(number: np.ndarray, owner: np.ndarray, m: int) -> np.ndarray:
    """How many of the given (shingle, set) entries every two of ``m`` sets have in common."""
    out = np.zeros(m * m, np.float32)
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    begins = np.flatnonzero(np.r_[True, number[1:] != number[:-1]]) if len(number) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[begins, len(number)])
    for size in np.unique(sizes[(sizes > 1) & (sizes <= 32)]):  # few sets: count the pairs one by one
        sets = owner[begins[sizes == size][:, None] + np.arange(size)]
        i, j = np.triu_indices(size, 1)
        for part in np.array_split(np.arange(len(sets)), 1 + len(sets) * len(i) // 4_000_000):
            out += np.bincount((sets[part][:, i] * m + sets[part][:, j]).reshape(-1), minlength=m * m).astype(np.float32)
    out = out.reshape(m, m)
    out += out.T.copy()
    many = np.flatnonzero(sizes > 32)
    for low in range(0, len(many), 2048):  # many sets: multiply membership matrices
        some = many[low: low + 2048]
        member = np.zeros((m, len(some)), np.float32)
        for k, (a, size) in enumerate(zip(begins[some], sizes[some], strict=True)):
            member[owner[a: a + size], k] = 1
        out += member @ member.T
    return out


def _match_lengths(number: np.ndarray, begins: np.ndarray, counts: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """For each set the l (1, 2, 4, ...) whose prefix gives the lowest estimated cost.

    Looking up a prefix costs the other sets its shingles occur in; about one in l of them
    share enough to be verified, which costs as much as a few dozen look-ups.
    """
    _, which, times = np.unique(number, return_inverse=True, return_counts=True)
    reach = np.concatenate([[0], np.cumsum(times[which] - 1)])
    best, lowest = np.ones(len(counts), np.int64), np.full(len(counts), np.inf)
    for length in (1, 2, 4, 8, 16):
        end = counts - needed + length
        cost = (reach[begins + np.minimum(end, counts)] - reach[begins]) * (1 + 32 / length)
        better = (cost < lowest) & (end <= counts)
        best[better], lowest[better] = length, cost[better]
    return best


def join_sets(sets: list[np.ndarray], n: np.ndarray, percent: int = THRESHOLD_PERCENT) -> np.ndarray:
    """Square matrix that says which sets are similar; ``sets`` list repeated shingles, rarest first.

    ``n`` are the full set sizes.
    """
    m, counts = len(sets), np.array([len(s) for s in sets], np.int64)
    number, owner = np.concatenate(sets), np.repeat(np.arange(m), counts)
    begins = np.cumsum(counts) - counts
    needed = _needed(n, percent)
    length = _match_lengths(number, begins, counts, needed)
    in_prefix = np.arange(len(number)) - begins[owner] < (counts - needed + length)[owner]
    candidate = _shared(number[in_prefix], owner[in_prefix], m) >= np.minimum(length[:, None], length[None, :])
    np.fill_diagonal(candidate, False)
    some = candidate.any(axis=1)[owner]
    both = _shared(number[some], owner[some], m)
    return candidate & (100 * both >= percent * (n[:, None] + n[None, :] - both))


def _roots(similar: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each, through a matrix of links."""
    i, j = np.nonzero(similar)
    root = np.arange(len(similar))
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _join_piece(percent: int):
    """Join the classes of one piece; returns (rep, root, links) of classes with a partner."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        rep, n, copies, block = (table[c].to_numpy() for c in ("rep", "n", "copies", "block"))
        similar = join_sets([np.frombuffer(x.as_buffer(), np.int64) for x in table["shingles"]], n, percent)
        if table["across"][0].as_py():
            similar &= block[:, None] != block[None, :]  # pairs within a block belong to another piece
        links = similar @ copies
        some = links > 0
        return pa.table({"rep": rep[some], "root": rep[_roots(similar)][some], "links": links[some]})

    return join


def _clusters(classes: DataFrame) -> DataFrame:
    """Rows (rep, cluster) of classes that share a prefix shingle with another."""
    entries = classes.select("rep", F.explode("prefix").alias("shingle"))
    first = entries.groupBy("shingle").agg(F.min("rep").alias("first"), F.count("*").alias("times")).filter("times > 1")
    links = entries.join(first, "shingle").select(F.col("rep").alias("u"), F.col("first").alias("v"))
    found = components(links)
    return found.select(F.col("node").alias("rep"), F.col("root").alias("cluster")).unionByName(
        found.select(F.col("root").alias("rep"), F.col("root").alias("cluster")).distinct())


def _pieces(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Classes dealt into pieces of work: many small clusters each, or two blocks of a large one."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    packs = F.lit(max(1, -(-total // BLOCK_CLASSES)))
    rows = classes.drop("prefix", "class").join(clusters.join(sizes, "cluster"), "rep")
    blocks = F.ceil(F.col("size") / BLOCK_CLASSES).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    large = F.col("blocks") > 1
    return rows.select(
        "rep", "n", "copies", "shingles", "block", (large & (F.col("block") != F.col("other"))).alias("across"),
        F.when(large, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), packs)).alias("group"), large.alias("large"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("top"))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id and n_links.

    Two documents link when they share at least ``percent`` of the shingles that either
    has.  ``component_id`` is the smallest id reachable by links, the document's own
    included, and ``n_links`` the number of documents it links with.  Null texts and texts
    without words have no shingles and link with nothing.  Ids must not be null.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = rows.mapInArrow(_describe, "id long, n long, class long, common array<long>").checkpoint()
    total, n_docs = described.agg(F.sum("n"), F.count("class")).first()
    buckets = int(max(2 * spark.sparkContext.defaultParallelism, -(-(total or 0) // BUCKET_SHINGLES)))
    classes = described.filter("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    seen = described.filter("common IS NOT NULL").select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    slices = described.filter("common IS NOT NULL").count()
    # At most 2 / COMMON_SHARE times the mean set size: each is frequent in half of the slices.
    common = np.sort(np.array([r.shingle for r in seen.filter(F.col("count") >= max(2, slices / 2)).collect()], np.int64).astype(np.uint64))

    dealt = rows.select("text").mapInArrow(
        _deal(buckets, common), "bucket int, class binary, n binary, count binary, low binary, high binary")
    ranked = dealt.groupBy("bucket").applyInArrow(_rank(buckets), "block int, class binary, n binary, count binary, number binary")
    possible = ranked.groupBy("block").applyInArrow(
        _assemble(percent), "class long, n long, shingles binary, prefix array<long>")
    with stored(possible.join(classes, "class"), "shingle-sets") as sets:
        pieces = _pieces(sets, _clusters(sets))
        joined = pieces.groupBy("group", "large", "low", "top").applyInArrow(
            _join_piece(percent), "rep long, root long, links long").checkpoint()
    linked = components(joined.select(F.col("rep").alias("u"), F.col("root").alias("v")))
    found = classes.join(joined.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(
        linked.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select(F.col("class").alias("of"), F.coalesce("root", "rep").alias("component_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.drop("common").join(found, F.col("class") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
