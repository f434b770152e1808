"""Whitening, language model and conversation trie against brute-force versions.

All vectors, texts and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import language_model, whitening
from touchline.llm.prefix_trie import conversation_trie

CHATS = "conv_id long, turns array<struct<role: string, text: string>>"


def test_whitened_vectors_match_a_local_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    mix = rng.normal(size=(6, 6))
    vectors = [(i, [float(x) for x in rng.normal(size=6) @ mix]) for i in range(200)]
    vectors += [(900 + i, vectors[0][1]) for i in range(50)]
    odd = [(1, None), (2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3, [float("nan")] * 6), (4, [float("-inf")] * 6), (5, []), (6, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("i", F.lit(1)).repartition(5)
    steps = df.withColumn("vector", whitening.stepped(F.col("embedding"), 64, 1_000_000))
    rows = whitening.whiten(steps, components=4).orderBy("vec_id", "component").collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in sorted(vectors)])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = (fit - total / n).T @ (fit - total / n) / n
    values, directions = np.linalg.eigh(covariance)
    expected = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i, _ in sorted(vectors) for k in range(1, 5)]
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert [int(r.deviation) for r in rows[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert [r.explained for r in rows[:4]] == pytest.approx(values[::-1][:4] / values.sum())


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, vector array<long>")
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(5)], "vec_id long, vector array<long>")
    assert [r.component for r in whitening.whiten(line).collect()] == [1] * 5


def _tokens(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_texts_are_likelier_than_by_word_counts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice(["ta", "ri", "mo", "ne", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    after = {w: rng.choices(words, k=3) for w in words}
    rows = []
    for i in range(300):
        text = [rng.choice(words)]
        while len(text) < 80:
            text.append(rng.choice(after[text[-1]]))
        rows.append((i, " ".join(text)))
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), 80))) for i, t in rows if i % 5 == 0]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "x" * 3000), (2004, "Ünseen ünseen Zq zq"), (None, "ta")]
    docs = spark.createDataFrame(rows + shuffled + odd, "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("word", "n", "doc", "learns")}).repartition(4)
    found = {r.doc_id: r for r in language_model.score_texts(docs, (F.col("doc_id") < 300) & (F.col("doc_id") % 5 != 0)).collect()}
    counts = Counter(w for i, t in rows if i % 5 for w in _tokens(t))
    n = sum(counts.values())
    assert set(found) == {i for i, _ in rows + shuffled + odd}
    for i, text in rows + shuffled + odd:
        own = _tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
        assert found[i].score < 0
    held_out = [i for i, _ in rows if i % 5 == 0]
    assert sum(found[i].score for i in held_out) > 0.8 * sum(found[i].base_score for i in held_out)
    assert all(found[i].score > found[1000 + i].score for i in held_out)  # the order of words counts


def test_chances_of_all_next_words_add_up_to_at_most_one(spark):
    vocabulary = ["a", "b", "ab", "ba"]
    learned = [(i, " ".join(random.Random(i).choices(vocabulary, k=30))) for i in range(40)]
    asked = [(100 + k, w) for k, w in enumerate(["", *vocabulary, "c", "aa", "bb", "ca"])]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    chances = [10 ** r.score for r in language_model.score_texts(docs, F.col("doc_id") < 100).filter("doc_id >= 100").collect()]
    assert len(chances) == len(asked) and 0 < sum(chances) <= 1


def test_every_learning_text_counts_for_the_share_of_repeated_words(spark):
    texts = [(i, f"rare{i} {f'rare{i}' if i < 100 else f'other{i}'} " + "ta " * 398) for i in range(1000)]
    docs = spark.createDataFrame(texts, "doc long, text string").withColumn("learns", F.lit(True)).repartition(4)
    vocabulary = language_model._vocabulary(language_model._count_words(docs))
    mixer, repeated = language_model._learn_words(docs, vocabulary)
    assert repeated == pytest.approx(101 / 1002)  # 100 of 1,000 second rare words, one added to each kind


def test_learning_takes_as_many_jobs_for_many_partitions_as_for_few(spark):
    docs = spark.createDataFrame([(i, f"ta{i % 7} ri mo{i}") for i in range(240)], "doc long, text string").withColumn("learns", F.lit(True))
    vocabulary = language_model._vocabulary(language_model._count_words(docs))
    jobs = {}
    for parts in (3, 12):
        spark.sparkContext.setJobGroup(f"learning-{parts}", "weights of all partitions are fitted at once")
        language_model._learn_words(docs.repartition(parts), vocabulary)
        jobs[parts] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"learning-{parts}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[12] == jobs[3]


def test_language_model_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = language_model.score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0


def _brute_force_trie(chats: list[tuple]) -> dict:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(chats):
        said = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
            if depth:
                below[said[: depth - 1]].add(said[:depth])
        ends[said].append(conv)

    def totals(node: tuple) -> tuple[int, int]:
        parts = [totals(child) for child in below[node]]
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * len(node[-1][1] if node else "")

    return {(members[node][0], len(node)): (
        members[node[:-1]][0] if node else None, len(members[node]), len(below[node]), *totals(node),
        hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node in list(members)}


def test_trie_totals_match_a_recursive_count(spark):
    rng = random.Random(7)
    chats = []
    for conv in range(-20, 700):
        turns = [("user", "hello") if conv % 3 == 0 else (rng.choice(["user", None]), rng.choice(["a", "é", "", None]))]
        chats.append((conv, (turns + [(rng.choice("ua"), rng.choice("xyz") * 3) for _ in range(rng.randint(0, 6))])[rng.randint(0, 1):]))
    chats += [(5000 + i, [("user", "same"), ("assistant", "same")]) for i in range(300)] + [(9000, None), (9001, []), (9002, [("u", "t")] * 300)]
    df = spark.createDataFrame(chats, CHATS).withColumn("depth", F.lit(1)).repartition(6)
    rows = conversation_trie(df).collect()
    expected = _brute_force_trie(chats)
    assert {(r.conv_id, r.depth): tuple(r)[2:8] for r in rows} == expected and len(rows) == len(expected)
    assert sorted(x for r in rows for x in (r.entered, r.left)) == list(range(2 * len(rows)))
    assert conversation_trie(df.limit(0)).count() == 0
