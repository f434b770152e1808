"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, vectors, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import (chat_format, decontamination, jaccard_join, jobs, language_id, quality, source_mixing, token_archive,
                           url_filter, vector_search, warc)
from touchline.llm.huffman import Codebook, code_lengths
from touchline.llm.scratch import temporary_folder

DOCS = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", " \t\n", "one", "One two", "é ü ñ", "x" * 5000, "12 34 !!", "word " * 3000]


def _sentences(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two made-up languages with exact copies, near copies and a passage many share, and odd rows."""
    rng = random.Random(1)
    north = ["".join(rng.choice("aeiklmnt") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    south = ["".join(rng.choice("opqrsuvz") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(120):
        words = (north, south)[i % 2]
        text = _sentences(rng, words, rng.randint(5, 120))
        if i % 10 == 3:
            text = rows[-1][1]
        elif i % 10 == 5:
            text = " ".join(w if rng.random() > 0.02 else rng.choice(words) for w in rows[-3][1].split())
        elif i % 4 == 0:
            text += " " + " ".join(north[:40])
        rows.append((i, text, "north" if text[0] in "aeiklmnt" else "south", rng.choice(["a", "a", "b", None])))
    rows += [(200 + i, t, None, "odd") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_similar_documents_match_all_pairs(docs):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a != b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.join_similar(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], links[i]) for i in sets}
    assert sum(v > 0 for v in links.values()) > 20


def test_blocks_of_a_large_group_give_the_same_groups(docs, monkeypatch):
    whole = sorted(jaccard_join.join_similar(docs).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", 2)
    monkeypatch.setattr(jaccard_join, "COMMON_SHARE", 0.0)
    assert sorted(jaccard_join.join_similar(docs).collect()) == whole


def test_benchmark_passages_match_a_scan_for_every_window(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[0].split()[-25:])), (2, "one!"), (3, None), (4, ""), (5, "Two"), (1, texts[7]), (None, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    expected = {}
    for i, text in texts.items():
        words, hit, found = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            for s in range(max(1, len(own) - 9) if own else 0):
                window = own[s: s + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at: at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(words), len(hit), sorted(found))
    for block_bytes in (1 << 20, 200):
        rows = decontamination.find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) for r in rows} == expected


def test_languages_are_recognised_on_held_out_texts(docs):
    profiles = language_id.learn_profiles(docs.filter("doc_id % 3 != 1"))
    rows = docs.select("doc_id", "text", "lang", language_id.language(F.col("text"), profiles).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in rows if r.lang and r.doc_id % 3 == 1)
    assert all((r.f.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert all(0 <= r.f.score <= 1 for r in rows)


def test_quality_tells_prose_from_symbol_noise(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(200)]
    rows = [(i, _sentences(rng, words, 60) if i % 4 else " ".join(w + "%$#" for w in rng.choices(words, k=60))) for i in range(400)]
    texts = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    model = quality.learn_quality(texts, labels)
    scores = {r[0]: r[1] for r in texts.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    held_out = [i for i in range(400) if i % 3]
    assert np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in held_out]) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1


def test_chats_of_every_layout_come_back_unchanged(spark):
    marks = "</s>[INST] ok [/INST] <\\|x|> <|im_end|>\n"
    mixed = spark.createDataFrame(
        [(1, marks, "b", None, None), (2, None, None, [("system", marks), ("assistant", "")], None), (3, None, None, None, "x")],
        "id int, prompt string, response string, messages array<struct<role: string, content: string>>, prompts string")
    out = mixed.select("id", chat_format.format_chat(chat_format.canonical_turns(mixed)).alias("c")).select(
        "id", "c.formatted", chat_format.read_turns(F.col("c.formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("c.formatted"), F.col("c.loss_mask")).alias("loss")).orderBy("id").collect()
    assert [[tuple(t) for t in r.turns] for r in out] == [[("user", marks), ("assistant", "b")], [("system", marks), ("assistant", "")], []]
    assert [r.loss for r in out] == ["b", "", ""]


def test_chat_digests_cover_rows_in_turn_order(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "é"), (1, 0, "user", None), (1, 1, "assistant", "é"), (2, 0, None, "q")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in jobs.chat_digests(rows).collect()}
    assert found[1].turns_sha256 == hashlib.sha256("user\n\nassistant\né\nassistant\né\n".encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].turns_sha256) == (3, 2, hashlib.sha256(b"\nq\n").hexdigest())


def test_mix_meets_targets_and_repeats(docs):
    mix = source_mixing.mix_sources(docs)
    rows = mix.collect()
    assert sorted(rows, key=str) == sorted(source_mixing.mix_sources(docs.repartition(3)).collect(), key=str)
    sizes = {r.doc_id: len(re.findall("[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.size for r in rows} == sizes and all(0 <= r.copies <= 2 for r in rows)
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    targets = {s: x[0].target for s, x in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s, x in by_source.items():
        assert abs(sum(r.size * r.copies for r in x) - targets[s]) <= max(r.size for r in x)
    assert source_mixing.emit_copies(docs, mix).count() == sum(r.copies for r in rows)


def test_longest_url_rule_decides(spark):
    urls = [("http://a.example.net/en/1", "allow"), ("http://example.net/en", "block"), ("x://NET?q", "allow"), ("x://NET/?q", "block"),
            ("http://badexample.com/de/", "allow"), ("http://w.example.com/de/x#y", "block"), (None, "allow"), ("example.net/en/", "allow")]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    host, path = url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))
    found = df.select(url_filter.judge_url(host, path, jobs.URL_RULES)["verdict"].alias("v")).collect()
    assert [r.v for r in found] == [v for _, v in urls]


def test_codes_round_trip_within_the_length_limit():
    counts = np.array([int(1.6 ** i) for i in range(60)] + [0, 5])
    book = Codebook(code_lengths(counts))
    assert book.lengths.max() <= 20 and book.lengths[60] == 0 and (2.0 ** -book.lengths[book.lengths > 0].astype(float)).sum() <= 1
    ids = np.random.default_rng(0).permutation(np.repeat(np.delete(np.arange(62), 60), 20))
    data, _, at = book.encode(ids, np.array([0, 7, 7, len(ids)]))
    assert (book.decode(data, at[[0, 7]], np.array([7, len(ids) - 7])) == ids).all()


def test_token_files_give_back_every_id(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    expected, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [jobs.END_ID], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.write_and_read_tokens(docs).collect())) == expected


def test_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    rng = random.Random(8)
    parts = ["don't", "'S", "ab", "É", "e\u0301", "İ", "ΑΣ", "ß", "12", "½", "ª", "!?", "_", "\u00a0", "\u0085", "<|endoftext|>", "漢", "ǅ", "\x00", "-"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=9)) for _ in range(600)] + ["", None]
    ids, ends = token_archive.WordEncoder(path).encode(pa.array(texts), jobs.END_ID)
    library = Tokenizer.from_file(path)
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids + [jobs.END_ID], text


def test_different_words_of_the_same_pieces_take_no_lasting_memory():
    encoder = token_archive.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    encoder.encode(pa.array(["ab 1 2 3 4 5 6 7 8 9 0 ."]), jobs.END_ID)
    tracemalloc.start()
    try:
        ids, _ = encoder.encode(pa.array([" ".join(f"ab.{i}" for i in range(50_000))]), jobs.END_ID)
        assert len(ids) > 100_000
        del ids
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_words_of_letters_are_not_searched_for_pieces():
    encoder = token_archive.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    searched, cut = [], encoder._pieces._cut
    encoder._pieces._cut = lambda text: searched.append(text) or cut(text)
    encoder.encode(pa.array(["Plain words, don't été"]), jobs.END_ID)
    assert searched == ["words,\ndon't\n"]


def test_search_equals_sorting_all_products(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=40)]) for i in range(150)]
    vectors += [(150, vectors[0][1]), (151, None), (152, [float("nan")] * 40), (153, [None] * 40), (154, [1.0]), (155, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.whole_steps(F.col("embedding")).alias("vector"))
    whole = {r.vec_id: r.vector + [0] * (40 - len(r.vector)) for r in df.collect() if r.vector is not None}
    assert set(whole) == {*range(151), 154, 155}
    expected = []
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(np.dot(whole[q], whole[c])), c) for c in whole if c != q)[:5]
            expected += [(q, k + 1, c, -s) for k, (s, c) in enumerate(best)]
    for size in (8192, 40):
        monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", size)
        assert sorted(map(tuple, vector_search.search(df, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)


def test_archived_pages_are_found_by_url_and_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    long = "<p>é</p>\r\n\r\n" * 20
    pages = [(i, f"http://h{i % 4}.example.org/p?{i % 7}", long if i % 3 == 0 else f"<p>{i}</p>" * (i % 40)) for i in range(60)]
    pages += [(90, None, None), (91, "no scheme\n", "short"), (92, None, "short"), (93, "http://h0.example.org/p?0", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    with temporary_folder(spark, "test-archive") as folder:
        index = warc.write_archive(df, folder)
        found = {r.page_id: r for r in warc.read_captures(warc.look_up(df, index, folder), folder).collect()}
        one = warc.look_up(df.filter("page_id = 0"), index, folder).collect()
    assert len(found) == len(pages) and {r.id for r in one} == {i for i, u, _ in pages if u == pages[0][1]}
    first: dict = {}
    for i, _, html in pages:
        raw = (html or "").encode()
        refers = first.setdefault(raw, i) if len(raw) >= 100 else i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, raw) if refers == i else ("revisit", refers, None))


def test_empty_tables_and_clashing_columns(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.join_similar(none).count() == 0 and source_mixing.mix_sources(none).count() == 0
    assert jobs.write_and_read_tokens(none).count() == 0
    found = decontamination.find_benchmark_passages(docs, none.select(F.col("doc_id").alias("item_id"), "text"))
    assert found.filter("benchmark_hits.n_hit > 0").count() == 0
    profiles = language_id.learn_profiles(none)
    assert {r[0] for r in docs.select(language_id.language(F.col("text"), profiles)["lang"]).collect()} == {"und"}
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    with temporary_folder(spark, "test-archive") as folder:
        assert warc.look_up(pages, warc.write_archive(pages, folder), folder).count() == 0
    extra = docs.withColumns({c: F.lit(1) for c in ("id", "n", "class", "size", "copies", "stripe", "rep", "place")})
    assert sorted(jaccard_join.join_similar(extra).collect()) == sorted(jaccard_join.join_similar(docs).collect())
    assert source_mixing.mix_sources(extra).count() == docs.count()
