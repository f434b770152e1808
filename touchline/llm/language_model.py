"""Probability of whole texts under a model learned from the corpus by online context mixing.

A text is a sequence of words, then an end.  Frequent words are coded by one symbol each; the
bits of its code are predicted from the words before it.  Any other word is coded as "rare",
and then as a repeat in its text, by its share of the rare words, or by its letters, whose bits
are predicted from the letters before them.  :mod:`~touchline.llm.bit_mixing` mixes the predictions.

Word counts stay in a distributed table that grows with the corpus.  Only words that make up
at least 1 in ``FREQUENT`` of all tokens are broadcast, which can be no more than
``FREQUENT``; so no word that is joined to the texts is frequent, and none gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bit_mixing import FITTED, Coded, Mixer, count_decisions, fit_mixer, gather_counts, left_out_odds, scramble
from touchline.llm.huffman import Codebook, code_lengths
from touchline.llm.scratch import stored
from touchline.llm.text_arrays import bounded_slices, lower_ascii, text_bytes, words_of

FREQUENT = 1 << 15
END = "\n"
WORD_CONTEXTS, LETTER_CONTEXTS = 3, 4
WORD_END = 32
_COUNTED = "part long, counts binary"
_PARTS = "doc long, word string, times long, n_tokens long, n_known long, base double, score double"
_PART_NAMES = [part.split()[0] for part in _PARTS.split(", ")]


@dataclass(frozen=True)
class Vocabulary:
    """Totals of the learning tokens, and all words frequent in the whole corpus with their counts.

    Those that learning texts hold at most once count as rare all the same, so that rare words
    are learned from a corpus of any size.
    """

    words: tuple[str, ...]
    counts: np.ndarray
    everything: int
    ends: int
    tokens: int
    distinct: int
    once: int

    @cached_property
    def values(self) -> pa.Array:
        return pa.array(self.words, pa.large_string())

    @property
    def end(self) -> int:
        """Symbol of the end; frequent words come before it, "rare" after it."""
        return len(self.words)

    @property
    def rare(self) -> int:
        return len(self.words) + 1

    @cached_property
    def coded(self) -> np.ndarray:
        """Whether each frequent word has a symbol of its own."""
        return self.counts > 1

    @property
    def rare_tokens(self) -> int:
        return self.tokens - self.ends - int(self.counts[self.coded].sum())

    @property
    def new_share(self) -> float:
        """Chance that a rare word is a new one: the share of rare tokens whose word came once."""
        return (self.once + 1) / (self.rare_tokens + 2)

    @property
    def smoothed(self) -> int:
        """Denominator of the plain word chances: one is added to every count, and to that of all unknown words."""
        return self.tokens + self.distinct + 1

    @cached_property
    def word_book(self) -> Codebook:
        return Codebook(code_lengths(np.concatenate([self.counts * self.coded, [max(1, self.ends), max(1, self.rare_tokens)]])))

    @cached_property
    def letter_book(self) -> Codebook:
        raw, offsets = text_bytes(self.values)
        used = np.bincount(raw, np.repeat(self.counts, np.diff(offsets)), 256)
        used[WORD_END] = self.counts.sum()
        return Codebook(code_lengths(used + 1))


def _count_words(docs: DataFrame) -> DataFrame:
    """Rows (word, n_all, n): how often every word and the end come in all texts and in learning ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch["learns"].to_numpy(zero_copy_only=False)
            for a, b in bounded_slices(batch["text"]):
                words, offsets = words_of(batch["text"][a:b], lower_ascii())
                coded = words.dictionary_encode()
                at, size = coded.indices.to_numpy(zero_copy_only=False), len(coded.dictionary)
                every = np.bincount(at, minlength=size)
                own = np.bincount(at[np.repeat(learns[a:b], np.diff(offsets))], minlength=size)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())]).cast(pa.string()),
                     pa.array(np.append(every, b - a)), pa.array(np.append(own, learns[a:b].sum()))], ["word", "n_all", "n"])

    return docs.select("text", "learns").mapInArrow(count, "word string, n_all long, n long").groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n").alias("n"))


def _is_frequent(everything: int) -> Column:
    return F.col("n_all") * FREQUENT >= everything


def _vocabulary(words: DataFrame) -> Vocabulary:
    """Totals and frequent words; at most ``FREQUENT`` words reach the driver."""
    is_end = F.col("word") == END
    total = words.agg(F.sum("n_all").alias("n_all"), F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct"),
                      F.sum(F.when(is_end, F.col("n"))).alias("ends")).first()
    frequent = _is_frequent(total.n_all or 0)
    rows = sorted(words.filter(~is_end & frequent).collect())
    once = words.filter(~is_end & (F.col("n") == 1)).count()
    return Vocabulary(tuple(r.word for r in rows), np.array([r.n for r in rows], np.int64), total.n_all or 0, total.ends or 0, total.n or 0,
                      total.distinct or 0, once)


def _letters(words: pa.Array) -> tuple[Coded, np.ndarray]:
    """Letters (bytes) of all words with an end after each, their contexts, and where each word begins.

    Contexts are the last two, three, four and five letters, as far as the word has them.
    """
    raw, offsets = text_bytes(words)
    letters = np.insert(raw, offsets[1:], WORD_END).astype(np.uint64)
    starts = offsets[:-1] + np.arange(len(words))
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(offsets) + 1)
    before, contexts = np.zeros(len(letters), np.uint64), []
    for back in range(1, 2 + LETTER_CONTEXTS):
        before[back:] |= np.where(place[back:] >= back, letters[:-back], 0) << np.uint64(8 * back)
        if back > 1:
            contexts.append(scramble(before + np.uint64(back)))
    return (letters.astype(np.int64), contexts), starts


def _word_symbols(texts: pa.Array, vocabulary: Vocabulary) -> tuple[Coded, np.ndarray, pa.Array, np.ndarray]:
    """Symbols of the texts with their contexts, the offsets of texts, and every word with its place among the frequent.

    Contexts are none, the word before and the two words before, as far as they are frequent.
    """
    words, offsets = words_of(texts, lower_ascii())
    coded = words.dictionary_encode()
    listed = pc.fill_null(pc.index_in(coded.dictionary, vocabulary.values), -1).to_numpy(zero_copy_only=False)
    coded_words = np.append(vocabulary.coded, False)
    own = np.where(coded_words[listed], listed, vocabulary.rare)
    at = coded.indices.to_numpy(zero_copy_only=False)
    symbols = np.insert(own[at].astype(np.int64), offsets[1:], vocabulary.end)
    bounds = offsets + np.arange(len(offsets))
    before = np.concatenate([[0, 0], symbols + 1])
    first, second = before[1: len(symbols) + 1].copy(), before[: len(symbols)].copy()
    first[bounds[:-1]] = 0
    second[bounds[:-1]] = 0
    short = bounds[:-1][np.diff(bounds) > 1] + 1
    second[short] = 0
    contexts = [np.full(len(symbols), 11, np.uint64), scramble(first + (1 << 40)), scramble(first + (second << 20) + (1 << 41))]
    return (symbols, contexts), bounds, coded, listed


def _learn_letters(words: DataFrame, vocabulary: Vocabulary) -> Mixer:
    """Learn to spell from every word of the learning texts, each taken once."""
    book = vocabulary.letter_book
    words = words.filter((F.col("n") > 0) & (F.col("word") != END)).select("word")
    spelled = lambda batches: (_letters(b["word"][i:j])[0] for b in batches for i, j in bounded_slices(b["word"], 1 << 18))
    table = gather_counts(words.mapInArrow(lambda batches: count_decisions(spelled(batches), book), _COUNTED))
    shared = words.sparkSession.sparkContext.broadcast(left_out_odds(table))
    fitted = words.mapInArrow(
        lambda batches: fit_mixer(spelled(batches), book, shared.value, LETTER_CONTEXTS), FITTED)
    return Mixer.of(table, fitted.collect(), LETTER_CONTEXTS)


def _learn_words(docs: DataFrame, vocabulary: Vocabulary) -> tuple[Mixer, float]:
    """Learn which frequent word follows which from all learning texts, and how often rare words are repeated."""
    book = vocabulary.word_book
    learning = docs.filter("learns").select("text")
    coded = lambda batches: (_word_symbols(b["text"][i:j], vocabulary)[0] for b in batches for i, j in bounded_slices(b["text"]))
    table = gather_counts(learning.mapInArrow(lambda batches: count_decisions(coded(batches), book), _COUNTED))
    shared = docs.sparkSession.sparkContext.broadcast(left_out_odds(table))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = np.zeros(2, np.int64)

        def read() -> Iterator[Coded]:
            for batch in batches:
                for a, b in bounded_slices(batch["text"]):
                    symbols, bounds, found, listed = _word_symbols(batch["text"][a:b], vocabulary)
                    repeats[:] += _repeats(bounds, found, listed, vocabulary)
                    yield symbols

        for row in fit_mixer(read(), book, shared.value, WORD_CONTEXTS):
            yield row.append_column("again", pa.array(repeats[:1])).append_column("n", pa.array(repeats[1:]))

    fitted = learning.mapInArrow(fit, f"{FITTED}, again long, n long").collect()
    return Mixer.of(table, fitted, WORD_CONTEXTS), (sum(r.again for r in fitted) + 1) / (sum(r.n for r in fitted) + 2)


def _spell(words: pa.Array, vocabulary: Vocabulary, mixer: Mixer) -> np.ndarray:
    """Natural logarithm of the chance that a new word is spelled like each of ``words``."""
    out = [np.zeros(0)]
    for a, b in bounded_slices(words, 1 << 18):
        coded, starts = _letters(words[a:b])
        out.append(np.add.reduceat(mixer.log_chances(coded, vocabulary.letter_book), starts))
    return np.concatenate(out)


def _spell_all(rare: DataFrame, vocabulary: Vocabulary, mixer: Mixer) -> DataFrame:
    """Rows (word, n, spelled) of all rare words."""
    shared = rare.sparkSession.sparkContext.broadcast(mixer)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("spelled", pa.array(_spell(batch["word"], vocabulary, shared.value)))

    return rare.select("word", "n").mapInArrow(spell, "word string, n long, spelled double")


def _seen_before(texts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each rare word in order of texts: how often its text held it before, and how many rare words came before."""
    if not len(texts):
        return texts, texts
    order = np.lexsort((words, texts))
    fresh = np.concatenate([[True], (np.diff(texts[order]) != 0) | (np.diff(words[order]) != 0)])
    place = np.arange(len(order))
    times = np.empty(len(order), np.int64)
    times[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    begins = np.concatenate([[True], np.diff(texts) != 0])
    return times, place - np.maximum.accumulate(np.where(begins, place, 0))


def _repeats(bounds: np.ndarray, found: pa.Array, listed: np.ndarray, vocabulary: Vocabulary) -> tuple[int, int]:
    """How many rare words their texts held before, and how many come after any rare word of their texts."""
    at = found.indices.to_numpy(zero_copy_only=False)
    rare = ~np.append(vocabulary.coded, False)[listed[at]]
    times, before = _seen_before(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) - 1)[rare], at[rare])
    return int((times > 0).sum()), int((before > 0).sum())


def _score_parts(docs: DataFrame, vocabulary: Vocabulary, words: Mixer, letters: Mixer, repeat_share: float) -> DataFrame:
    """Per text one row with the sums over all that is known here, and one row for every word to look up.

    A rare word that its text held before is predicted from the text's own rare words.
    The key of the first kind of row is an end with a number: no word equals it, and the rows spread.
    """
    coded_words = vocabulary.coded
    spelled = _spell(vocabulary.values.filter(pa.array(~coded_words)), vocabulary, letters) + np.log(vocabulary.new_share)
    known = vocabulary.counts[~coded_words] * ((1 - vocabulary.new_share) / max(1, vocabulary.rare_tokens))
    rarely = np.zeros(len(coded_words) + 1)
    rarely[:-1][~coded_words] = np.logaddexp(spelled, np.log(known, out=np.full(len(known), -np.inf), where=known > 0))
    shared = docs.sparkSession.sparkContext.broadcast(words)
    base = np.log10((np.append(vocabulary.counts, vocabulary.ends) + 1) / vocabulary.smoothed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in bounded_slices(batch["text"]):
                symbols, bounds, found, listed = _word_symbols(batch["text"][a:b], vocabulary)
                size, ids = b - a, batch["doc"][a:b]
                texts, at = np.repeat(np.arange(size), np.diff(bounds) - 1), found.indices.to_numpy(zero_copy_only=False)
                place = listed[at]
                common, rare = place >= 0, ~np.append(coded_words, False)[place]
                chances = np.add.reduceat(shared.value.log_chances(symbols, vocabulary.word_book), bounds[:-1])
                times, before = _seen_before(texts[rare], at[rare])
                own = np.where(times > 0, np.log(repeat_share * np.maximum(times, 1) / np.maximum(before, 1)),
                               np.where(before > 0, np.log(1 - repeat_share), 0) + rarely[place[rare]])
                total = lambda values, chosen=common: np.bincount(texts[chosen], values, size)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([f"{END}{i}" for i in range(size)]), pa.array(np.ones(size, np.int64)), pa.array(np.diff(bounds)),
                    pa.array(total(vocabulary.counts[place[common]] > 0).astype(np.int64) + int(vocabulary.ends > 0)),
                    pa.array(total(base[place[common]]) + base[-1]), pa.array(chances + total(own, rare))], _PART_NAMES)
                width = max(1, len(found.dictionary))
                pairs, times = np.unique(texts[~common] * width + at[~common], return_counts=True)
                none = pa.array(np.zeros(len(pairs), np.int64))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(pairs // width)), found.dictionary.take(pa.array(pairs % width)).cast(pa.string()),
                    pa.array(times), none, none, none.cast(pa.float64()), none.cast(pa.float64())], _PART_NAMES)

    return docs.select("doc", "text").mapInArrow(score, _PARTS)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities of all texts, learned from those for which ``learns`` is true.

    Columns: the id, n_tokens (words and the end), n_known (those that learning texts hold),
    train_tokens, base_score (words counted alone, with one added to each count) and score
    (the model), both as decimal logarithms.  Words are lower-cased in A-Z.  Null texts are
    empty: they have only the end.  Rows with equal ids are summed up, so that each id comes once.

    Counts, mixing weights and the share of repeated words are all learned from every learning text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    with stored(_count_words(rows), "word-counts") as counted:
        vocabulary = _vocabulary(counted)
        rare = counted.filter((F.col("word") != END) & ~_is_frequent(vocabulary.everything))
        letters = _learn_letters(counted, vocabulary)
        words, repeat_share = _learn_words(rows, vocabulary)
        parts = _score_parts(rows, vocabulary, words, letters, repeat_share)
        scored = parts.join(_spell_all(rare, vocabulary, letters), "word", "left")
        new = F.col("spelled") + float(np.log(vocabulary.new_share))
        old = F.log(F.col("n") * ((1 - vocabulary.new_share) / max(1, vocabulary.rare_tokens)))
        either = F.when(F.col("n") > 0, F.greatest(old, new) + F.log1p(F.exp(-F.abs(old - new)))).otherwise(new)
        looked_up = lambda value: F.coalesce(value, F.lit(0))  # null in the rows that stand for a text
        return scored.groupBy("doc").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + looked_up(F.when(F.col("n") > 0, F.col("times")))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            F.sum(F.col("base") + looked_up(F.col("times") * F.log10((F.col("n") + 1) / vocabulary.smoothed))).alias("base_score"),
            (F.sum(F.col("score") + looked_up(either)) / float(np.log(10))).alias("score")).withColumnRenamed("doc", id_col).checkpoint()
