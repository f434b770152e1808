"""Logistic mixing of hashed-context predictors of binary decisions.

A sequence of symbols is a row of decisions: the bits of each symbol's prefix code.  Every
context (a hash of what came before) remembers how often each decision went either way.  The
contexts' log odds are added up with weights chosen by which contexts have been seen before,
and a table of how such sums turned out corrects the result.  Decisions depend only on what
came before them, so the chances of all sequences add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from touchline.llm.huffman import Codebook

SLOT_BITS = 21
TABLE_PARTS = 32
SYMBOLS_AT_ONCE = 1 << 16
PRIOR = 0.4
BUCKETS = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)

# A batch of sequences: the symbols, and per context one hash for every symbol.
Coded = tuple[np.ndarray, list[np.ndarray]]


def scramble(numbers: np.ndarray) -> np.ndarray:
    """Spreads numbers over 64 bits."""
    mixed = numbers.astype(np.uint64) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def _decisions(coded: Coded, book: Codebook) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Portions of decisions: first symbol, each decision's symbol in the portion, its bit, its slot per context."""
    symbols, contexts = coded
    codes, lengths = book.codes, book.lengths.astype(np.int64)
    for start in range(0, len(symbols), SYMBOLS_AT_ONCE):
        part = symbols[start: start + SYMBOLS_AT_ONCE]
        sizes = lengths[part]
        owner = np.repeat(np.arange(len(part)), sizes)
        depth = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        code = codes[part][owner].astype(np.int64)
        bits = (code >> (23 - depth)) & 1
        node = ((np.int64(1) << depth) | (code >> (24 - depth))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        slots = [((context[start: start + SYMBOLS_AT_ONCE][owner] + node) * _MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                 for context in contexts]
        yield start, owner, bits, slots


def count_decisions(batches: Iterable[Coded], book: Codebook) -> Iterator[pa.RecordBatch]:
    """Rows (part, counts): how often each slot's decision was 0 and 1, in parts of the table."""
    table = np.zeros(2 << SLOT_BITS, np.uint32)
    for coded in batches:
        for _, _, bits, slots in _decisions(coded, book):
            for slot in slots:
                np.add.at(table, 2 * slot + bits, np.uint32(1))
    for part, counts in enumerate(table.reshape(TABLE_PARTS, -1)):
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])


def gather_counts(counted: DataFrame) -> np.ndarray:
    """The table summed over all tasks; its size is fixed, whatever the size of the corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([at]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part", "counts"])
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                if part != at:
                    if at is not None:
                        yield row()
                    at, total = part, np.zeros((2 << SLOT_BITS) // TABLE_PARTS)
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        if at is not None:
            yield row()

    summed = counted.repartition(TABLE_PARTS, "part").sortWithinPartitions("part").mapInArrow(add, counted.schema)
    table = np.zeros((TABLE_PARTS, (2 << SLOT_BITS) // TABLE_PARTS), np.float32)
    for row in summed.collect():
        table[row.part] = np.frombuffer(row.counts, np.float32)
    return table.reshape(-1, 2)


def _gates(odds: list[np.ndarray]) -> np.ndarray:
    """Which contexts after the first have been seen before, as a number."""
    gate = np.zeros(len(odds[0]), np.int64)
    for k, x in enumerate(odds[1:]):
        gate |= (x != 0).astype(np.int64) << k
    return gate


def _buckets(total: np.ndarray) -> np.ndarray:
    return np.clip(total * 2 + BUCKETS / 2, 0, BUCKETS - 1).astype(np.int64)


def left_out_odds(table: np.ndarray) -> np.ndarray:
    """Log odds of every slot for one of its own decisions, 0 or 1, without that decision."""
    counts = table.astype(np.float64)
    known, without = np.log(counts + PRIOR), np.log(np.maximum(counts - 1, 0) + PRIOR)
    return np.stack([known[:, 1] - without[:, 0], without[:, 1] - known[:, 0]], axis=1).ravel()


def fit_mixer(batches: Iterable[Coded], book: Codebook, left_out: np.ndarray, contexts: int) -> Iterator[pa.RecordBatch]:
    """One row of sums that :meth:`Mixer.of` turns into weights and corrections.

    The batches must be among those counted; ``left_out`` has the :func:`left_out_odds` of the counts.
    Weights are learned online, by a Newton step after every portion of decisions.
    """
    gates = 1 << (contexts - 1)
    weights = np.full((gates, contexts), 1.0 / contexts)
    curves = np.tile(np.eye(contexts), (gates, 1, 1))
    outcomes = np.zeros((gates, BUCKETS, 2))
    for coded in batches:
        for _, _, bits, slots in _decisions(coded, book):
            odds = [left_out[2 * slot + bits] for slot in slots]
            gate = _gates(odds)
            total = sum(weights[:, k][gate] * x for k, x in enumerate(odds))
            chance = 1 / (1 + np.exp(-total))
            outcomes += np.bincount((gate * BUCKETS + _buckets(total)) * 2 + bits, minlength=outcomes.size).reshape(outcomes.shape)
            spread, missed = chance * (1 - chance), bits - chance
            pulls = np.empty((gates, contexts, 1))
            for i, x in enumerate(odds):
                pulls[:, i, 0] = np.bincount(gate, missed * x, gates)
                bent = spread * x
                for j in range(i, contexts):
                    curve = np.bincount(gate, bent * odds[j], gates)
                    curves[:, i, j] += curve
                    if i != j:
                        curves[:, j, i] += curve
            weights += np.linalg.solve(curves, pulls)[:, :, 0]
    yield pa.RecordBatch.from_arrays(
        [pa.array([a.tobytes()], pa.binary()) for a in (curves, np.einsum("gij,gj->gi", curves, weights), outcomes)],
        ["curves", "pulls", "outcomes"])


FITTED = "curves binary, pulls binary, outcomes binary"


@dataclass(frozen=True)
class Mixer:
    """Log odds of every slot, mixing weights per gate, and the corrected chance per gate and bucket."""

    odds: np.ndarray
    weights: np.ndarray
    corrected: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray, fitted: list[Row], contexts: int) -> Mixer:
        """Joins what the tasks of :func:`fit_mixer` learned (a few kilobytes each), each weighing as much as it has seen."""
        gates = 1 << (contexts - 1)
        curves, pulls = np.tile(np.eye(contexts) * 1e-3, (gates, 1, 1)), np.full((gates, contexts), 1e-3 / contexts)
        outcomes = np.zeros((gates, BUCKETS, 2))
        for row in fitted:
            curves += np.frombuffer(row.curves).reshape(curves.shape)
            pulls += np.frombuffer(row.pulls).reshape(pulls.shape)
            outcomes += np.frombuffer(row.outcomes).reshape(outcomes.shape)
        middle = 1 / (1 + np.exp(-(np.arange(BUCKETS) + 0.5 - BUCKETS / 2) / 2))
        corrected = (outcomes[:, :, 1] + 20 * middle) / (outcomes.sum(axis=2) + 20)
        odds = np.log(table[:, 1] + np.float32(PRIOR)) - np.log(table[:, 0] + np.float32(PRIOR))
        return cls(odds.astype(np.float32), np.linalg.solve(curves, pulls[:, :, None])[:, :, 0].astype(np.float32),
                   corrected.astype(np.float32))

    def log_chances(self, coded: Coded, book: Codebook) -> np.ndarray:
        """Natural logarithm of every symbol's probability."""
        out = np.zeros(len(coded[0]))
        for start, owner, bits, slots in _decisions(coded, book):
            odds = [self.odds[slot] for slot in slots]
            gate = _gates(odds)
            total = np.zeros(len(gate), np.float32)
            for k, x in enumerate(odds):
                total += self.weights[:, k][gate] * x
            one = (1 / (1 + np.exp(-np.clip(total, -30, 30))) + self.corrected[gate, _buckets(total)]) / 2
            size = min(SYMBOLS_AT_ONCE, len(out) - start)
            out[start: start + size] = np.bincount(owner, np.log(np.where(bits == 1, one, 1 - one)), size)
        return out
