"""Token ids of a corpus in compressed binary files that can be read from any point.

Ids are written in id order of their documents with one canonical Huffman code, built from
the counts of the whole corpus.  A file is a row of independent blocks.  Inside a block,
every document begins at a whole byte and a bit offset is kept for each 256 ids, so a
reader decodes all those runs side by side with one look-up table.

File layout (little-endian): the magic bytes, the length and the zlib-packed code lengths;
then the blocks.  A block has four 64-bit numbers (documents, checkpoints, data bytes, ids
before it in the file), the document ids, ids per document, document byte offsets and
checkpoint bit offsets as 64-bit numbers, and the data.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import shared_files
from touchline.llm.huffman import CHECKPOINT_IDS, Codebook, code_lengths
from touchline.llm.scratch import stored
from touchline.llm.text_arrays import bounded_slices, gather_ranges, words_of

MAGIC = b"HUFFIDS1"
BLOCK_BYTES = 1 << 20
FILE_IDS = 32 << 20
TEXT_BYTES = 3 << 19  # encoded at once: different words take far more memory than their text
KNOWN_PIECES = 300_000
WORDS_AT_ONCE = 64
WORD_BREAK = "\n"

_TOKENIZERS: dict[str, tuple] = {}


class PieceEncoder:
    """The ids of words from those of their pieces, for lower-casing byte-level BPE tokenizers.

    Such a tokenizer cuts words by a pattern and encodes each piece alone; a word of letters is
    one piece.  Only printable words of Latin letters without combining marks are taken, for which
    normalisation is lower-casing; the library encodes the others.  The ids of pieces are
    remembered from call to call.
    """

    STEPS = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])

    def __init__(self, library, settings: dict):
        import regex
        from tokenizers import pre_tokenizers

        split = settings["pre_tokenizer"]["pretokenizers"][0]
        self._cut = regex.compile(f"{split['pattern']['Regex']}|\n").findall
        self._beyond = regex.compile("[\u0250-\U0010ffff]").search
        self._model = library.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._added = [token["content"] for token in settings["added_tokens"]]
        self._known: dict[str, bytes] = {}

    @classmethod
    def of(cls, library) -> PieceEncoder | None:
        """An encoder, or None for a tokenizer that works otherwise."""
        settings = json.loads(library.to_str())
        steps = [[step["type"] for step in (settings[kind] or {}).get(part, [])]
                 for kind, part in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        if steps != [*cls.STEPS] or settings["model"]["type"] != "BPE":
            return None
        split, to_bytes = settings["pre_tokenizer"]["pretokenizers"]
        plain = split["behavior"] == "Removed" and split["invert"] and not to_bytes["add_prefix_space"] and not to_bytes["use_regex"]
        return cls(library, settings) if plain and "Regex" in split["pattern"] else None

    def _takes(self, text: str) -> bool:
        return text.isprintable() and (text.isascii() or self._beyond(text) is None) and not any(token in text for token in self._added)

    def taken(self, words: list[str]) -> np.ndarray:
        """Whether each word can be encoded here; portions without any other word are passed at once."""
        out = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            portion = words[start: start + WORDS_AT_ONCE]
            out += [True] * len(portion) if self._takes("".join(portion)) else map(self._takes, portion)
        return np.array(out, bool)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, those of letters first; and in that order the words' places and numbers of ids."""
        words = "\n".join(words).lower().split("\n") if words else []
        whole = np.fromiter(map(str.isalpha, words), bool, len(words))
        letters, cut = list(compress(words, whole)), self._cut("\n".join([*compress(words, ~whole), ""]))
        new = {*letters, *cut}.difference(self._known)
        if len(self._known) + len(new) > KNOWN_PIECES:
            new, self._known = {*letters, *cut}, {}
        self._known[WORD_BREAK] = b""
        for piece in new - {WORD_BREAK}:
            text = piece if piece.isascii() else self._bytes.pre_tokenize_str(piece)[0][0]
            self._known[piece] = array("I", [token.id for token in self._model.tokenize(text)]).tobytes()
        found = list(map(self._known.__getitem__, chain(letters, cut)))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        breaks = np.fromiter(map(WORD_BREAK.__eq__, cut), bool, len(cut))
        last = np.concatenate([np.arange(len(letters)), len(letters) + np.flatnonzero(breaks)])
        order = np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])
        return np.frombuffer(b"".join(found), np.uint32), order, np.diff(ends[last], prepend=0)


class WordEncoder:
    """Encodes texts word by word, each different word of a call once.

    White space separates tokens for a tokenizer that drops it, so the ids of a text are
    those of its words in a row.  Texts are cut at ASCII white space only; the library
    handles the rest.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use all cores already
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self.size = self._library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.uint16 if self.size <= 1 << 16 else np.uint32
        self._pieces = PieceEncoder.of(self._library)
        ids = lambda text: self._library.encode(text, add_special_tokens=False).ids
        if ids("a b\tc\n") != ids("a") + ids("b") + ids("c"):
            raise ValueError(f"{path} keeps white space in its tokens")

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder per file and worker process."""
        if path not in _TOKENIZERS:
            _TOKENIZERS[path] = cls(path)
        return _TOKENIZERS[path]

    @staticmethod
    def release() -> None:
        """Free the memory of this worker process's encoders; a later use loads them again."""
        _TOKENIZERS.clear()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, in any order, and where each word's ids begin and how many they are.

        Words are encoded by their pieces, or in one library call that says which word each id belongs to.
        """
        taken = self._pieces.taken(words) if self._pieces else np.zeros(len(words), bool)
        ids, order, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if taken.any():
            ids, own, counts = self._pieces.encode(list(compress(words, taken)))
            order = np.flatnonzero(taken)[own]
        if not taken.all():
            others = list(compress(words, ~taken))
            found = self._library.encode(others, is_pretokenized=True, add_special_tokens=False)
            ids, order = np.concatenate([ids, np.array(found.ids, np.uint32)]), np.concatenate([order, np.flatnonzero(~taken)])
            counts = np.concatenate([counts, np.bincount(np.array(found.word_ids, np.int64), minlength=len(others))])
        begins, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        begins[order], lengths[order] = np.cumsum(counts) - counts, counts
        return ids.astype(self.dtype), begins, lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the ``len + 1`` offsets."""
        words, offsets = words_of(texts)
        coded = words.dictionary_encode()
        known, begins, counts = self._encode_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        place = coded.indices.to_numpy(zero_copy_only=False)
        counts = counts[place]
        ids = known[gather_ranges(begins[place], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[offsets]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


def tokenize(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Rows (doc, ids) with each document's ids as little-endian numbers of two or four bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        for batch in batches:
            for a, b in bounded_slices(batch[1], TEXT_BYTES):
                ids, ends = encoder.encode(batch[1][a:b], end_id)
                yield pa.RecordBatch.from_arrays([batch[0][a:b], pa.array(
                    [ids[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["doc", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc long, ids binary")


def id_counts(coded: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Count of every id over the whole corpus; at most one row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordEncoder.release()  # counting begins when every text is encoded
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for a, b in bounded_slices(batch[0]):
                ids = np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in batch[0][a:b]])
                found = np.bincount(ids, minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["id", "n"])

    rows = coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r.id for r in rows], default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


class _FileWriter:
    """Gathers encoded documents into blocks of one file."""

    def __init__(self, folder: str, part: int, lengths: np.ndarray):
        self.name, self._out = shared_files.new_file(folder, f"ids-{part:06d}", ".huf")
        packed = zlib.compress(lengths.tobytes())
        self._out.write(MAGIC + struct.pack("<q", len(packed)) + packed)
        self.part, self.offset, self.ids, self._rows, self._bytes = part, 16 + len(packed), 0, [], 0

    def add(self, row: tuple) -> dict | None:
        """Takes (doc id, ids, data, checkpoints); returns the block's entry when one is full."""
        self._rows.append(row)
        self._bytes += len(row[2])
        return self.flush() if self._bytes >= BLOCK_BYTES else None

    def flush(self) -> dict | None:
        if not self._rows:
            return None
        doc_ids, n_ids, data, marks = zip(*self._rows, strict=True)
        starts = np.cumsum([0, *map(len, data)])[:-1]
        points = np.concatenate([np.frombuffer(m, np.int64) + 8 * s for m, s in zip(marks, starts, strict=True)])
        head = struct.pack("<4q", len(doc_ids), len(points), self._bytes, self.ids)
        block = b"".join([head, *(np.array(x, "<i8").tobytes() for x in (doc_ids, n_ids, starts, points)), *data])
        self._out.write(block)
        entry = {"part": self.part, "file": self.name, "offset": self.offset, "length": len(block), "ids_before": self.ids,
                 "ids": int(sum(n_ids))}
        self.offset, self.ids, self._rows, self._bytes = self.offset + len(block), self.ids + entry["ids"], [], 0
        return entry

    def close(self) -> None:
        self._out.close()


BLOCKS = "part int, file string, offset long, length long, ids_before long, ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of all documents below ``folder``; returns the directory of blocks.

    Documents are in ascending id order, null first, through the files in order of ``part``;
    ``start`` counts the ids before a block in all files.  Null texts are empty and have
    only the end id.  Repeated rows are written as often as they come, in any order.
    """
    dtype = WordEncoder.of(tokenizer).dtype
    with stored(tokenize(docs, id_col, text_col, tokenizer, end_id), "token-ids") as coded:
        blocks = _write_blocks(coded, folder, id_counts(coded, dtype), dtype)
    per_part = blocks.groupBy("part").agg(F.sum("ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(per_part.select("part", before.alias("before")), "part").select(
        "part", "file", "offset", "length", (F.col("before") + F.col("ids_before")).alias("start"), "ids")


def _write_blocks(coded: DataFrame, folder: str, counts: np.ndarray, dtype: np.dtype) -> DataFrame:
    """Write the files and return their stored block entries."""
    lengths = code_lengths(counts)
    parts = int(max(coded.sparkSession.sparkContext.defaultParallelism, -(-counts.sum() // FILE_IDS)))
    cuts = coded.select(F.percentile_approx("doc", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bounds = np.array(sorted(set(cuts)), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(lengths)
        for batch in batches:
            for a, b in bounded_slices(batch[1]):
                texts = [np.frombuffer(x.as_buffer(), dtype) for x in batch[1][a:b]]
                ends = np.cumsum([0, *map(len, texts)])
                data, starts, at = codebook.encode(np.concatenate(texts), ends)
                marks = [at[i:j:CHECKPOINT_IDS] - 8 * s for i, j, s in zip(ends[:-1], ends[1:], starts[:-1], strict=True)]
                doc = batch[0][a:b]
                part = np.searchsorted(bounds, doc.fill_null(np.iinfo(np.int64).min).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), doc, pa.array(np.diff(ends)),
                     pa.array([data[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                     pa.array([m.tobytes() for m in marks], pa.binary())], ["part", "doc", "n", "data", "marks"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, entries = None, []
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if writer is None or part != writer.part:
                    if writer:
                        entries.append(writer.flush())
                        writer.close()
                    writer = _FileWriter(folder, part, lengths)
                row[0] = np.iinfo(np.int64).min if row[0] is None else row[0]
                entries.append(writer.add(tuple(row)))
        if writer:
            entries.append(writer.flush())
            writer.close()
        yield pa.RecordBatch.from_pylist([e for e in entries if e], schema=pa.schema(
            [("part", pa.int32()), ("file", pa.string()), *((n, pa.int64()) for n in ("offset", "length", "ids_before", "ids"))]))

    encoded = coded.mapInArrow(encode, "part int, doc long, n long, data binary, marks binary")
    return encoded.repartition(parts, "part").sortWithinPartitions("part", "doc").mapInArrow(write, BLOCKS).checkpoint()


def read_block(folder: str, name: str, offset: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, ``n + 1`` offsets and all ids of one block, read by itself."""
    with shared_files.open_file(folder, name) as source:
        head = source.read(16)
        if head[:8] != MAGIC:
            raise ValueError(f"{name} is not a token file")
        codebook = _codebook(source.read(struct.unpack("<q", head[8:])[0]))
        block = source.read_at(length, offset)
    docs, points, size, _ = struct.unpack("<4q", block[:32])
    numbers = np.frombuffer(block, "<i8", 3 * docs + points, 32)
    n_ids, marks = numbers[docs: 2 * docs], numbers[3 * docs:]
    runs = -(-n_ids // CHECKPOINT_IDS)
    counts = np.full(points, CHECKPOINT_IDS)
    last = np.cumsum(runs) - 1
    counts[last] = n_ids - (runs - 1) * CHECKPOINT_IDS
    ids = codebook.decode(np.frombuffer(block, np.uint8, size, 32 + 8 * len(numbers)), marks, counts)
    return numbers[:docs], np.concatenate([[0], np.cumsum(n_ids)]), ids


_CODEBOOKS: dict[bytes, Codebook] = {}


def _codebook(packed: bytes) -> Codebook:
    if packed not in _CODEBOOKS:
        _CODEBOOKS.clear()
        _CODEBOOKS[packed] = Codebook(np.frombuffer(zlib.decompress(packed), np.uint8))
    return _CODEBOOKS[packed]


def read_documents(spark: SparkSession, folder: str, blocks: DataFrame) -> DataFrame:
    """One row per written document: doc_id, start, n_tokens and ids_crc32, from the files.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers.
    Blocks are decoded independently of each other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                docs, ends, ids = read_block(folder, block["file"], block["offset"], block["length"])
                raw = ids.astype("<u4")
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == np.iinfo(np.int64).min), pa.array(block["start"] + ends[:-1]),
                     pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = blocks.repartition(4 * spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
