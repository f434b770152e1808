"""WARC archives of pages with a two-level capture index.

Pages are written as gzip-compressed WARC records; a page whose content was stored before
becomes a revisit record that refers to it.  The index lists every capture by its URL with
the host labels reversed, sorted and cut into compressed blocks.  Each index file ends with
a sparse directory of its blocks' first keys, so a look-up searches the directory, unpacks
one block and then reads only the bytes of the records it wants.
"""

from __future__ import annotations

import hashlib
import json
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import shared_files
from touchline.llm.url_filter import url_host
from touchline.session import scratch_root

SHORTEST_REVISIT = 100
FILE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
PART_CAPTURES = 1_000_000
BROADCAST_ROWS = 1_000_000
READ_BYTES, READ_GAP = 8 << 20, 64 << 10

CAPTURES = "key string, id long, file string, offset long, length long"
INDEX = "first string, last string, file string, at long, length long"


def capture_key(url: Column) -> Column:
    """``org,example,www)/path?query`` for ``http://www.example.org/path?query``; a null URL gives ``)``.

    Pages of one domain sort next to each other.  Line breaks and tabs are written as
    percent codes.
    """
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.coalesce(F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", ""), F.lit(""))
    for mark, code in (("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        rest, host = F.replace(rest, F.lit(mark), F.lit(code)), F.replace(host, F.lit(mark), F.lit(code))
    return F.concat(host, F.lit(")"), rest)


def find_revisits(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """Rows (id, refers_to) of the pages whose content, of at least 100 bytes, a smaller id has too."""
    facts = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).filter(
        F.octet_length("html") >= SHORTEST_REVISIT).select("id", F.unhex(F.sha2("html", 256)).alias("digest"))
    repeated = facts.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return facts.join(repeated, "digest").filter("id > refers_to").select("id", "refers_to").distinct()


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP headers and leaves out the content."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Fields of one gzip member: page_id, url, payload (None for a revisit), payload_bytes, digest, type, refers_to."""
    raw = zlib.decompress(packed, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    number = lambda name: int(fields[name][10:-1]) if name in fields else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To")}


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages below ``folder`` and return the index, one row per index file.

    Ids must not be null.  Null pages are empty.  Of pages with equal content of at least
    100 bytes, the one with the smallest id holds it and the others refer to it; shorter
    ones always hold their own.  ``date`` is the capture date written to the records.
    """
    scratch_root(pages.sparkSession)
    revisits = find_revisits(pages, id_col, html_col).checkpoint()
    if revisits.count() <= BROADCAST_ROWS:  # two numbers a row; beyond it, pages are shuffled by id
        revisits = F.broadcast(revisits)
    rows = pages.select(capture_key(F.col(url_col)).alias("key"), F.col(id_col).cast("long").alias("id"),
                        F.col(url_col).alias("url"), F.col(html_col).alias("html")).join(revisits, "id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("id", "key", "url", "html", "refers_to")}
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    (name, out), offset = shared_files.new_file(folder, "pages", ".warc.gz"), 0
                packed = record(row["id"], row["url"], row["html"], row["refers_to"], date)
                out.write(packed)
                found.append({"key": row["key"], "id": row["id"], "file": name, "offset": offset, "length": len(packed)})
                offset += len(packed)
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("key", pa.string()), ("id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out:
            out.close()

    return write_index(rows.mapInArrow(write, CAPTURES).checkpoint(), folder)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into index files; returns (first, last, file, at, length) of each.

    ``at`` and ``length`` locate the file's block directory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, directory, lines, first, last = None, 0, [], [], None, None

        def flush() -> None:
            nonlocal offset, lines
            packed = zlib.compress("\n".join(lines).encode())
            out.write(packed)
            directory.append([lines[0].split("\t", 1)[0], offset, len(packed)])
            offset, lines = offset + len(packed), []

        for batch in batches:
            for key, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    (name, out), first = shared_files.new_file(folder, "captures", ".idx"), key
                lines.append("\t".join([key, *map(str, place)]))
                last = key
                if len(lines) >= BLOCK_CAPTURES:
                    flush()
        if out is None:
            return
        if lines:
            flush()
        packed = zlib.compress(json.dumps(directory).encode())
        out.write(packed)
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, last, name, offset, len(packed))],
                                         ["first", "last", "file", "at", "length"])

    parts = max(captures.sparkSession.sparkContext.defaultParallelism, -(-captures.count() // PART_CAPTURES))
    ordered = captures.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(write, INDEX).checkpoint()


def _find(source, directory: list, keys: list[str]) -> Iterator[list[str]]:
    """Index lines of the given sorted keys; each block is read once."""
    firsts, held, lines, names = [d[0].encode() for d in directory], -1, [], []
    for key in keys:
        raw = key.encode()
        block = max(0, bisect_left(firsts, raw) - 1)  # earlier captures of the key may end the block before
        while block < len(directory) and firsts[block] <= raw:
            if block != held:
                _, offset, length = directory[block]
                lines = [x.split("\t") for x in zlib.decompress(source.read_at(length, offset)).decode().split("\n")]
                names, held = [x[0].encode() for x in lines], block
            yield from lines[bisect_left(names, raw): bisect_right(names, raw)]
            block += 1


def look_up(urls: DataFrame, index: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """All captures (key, id, file, offset, length) of the distinct URLs in ``urls``.

    The list of index files, one row per million captures, is held by the driver and sent
    to tasks; a URL captured so often that it fills several index files is searched in
    each by a task of its own.
    """
    files = sorted(index.collect(), key=lambda r: (r.first.encode(), r.last.encode()))
    keys = urls.select(capture_key(F.col(url_col)).alias("key")).distinct()

    @F.arrow_udf("array<int>")
    def parts_of(wanted: pa.Array) -> pa.Array:
        firsts, lasts = [r.first.encode() for r in files], [r.last.encode() for r in files]
        raw = [k.encode() for k in wanted.to_pylist()]
        return pa.array([list(range(bisect_left(lasts, k), bisect_right(firsts, k))) for k in raw], pa.list_(pa.int32()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, source, directory = None, None, []
        for batch in batches:
            parts, wanted, found = batch[0].to_pylist(), batch[1].to_pylist(), []
            i = 0
            while i < len(parts):
                end = bisect_right(parts, parts[i], i)
                if parts[i] != part:
                    part = parts[i]
                    source = shared_files.open_file(folder, files[part].file)
                    directory = json.loads(zlib.decompress(source.read_at(files[part].length, files[part].at)))
                found += _find(source, directory, wanted[i:end])
                i = end
            columns = list(zip(*found, strict=True)) or [[]] * 5
            numbers = lambda values: pa.array([int(x) for x in values], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), numbers(columns[1]), pa.array(columns[2], pa.string()),
                 numbers(columns[3]), numbers(columns[4])], ["key", "id", "file", "offset", "length"])

    asked = keys.select(F.explode(parts_of("key")).alias("part"), "key")
    asked = asked.repartition(max(1, len(files)), "part").sortWithinPartitions("part", "key")
    return asked.mapInArrow(find, CAPTURES)


def _ranges(captures: list[dict]) -> Iterator[list[dict]]:
    """Runs of captures that lie close together in one file."""
    run: list[dict] = []
    for c in captures:
        if run and (c["file"] != run[0]["file"] or c["offset"] - run[-1]["offset"] - run[-1]["length"] > READ_GAP
                    or c["offset"] + c["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(c)
    if run:
        yield run


def read_captures(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the given captures, read by byte range; one row per capture.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to and, if asked
    for, payload (null for revisits).  A damaged record fails the job.
    """
    names = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _ranges(batch.to_pylist()):
                with shared_files.open_file(folder, run[0]["file"]) as source:
                    low = run[0]["offset"]
                    data = source.read_at(run[-1]["offset"] + run[-1]["length"] - low, low)
                found = [parse_record(data[c["offset"] - low: c["offset"] - low + c["length"]]) for c in run]
                yield pa.RecordBatch.from_pylist([{n: f[n] for n, _ in names} for f in found], schema=pa.schema(names))

    near = captures.withColumn("near", F.floor(F.col("offset") / READ_BYTES))
    near = near.repartition("file", "near").sortWithinPartitions("file", "offset").drop("near")
    return near.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                           "refers_to long" + ", payload binary" * with_payload)
