"""Exact substring deduplication: remove every byte that lies in a string of ``LENGTH`` bytes found earlier.

The suffixes of all documents are far too many to sort in one place, so they are dealt out first. Each
``LENGTH``-byte string is named after the smallest hash among its ``GRAM``-byte pieces; equal strings have
equal names, and neighbouring strings mostly share theirs. So a text falls into segments of one name each.
Segments that occur again whole are settled by their hash alone. Only where different segments share a
name are their suffixes sorted, by prefix hashes that compare ``LENGTH`` bytes in one step, and equal neighbours
are verified byte by byte. A name that very many segments share would be too much for one sort in memory: its
strings become rows of two hashes, which Spark sorts and which then stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.sorted import shared_rows
from tripline.llm.words import PrefixHash, text_blocks
from tripline.operators.materialize import materialize

LENGTH = 100
GRAM = 32
#: Segments whose suffixes are sorted together.
SORTED_TOGETHER = 10_000
#: Bytes of text that are cut or hashed at once, and strings that are sorted at once: both need many times as much memory.
AT_ONCE = 100_000
#: Bytes of segments with one name above which their strings are sorted as rows.
CROWDED = 2_000_000
#: What stands for each byte in the second hash.
_OTHER_BYTES = np.random.default_rng(11).integers(1, 2**62, 256).astype(np.uint64)


def _hashes(data: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Two independent hashes of the ``LENGTH`` bytes at each of some ascending places; only equal strings agree in both.
    One table of prefixes, of a stretch of the data, is in memory at a time."""
    out = [np.empty(len(place), np.uint64) for _ in range(2)]
    at = 0
    while at < len(place):
        first = int(place[at])
        to = int(np.searchsorted(place, first + AT_ONCE))
        part, inside = data[first : int(place[to - 1]) + LENGTH], place[at:to] - first
        out[0][at:to] = PrefixHash(part)(inside, inside + LENGTH)
        out[1][at:to] = PrefixHash(_OTHER_BYTES[part])(inside, inside + LENGTH)
        at = to
    return out


def _segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first byte, end and name of each run of strings with one name, and whether the piece it is
    named after occurs in it more than once: only then can a segment repeat a string within itself."""
    none = np.zeros(0, np.int64)
    n = len(data) - LENGTH + 1
    if n < 1:
        return none, none, none, none, none.astype(bool)
    prefix = PrefixHash(data)
    at = np.arange(len(data) - GRAM + 1)
    pieces, width, want = prefix(at, at + GRAM), 1, LENGTH - GRAM + 1
    least = pieces
    while width * 2 <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[: width - want], least[want - width :])
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    inside = np.arange(n) + LENGTH <= ends[doc]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
    new &= inside
    start = np.flatnonzero(new)
    last = np.maximum.reduceat(np.where(inside, np.arange(n), -1), start) if len(start) else none
    begin = np.concatenate([[0], ends[:-1]])[doc[start]]
    size = last + want - start
    owner = np.repeat(np.arange(len(start)), size)
    piece = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
    times = np.bincount(owner[pieces[piece] == least[start][owner]], minlength=len(start))
    return doc[start], start - begin, last + LENGTH - begin, least[start], times > 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, ends in text_blocks(batch.column(2), AT_ONCE):
            doc, start, end, name, inner = _segments(data, ends)
            begin = np.concatenate([[0], ends[:-1]])[doc] if len(doc) else doc
            whole = PrefixHash(data)(begin + start, begin + end) + np.asarray(end - start, np.uint64)
            own = pa.array(doc + rows.start)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(own),
                    batch.column(1).take(own),
                    pa.array(start.astype(np.int32)),
                    pa.array(end.astype(np.int32)),
                    pa.array(np.asarray(name, np.uint64).view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.array(inner),
                ],
                ["doc_id", "row", "start", "end", "name", "whole", "inner"],
            )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for i in range(len(batch)):
            text, places = batch.column(2)[i].as_buffer(), batch.column(3)[i].values
            start, end, name = (places.field(f) for f in ("start", "end", "name"))
            parts = [text[a:b].to_pybytes() for a, b in zip(start.to_pylist(), end.to_pylist())]
            same = pa.array(np.full(len(parts), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(same), batch.column(1).take(same), start, name, pa.array(parts, pa.binary())],
                ["doc_id", "row", "start", "name", "bytes"],
            )


def _sort(table: pa.Table) -> pa.Table:
    """Sort the suffixes of some segments by their first ``LENGTH`` bytes; return the strings found before."""
    table = table.combine_chunks()
    doc = table["doc_id"].fill_null(-(2**63)).to_numpy()
    row, start = table["row"].to_numpy(), table["start"].to_numpy().astype(np.int64)
    parts = [x.as_py() for x in table["bytes"]]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(x) for x in parts])
    count = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), count)
    inner = np.arange(count.sum(), dtype=np.int32) - np.repeat((np.cumsum(count) - count).astype(np.int32), count)
    place = inner + np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), count)
    value, second = _hashes(data, place)
    rank = np.empty(len(parts), np.int64)
    rank[np.lexsort((start, row, doc))] = np.arange(len(parts))
    found = []
    # Equal strings have equal hashes and so take the same turn.
    turns = len(place) // AT_ONCE + 1
    turn = (value % np.uint64(turns)).astype(np.int32)
    for i in range(turns):
        order = np.flatnonzero(turn == i)
        order = order[np.lexsort((inner[order], rank[owner[order]], second[order], value[order]))]
        near = np.flatnonzero(value[order[1:]] == value[order[:-1]])
        a, b = place[order[near]], place[order[near + 1]]
        equal = np.ones(len(near), bool)
        for j in range(LENGTH):
            equal &= data[a + j] == data[b + j]
        found.append(order[near[equal] + 1])
    hit = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit)) - 1 if len(hit) else first
    own, begin, end = owner[hit[first]], inner[hit[first]], inner[hit[last]] + LENGTH
    return pa.table(
        {"row": row[own], "start": (start[own] + begin).astype(np.int32), "end": (start[own] + end).astype(np.int32)}
    )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both hashes and the place of every string of ``LENGTH`` bytes in the segments."""
    for batch in batches:
        for i in range(len(batch)):
            data = np.frombuffer(batch.column(4)[i].as_buffer(), np.uint8)
            for first in range(0, len(data) - LENGTH + 1, 100_000):
                part = data[first : first + 100_000 + LENGTH - 1]
                at = np.arange(len(part) - LENGTH + 1)
                values = [pa.array(np.asarray(h, np.uint64).view(np.int64)) for h in _hashes(part, at)]
                at, same = at + first, pa.array(np.full(len(at), i))
                start = pa.array((at + batch.column(2)[i].as_py()).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*values, batch.column(0).take(same), batch.column(1).take(same), start], ["value", "second", "doc_id", "row", "start"]
                )


def _found_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that are not the first of their kind, from rows sorted by both hashes and place."""
    before = None  # the hashes of the row before
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        again = np.ones(len(batch), bool)
        again[1:] = (values[:, 1:] == values[:, :-1]).all(axis=0)
        again[0] = before is not None and (values[:, 0] == before).all()
        before = values[:, -1].copy()
        row, start = batch.column(3).to_numpy()[again], batch.column(4).to_numpy()[again]
        order = np.lexsort((start, row))
        row, start = row[order], start[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + LENGTH)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(row) else first
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[first]), pa.array(start[first]), pa.array(start[last] + np.int32(LENGTH))], ["row", "start", "end"]
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (some.slice(at, 500) for some in batches for at in range(0, len(some), 500)):
        out = []
        for i in range(len(batch)):
            text = batch.column(1)[i].as_py() or b""
            spans: list[list[int]] = []
            for s in sorted((s["start"], s["end"]) for s in batch.column(2)[i].as_py() or []):
                if spans and s[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], s[1])
                else:
                    spans.append(list(s))
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            out.append((len(text), sum(b - a for a, b in spans), len(spans), b"".join([*kept, text[at:]])))
        columns = [batch.column(0)] + [pa.array([x[i] for x in out], k) for i, k in enumerate([pa.int64()] * 3 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    A byte goes when a string of ``LENGTH`` bytes that covers it starts earlier as well: in a smaller doc_id
    (null is smallest), or earlier in the same text. All strings are judged on the input. ``kept`` holds the
    other bytes, which may cut a character; ``n_spans`` counts the gaps. A null text is empty. Rows with equal
    ids count as texts in the order they are read.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, row long, start int, end int, name long, whole long, inner boolean"
    texts = rows.select("doc_id", "row", F.col("text").cast("string").alias("text"))
    segments = texts.mapInArrow(_cut, schema)
    # Start, length and flag travel as one number, in the order of the starts.
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.shiftleft((F.col("end") - F.col("start")).cast("long"), 1)
    dealt = segments.select("name", "whole", "doc_id", "row", (span + F.col("inner").cast("long")).alias("span"))
    dealt = dealt.repartition("name").sortWithinPartitions("name", "whole", "doc_id", "row", "span")
    start, size = F.shiftright("span", 32), F.shiftright("span", 1).bitwiseAND(F.lit(2**31 - 1))
    dealt = dealt.select(
        "name", "whole", "doc_id", "row",
        start.cast("int").alias("start"), (start + size).cast("int").alias("end"), (F.col("span") % 2 == 1).alias("inner"),
    )
    schema = "name long, whole long, doc_id long, row long, start int, end int, inner boolean, leader long, copy boolean"
    again = materialize(dealt.mapInArrow(shared_rows(copies=True, always="inner"), schema).drop("whole", "leader"), "segments")
    copies = again.where("copy").select("row", "start", "end")
    firsts = again.where("not copy")
    wanted = firsts.groupBy("row").agg(F.collect_list(F.struct("start", "end", "name")).alias("places"))
    parts = rows.join(wanted, "row").select("doc_id", "row", "text", "places")
    parts = parts.mapInArrow(_fetch, "doc_id long, row long, start int, name long, bytes binary")
    sizes = firsts.groupBy("name").agg(F.sum(F.col("end") - F.col("start")).alias("size"))
    crowded = materialize(sizes.where(F.col("size") > CROWDED).select("name"), "crowded")
    if not crowded.isEmpty():
        # Parts are not stored: all steps from here read the texts from one shuffle.
        strings = parts.join(crowded, "name", "left_semi").select("doc_id", "row", "start", "name", "bytes")
        strings = strings.mapInArrow(_strings, "value long, second long, doc_id long, row long, start int")
        strings = strings.repartition("value").sortWithinPartitions("value", "second", "doc_id", "row", "start")
        copies = copies.unionByName(strings.mapInArrow(_found_before, "row long, start int, end int"))
        parts = parts.join(crowded, "name", "left_anti")
    lots = max(1, firsts.count() // SORTED_TOGETHER)
    sorted_lots = parts.groupBy(F.pmod(F.xxhash64("name"), F.lit(lots)).alias("lot"))
    found = sorted_lots.applyInArrow(_sort, "row long, start int, end int").unionByName(copies)
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = rows.join(spans, "row", "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, and the SHA-256 of the rest."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
