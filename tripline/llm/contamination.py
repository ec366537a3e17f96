"""Benchmark decontamination: find documents that hold a passage of a benchmark.

Every stretch of a document as long as a benchmark item is a window. Its SimHash is looked up among
the items' in tables by byte: two fingerprints at most ``RADIUS`` bits apart agree in some byte up to an eighth
of that. Pairs found so are compared in full, by the weighted Jaccard similarity of their word shingles.

Windows that hold too few of the benchmark's shingles to reach the similarity with any item are passed over
before they are hashed; this never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.words import Block, mix, powers, word_blocks

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
#: Characters of benchmark text that are held in memory at once; more items take further passes.
ITEM_CHARS = 16_000_000
_BITS = np.arange(64, dtype=np.uint64)
_SET = np.array([bin(i).count("1") for i in range(256)])


def letters_and_digits() -> np.ndarray:
    """Byte table, true for ASCII letters, digits and everything beyond ASCII."""
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def _rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    n = max(0, len(hashes) - k + 1)
    return mix(sum((hashes[j : j + n] * p for j, p in enumerate(powers(np.uint64(0x9E3779B97F4A7C15), k))), np.zeros(n, np.uint64)))


def simhash(values: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes, as eight bytes."""
    votes = ((values[:, :, None] >> _BITS) & np.uint64(1)).sum(1) * 2 > values.shape[1]
    return np.packbits(votes, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(names)), np.bincount(at[len(a) :], minlength=len(names))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Items of one length in words, with their SimHash tables."""

    def __init__(self, ids: list, rows: np.ndarray):
        self.ids, self.rows, marks = ids, rows, simhash(rows)
        near = _SET[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // 8
        # tables[block][byte] are the items whose byte in that block is near enough.
        self.marks, self.tables = marks, [near[:, marks[:, block]] for block in range(8)]

    def search(self, windows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for at in range(0, len(windows), 256):
            part = windows[at : at + 256]
            marks = simhash(part)
            found = np.zeros((len(part), len(self.ids)), bool)
            for block in range(8):
                found |= self.tables[block][marks[:, block]]
            for w, i in zip(*np.nonzero(found)):
                if _SET[marks[w] ^ self.marks[i]].sum() <= RADIUS:
                    score = similarity(part[w], self.rows[i])
                    if score >= SIMILARITY:
                        yield at + int(w), int(i), score


def build_index(items: list[tuple[int, str]]) -> dict[int, dict[int, ItemIndex]]:
    """Item indexes by shingle size, then by length in words; items without words are left out."""
    by: dict[int, list] = {}
    for block in word_blocks(pa.array([t for _, t in items], pa.large_string()), letters_and_digits()):
        for i, (a, b) in enumerate(zip(block.first, block.first[1:])):
            if b > a:
                by.setdefault(int(b - a), []).append((items[block.rows.start + i][0], block.hash[a:b]))
    out: dict[int, dict[int, ItemIndex]] = {}
    for n, found in by.items():
        k = min(n, SHINGLE)
        out.setdefault(k, {})[n] = ItemIndex([i for i, _ in found], np.stack([_rolling(h, k) for _, h in found]))
    return out


def _matches(block: Block, index: dict[int, dict[int, ItemIndex]]) -> Iterator[tuple[int, int, int, float]]:
    """Document, item id, first word and similarity of every matching window."""
    for k, sizes in index.items():
        values = _rolling(block.hash, k)
        known = np.unique(np.concatenate([i.rows.ravel() for i in sizes.values()]))
        hit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
        if not hit.any():
            continue
        total = np.concatenate([[0], np.cumsum(hit)])
        for n, items in sizes.items():
            width = n - k + 1
            if len(values) < width:
                continue
            start = np.flatnonzero(total[width:] - total[:-width] >= SIMILARITY * width)
            doc = np.searchsorted(block.first, start, "right") - 1
            inside = start + n <= block.first[doc + 1]
            start, doc = start[inside], doc[inside]
            for at in range(0, len(start), 4096):
                own = start[at : at + 4096]
                for w, i, score in items.search(values[own[:, None] + np.arange(width)]):
                    yield int(doc[at + w]), items.ids[i], int(own[w] - block.first[doc[at + w]]), score


def _item_sets(benchmark: DataFrame) -> Iterator[dict[int, dict[int, ItemIndex]]]:
    """Indexes of the whole benchmark, as many as its size asks for."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.select(F.sum(F.length("text"))).first()[0] or 0
    lots = -(-total // ITEM_CHARS)
    for lot in range(lots):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot).collect()
        yield build_index([(r["item_id"], r["text"]) for r in rows])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) of the best window per document and item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs of letters and digits,
    lower-cased in A-Z. An item matches where a window of as many words has a weighted 5-word-shingle similarity
    of 0.8 or more; items of fewer words must match whole. Null and empty texts match nothing.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for block in word_blocks(batch.column(1), letters_and_digits()):
                    for doc, item, first, score in _matches(block, index):
                        at = block.rows.start + doc, item
                        best[at] = max(best.get(at, (0.0, 0)), (score, -first))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([d for d, _ in best], pa.int64())),
                        pa.array([i for _, i in best], pa.int64()),
                        pa.array([-f for _, f in best.values()], pa.int64()),
                        pa.array([s for s, _ in best.values()], pa.float64()),
                    ],
                    ["doc_id", "item_id", "first_word", "similarity"],
                )

        return run

    schema = "doc_id long, item_id long, first_word long, similarity double"
    out = docs.sparkSession.range(0).selectExpr("id doc_id", "id item_id", "id first_word", "double(id) similarity")
    for index in _item_sets(benchmark):
        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search(index), schema))
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of the benchmark."""
    place = docs.columns.index("text")

    def keep(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for block in word_blocks(batch.column(place), letters_and_digits()):
                    clean[[block.rows.start + doc for doc, *_ in _matches(block, index)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for index in _item_sets(benchmark):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the place."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, items)
