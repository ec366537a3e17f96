"""Token-ID output: tokenize documents and store their ids as Huffman-coded blocks.

A token folder holds ``codebook`` (one code length per id) and ``blocks``, Parquet tables that any Spark
session can read. Codes are canonical and come from the ids' counts over all documents. A block is decoded on
its own: it names its documents, their lengths and the number of ids before it, and has a bit offset for every
256th id. Blocks follow ascending doc_id.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import huffman
from tripline.llm.huffman import canonical, code_lengths, unpack
from tripline.sources.tables import scratch_dir

END_ID = 1
#: Ids in one block; a longer document is a block of its own.
BLOCK_TOKENS = 1_000_000
#: Words, and runs of letters, that a worker remembers before it starts afresh.
MEMORY = 700_000
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_BLOCK = (
    "part int, start long, doc_ids array<long>, lengths array<long>, offsets binary, payload binary"
)


class WordEncoder(dict):
    """Ids of words, as little-endian 32-bit numbers, each worked out when first asked for. Meant for byte-level
    tokenizers that split at white space and drop it, lower-case, and keep letters apart from punctuation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder, self.runs = Tokenizer.from_file(path), {}
        self.tokenize = self.encoder.model.tokenize
        cut = self.encoder.pre_tokenizer.pre_tokenize_str
        self.byte_letters = {x: cut(chr(x))[0][0] for x in range(0xDF, 0x100) if chr(x).isalpha()}

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if len(self) >= MEMORY:
            self.clear()
        if (letters.isascii() and letters.isalpha()) or _LATIN.fullmatch(letters):
            ids = self._run(letters.lower())
            if len(letters) < len(word):
                ids += self[word[len(letters) :]]
        else:
            found = self.encoder.encode(word, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def _run(self, letters: str) -> bytes:
        """A run of letters is one piece for the model; this saves the normaliser and the splitter."""
        ids = self.runs.get(letters)
        if ids is None:
            if len(self.runs) >= MEMORY:
                self.runs.clear()
            found = self.tokenize(letters if letters.isascii() else letters.translate(self.byte_letters))
            ids = self.runs[letters] = pack(f"<{len(found)}I", *[t.id for t in found])
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of all words of a text."""
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@cache
def _encoder(path: str) -> WordEncoder:
    """One per worker process, so that tasks share what it remembers."""
    return WordEncoder(path)


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                ids = [encoder.encode(t or "") + end for t in rows.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                # Bytes of equal weight side by side compress best.
                planes = [np.frombuffer(x, np.uint8).reshape(-1, 4).T.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(start + np.cumsum(sizes) - sizes),
                        rows.column(0),
                        pa.array(sizes),
                        pa.array(planes, pa.binary()),
                    ],
                    ["part", "start", "doc_id", "n_tokens", "ids"],
                )
                start += int(sizes.sum())

    return run


def _ids(planes: pa.Array) -> Iterator[np.ndarray]:
    for x in planes:
        yield np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if len(batch):
            own = np.bincount(np.concatenate(list(_ids(batch.column(0)))))
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])


def _write_blocks(lengths: np.ndarray, base: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = canonical(lengths)
        for batch in batches:
            part, start, sizes = (batch.column(i).to_numpy() for i in (0, 1, 3))
            ids, at = list(_ids(batch.column(4))), 0
            while at < len(batch):
                full = np.cumsum(sizes[at:]) > BLOCK_TOKENS
                full |= part[at:] != part[at]
                full[1:] |= start[at + 1 :] != start[at:-1] + sizes[at:-1]
                full[0] = False
                to = at + int(full.argmax()) if full.any() else len(batch)
                payload, offsets = huffman.pack(np.concatenate(ids[at:to]), code)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part[at]], pa.int32()),
                        pa.array([base[int(part[at])] + int(start[at])]),
                        pa.array([batch.column(2)[at:to].to_pylist()], pa.list_(pa.int64())),
                        pa.array([sizes[at:to]], pa.list_(pa.int64())),
                        pa.array([offsets.tobytes()], pa.binary()),
                        pa.array([payload], pa.binary()),
                    ],
                    ["part", "start", "doc_ids", "lengths", "offsets", "payload"],
                )
                at = to

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) with the tokenizer file at ``tokenizer`` and write a token folder.

    A null text is empty; every row ends with ``end_id``. Rows are in ascending doc_id, nulls first; rows that
    repeat an id follow each other. ``folder`` must be new and reachable by every executor.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = scratch_dir(spark, "ids")
    schema = "part int, start long, doc_id long, n_tokens long, ids binary"
    ordered.mapInArrow(_tokenize(tokenizer, end_id), schema).write.option("compression", "zstd").parquet(raw)
    ids = spark.read.parquet(raw)
    counts = ids.select("ids").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("n")).collect()
    total = np.zeros(max([r["id"] for r in counts], default=0) + 1, np.int64)
    for r in counts:
        total[r["id"]] = r["n"]
    lengths = code_lengths(total)
    base, before = {}, 0
    for r in ids.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        base[r["part"]], before = before, before + r["n"]
    book = spark.range(1).select(F.lit(bytearray(lengths.tobytes())).alias("lengths"))
    book.write.parquet(f"{folder}/codebook")
    # Every part becomes a file of its own, so that the files in name order hold ascending documents.
    blocks = ids.mapInArrow(_write_blocks(lengths, base), _BLOCK).repartitionById(max(base, default=0) + 1, "part")
    blocks.sortWithinPartitions("start").write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def _read_blocks(lengths: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = canonical(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for row in range(len(batch)):
                start, ids, sizes, offsets, payload = (batch.column(i)[row] for i in range(5))
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                tokens = unpack(payload.as_buffer(), np.frombuffer(offsets.as_buffer(), np.uint32), int(ends[-1]), code)
                tokens = tokens.astype("<u4").tobytes()
                begins = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(start.as_py() + begins),
                        pa.array(sizes),
                        pa.array([tokens[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token folder; ``ids`` are little-endian 32-bit numbers."""
    lengths = bytes(spark.read.parquet(f"{folder}/codebook").first()[0])
    blocks = spark.read.parquet(f"{folder}/blocks").select("start", "doc_ids", "lengths", "offsets", "payload")
    return blocks.mapInArrow(_read_blocks(lengths), "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to a fresh token folder, read it back, and return doc_id, start, n_tokens and the
    unsigned CRC-32 of each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer)
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, places and checksums of every document, read back from its token folder."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
