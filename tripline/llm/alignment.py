"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers cut a text's bytes into tokens. Where both end a token, the text falls into groups, and tokens of the
same group are linked. Counting over all documents which id pairs are linked tells how one vocabulary maps to the
other, as needed to carry embeddings or logits from one model to another.

Documents are tokenized once, in blocks. A document keeps its links as places in its block's list of id pairs, so
corpus-wide counts travel once per block and pair, not once per document. No row holds more than one document or
``PAIRS`` id pairs: however many blocks a task has, it handles them in small rows, and only one block at a time as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.words import text_blocks
from tripline.operators.materialize import materialize

#: How the byte-level vocabulary splits a text before merging: contractions, letters, digits or other signs with a
#: space before them, and white space up to its last character unless the text ends there.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|(?:\s(?=\s))++|\s"
#: White space so long that the splitter's stack would overflow.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}+")
#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 2_000_000
#: Id pairs of a block in one row.
PAIRS = 4096
#: Links worked out at once; bounds the memory that one long group can take.
LINKS_AT_ONCE = 4_000_000
_WIDTH = 12  # characters of the longest id and its separator

_PER_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A row is a document with its links, or some id pairs of a block from place ``first`` on.
_ROW = {
    "block": pa.int64(),
    "doc": None,
    "places": pa.list_(pa.int32()),
    "times": pa.list_(pa.int64()),
    "first": pa.int32(),
    "pairs": pa.list_(pa.int64()),
    "holders": pa.list_(pa.int32()),
}
_ROWS = (
    f"block long, doc struct<{_PER_DOC.replace(' long', ':long').replace(' string', ':string')}>, "
    "places array<int>, times array<long>, first int, pairs array<long>, holders array<int>"
)


def _rows(block: int, n: int, kind: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of one block; columns that are not given are null."""
    columns["block"] = pa.array(np.full(n, block))
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, t or kind) for c, t in _ROW.items()], list(_ROW))


class ByteTokens:
    """A byte-level vocabulary from its rank file (``.tiktoken``). A space is put before every text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of a space and the text. Very long white space is encoded apart, but for its last character, which
        starts what follows."""
        text = " " + text
        cuts = [0, *[i for m in _LONG_SPACE.finditer(text) for i in (m.start(), m.end() - (m.end() < len(text)))], len(text)]
        return [i for start, end in zip(cuts, cuts[1:]) for i in self._encode(text[start:end])] if len(cuts) > 2 else self._encode(text)


class PieceTokens:
    """A SentencePiece vocabulary (``.model``), which puts a space before every text itself."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]
        self.encode = model.encode


@cache
def _tokenizer(path: str) -> ByteTokens | PieceTokens:
    """One per worker process."""
    return PieceTokens(path) if path.endswith(".model") else ByteTokens(path)


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Place in the ascending ``ends`` of the first one not below each value, which the last one must be.

    Every search starts at its guess, doubles its stride until it has the value between two places, and halves the
    stretch between them. All searches advance together.
    """
    low, high = guess.copy(), guess.copy()
    stride, far = 1, np.arange(len(values))
    while len(far := far[(low[far] > 0) & (ends[low[far]] > values[far])]):
        low[far] = np.maximum(low[far] - stride, 0)
        stride *= 2
    stride, far = 1, np.arange(len(values))
    while len(far := far[ends[high[far]] < values[far]]):
        high[far] = np.minimum(high[far] + stride, len(ends) - 1)
        stride *= 2
    while len(far := np.flatnonzero(low < high)):
        middle = (low[far] + high[far]) // 2
        below = ends[middle] < values[far]
        low[far[below]] = middle[below] + 1
        high[far[~below]] = middle[~below]
    return low


def common_ends(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both have. Both ascend over several documents with ``n_a`` and
    ``n_b`` tokens; of each document, the shorter list is looked up in the longer one."""
    found = []
    for short, n_short, long, n_long, swap in ((a, n_a, b, n_b, False), (b, n_b, a, n_a, True)):
        chosen = (n_short < n_long) if swap else (n_short <= n_long)
        doc = np.repeat(np.arange(len(n_short)), n_short)
        mine = np.flatnonzero(chosen[doc])
        doc = doc[mine]
        rank = mine - (np.cumsum(n_short) - n_short)[doc]
        at = gallop(short[mine], long, (np.cumsum(n_long) - n_long)[doc] + rank * n_long[doc] // n_short[doc])
        same = long[at] == short[mine]
        found.append((at[same], mine[same]) if swap else (mine[same], at[same]))
    in_a, in_b = (np.concatenate(side) for side in zip(*found))
    order = np.argsort(in_a, kind="stable")
    return in_a[order], in_b[order]


@cache
def _written(n: int, separator: str) -> np.ndarray:
    return np.array([f"{i}{separator}" for i in range(n)], f"S{_WIDTH}")


def _spell(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: tuple[int, int], docs: np.ndarray) -> list[str]:
    """Digest of each document's groups, written ``a1,a2|b1;a3|b2``. ``docs`` is the number of groups in each."""
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    out = np.empty(len(a) + len(b), f"S{_WIDTH}")
    at_a = np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, n_b)
    out[at_a], out[at_b] = _written(sizes[0], ",")[a], _written(sizes[1], ",")[b]
    out[at_a[last_a]], out[at_b[last_b]] = _written(sizes[0], "|")[a[last_a]], _written(sizes[1], ";")[b[last_b]]
    letters = out.view(np.uint8).reshape(-1, _WIDTH)
    used = np.cumsum((letters != 0).sum(axis=1))
    text = letters[letters != 0].tobytes()
    ends = used[at_b[last_b[np.cumsum(docs) - 1]]] if len(docs) else []
    return [hashlib.sha256(text[s : e - 1]).hexdigest() for s, e in zip([0, *ends], ends)]


def _links(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, doc: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, id pair) keys of all links, ascending, and how often each occurs. ``doc`` is each group's."""
    group = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    n_b = np.diff(last_b, prepend=-1)
    partners = n_b[group]
    total, keys, times, at = np.cumsum(partners), [], [], 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LINKS_AT_ONCE, "right")))
        mine = partners[at:to]
        token = np.repeat(np.arange(at, to), mine)
        partner = np.arange(len(token)) - np.repeat(np.cumsum(mine) - mine, mine) + (last_b + 1 - n_b)[group[token]]
        key = (doc[group[token]] * sizes[0] + a[token]) * sizes[1] + b[partner]
        found, n = np.unique(key, return_counts=True)
        keys.append(found)
        times.append(n)
        at = to
    if len(keys) < 2:
        return (keys[0], times[0]) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    merged, where = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(where, np.concatenate(times)).astype(np.int64)


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizer(path_a), _tokenizer(path_b)
        sizes = (len(first.bytes), len(second.bytes))
        lengths = [np.array([len(t) for t in v.bytes]) for v in (first, second)]
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, _, _ in text_blocks(batch.column(1), BLOCK_BYTES):
                ids_a, ids_b = [], []
                for text in batch.column(1)[rows].to_pylist():
                    a, b = (first.encode(text), second.encode(text)) if text else ([], [])
                    raw = f" {text}".encode() if text else b""
                    if any(b"".join(map(v.bytes.__getitem__, t)) != raw for v, t in ((first, a), (second, b))):
                        a, b = [], []
                    ids_a.append(a)
                    ids_b.append(b)
                n_a, n_b = (np.array([len(t) for t in ids], np.int64) for ids in (ids_a, ids_b))
                a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
                last_a, last_b = common_ends(np.cumsum(lengths[0][a]), n_a, np.cumsum(lengths[1][b]), n_b)
                doc = np.repeat(np.arange(len(n_a)), n_a)[last_a]
                n_groups = np.bincount(doc, minlength=len(n_a))
                n_links = np.bincount(doc, np.diff(last_a, prepend=-1) * np.diff(last_b, prepend=-1), len(n_a)).astype(np.int64)
                digests = iter(_spell(a, b, last_a, last_b, sizes, n_groups[n_groups > 0]))
                keys, times = _links(a, b, last_a, last_b, doc, sizes)
                owner, pair = np.divmod(keys, sizes[0] * sizes[1])
                pairs, places = np.unique(pair, return_inverse=True)
                columns = [
                    batch.column(0)[rows],
                    *(pa.array(c) for c in (n_a, n_b, n_groups, n_links)),
                    pa.array([next(digests) if n else "" for n in n_groups], pa.string()),
                ]
                docs = pa.StructArray.from_arrays(columns, [part.split()[0] for part in _PER_DOC.split(", ")])
                pair_a, pair_b = np.divmod(pairs, sizes[1])
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n_a)))]).astype(np.int32)
                links = {"places": places.astype(np.int32), "times": times.astype(np.int64)}
                yield _rows(block, len(docs), docs.type, doc=docs, **{c: pa.ListArray.from_arrays(ends, v) for c, v in links.items()})
                starts = np.arange(0, len(pairs), PAIRS, dtype=np.int32)
                cuts = np.append(starts, np.int32(len(pairs)))
                held = {"pairs": pair_a << 32 | pair_b, "holders": np.bincount(places, minlength=len(pairs)).astype(np.int32)}
                held = {c: pa.ListArray.from_arrays(cuts, v) for c, v in held.items()}
                yield _rows(block, len(starts), docs.type, first=pa.array(starts), **held)
                block += 1

    return run


def _total(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Add the corpus-wide counts of a block's id pairs to its documents."""
    weight = np.zeros(len(known), np.int64)
    weight[known["place"].to_numpy()] = known["weight"].to_numpy()
    docs = docs.combine_chunks()
    doc = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["places"]).to_numpy())
    places, links = (pc.list_flatten(docs[c]).to_numpy() for c in ("places", "times"))
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    np.add.at(best, doc, links * (weight[places] & 1))
    np.add.at(total, doc, links * (weight[places] >> 1))
    return docs.drop_columns(["block", "places", "times"]).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizer files over ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per document and one per linked id pair. Per document: tokens of each kind, groups, links (pairs of
    tokens in one group), a digest of the groups, ``n_best`` (links to a partner that the first id has in most
    documents, ties included) and ``count_sum`` (the links' document counts added up). Per pair: ``a``, ``b``, the
    number of ``documents`` that hold it linked, and ``best``. Texts that are null, empty, or that a tokenizer does
    not give back byte for byte have no tokens; repeated rows count each time.
    """
    rows = materialize(docs.select("doc_id", "text").mapInArrow(_align(tokenizer_a, tokenizer_b), _ROWS), "aligned")
    held = rows.where("pairs is not null").select("block", "first", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "p"))
    held = held.select("block", (F.col("first") + F.col("at")).alias("place"), F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counts = materialize(held.groupBy("pair").agg(F.sum("holders").alias("documents")), "pair_counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    pairs = counts.withColumn("a", a).join(most, "a").select("pair", "a", "documents", (F.col("documents") == F.col("most")).alias("best"))
    weight = F.shiftleft("documents", 1) + F.col("best").cast("long")
    known = held.select("block", "place", "pair").join(pairs.select("pair", weight.alias("weight")), "pair")
    linked = rows.where("doc is not null").select("block", "doc.*", "places", "times")
    known = known.select(F.col("block").alias("of"), "place", "weight")
    per_doc = linked.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(_total, f"{_PER_DOC}, n_best long, count_sum long")
    return per_doc, pairs.select("a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents", "best")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the documents' byte-level tokens with their SentencePiece tokens. ``tokenizers`` is the folder of
    the vocabulary files, by default that of the environment variable ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")[0]
