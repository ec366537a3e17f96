"""Hidden Markov language model, trained by Baum-Welch over a whole corpus.

Frequent words are symbols of their own; the threshold is a share of all tokens, so there are at most
``1 / FREQUENT`` of them however large the corpus is. Rarer words fall into classes by their last two bytes, and a word's
share of its class comes from its count. Every task has a bounded list of the counts of the more common of them; only
the others are looked up by a join. Every round, each task sums expected counts over its own
documents, Spark adds them up by symbol, and only the table of symbols and states reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.words import white_space, word_blocks
from tripline.operators.materialize import materialize

STATES = 8
ROUNDS = 6
FREQUENT = 1 / 50_000
#: Words above this share of all tokens have their counts in every task: at most 2 million, 16 bytes each.
LISTED = 1 / 2_000_000
CLASSES = 256
#: Training reads texts in stretches of this many tokens; scoring reads each text in one piece.
STRETCH = 64
_END = 1


def _classes(block) -> np.ndarray:
    last = block.data[block.end - 1].astype(np.int64)
    return (last * 31 + np.where(block.end - block.start > 1, block.data[block.end - 2], 0)) % CLASSES


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, classes = [np.full(len(batch), _END, np.uint64)], [np.full(len(batch), -1)]
        for block in word_blocks(batch.column(0), white_space()):
            hashes.append(block.hash)
            classes.append(_classes(block))
        words, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.concatenate(classes)[at]), pa.array(n)], ["word", "class", "n"]
        )


def _encode(frequent: np.ndarray, listed: np.ndarray, shares: np.ndarray):
    """Symbols of every text: classes first, then frequent words. Of its rarer words, those ``listed`` are counted and
    their ``shares`` added up; the hashes of the others are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        end = CLASSES + int(np.searchsorted(frequent, np.uint64(_END)))
        for batch in batches:
            for block in word_blocks(batch.column(1), white_space()):
                at = np.minimum(np.searchsorted(frequent, block.hash), len(frequent) - 1)
                rare = frequent[at] != block.hash
                symbols = np.where(rare, _classes(block), at + CLASSES).astype(np.int32)
                n = len(block.ends)
                doc, hashes = np.repeat(np.arange(n), np.diff(block.first))[rare], block.hash[rare]
                place = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
                found = listed[place] == hashes
                cuts = np.concatenate([[0], np.cumsum(np.bincount(doc[~found], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + block.rows.start + np.arange(n)),
                        batch.column(0)[block.rows.start : block.rows.stop],
                        batch.column(2)[block.rows.start : block.rows.stop],
                        pa.ListArray.from_arrays(
                            pa.array((block.first + np.arange(n + 1)).astype(np.int32)),
                            pa.array(np.insert(symbols, block.first[1:], end).astype(np.int32)),
                        ),
                        pa.array(np.bincount(doc[found], minlength=n)),
                        pa.array(np.bincount(doc[found], shares[place[found]], n).astype(np.float64)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[~found].view(np.int64))),
                    ],
                    ["row", "doc_id", "held_out", "symbols", "n_listed", "inside", "rare"],
                )
            row += len(batch)

    return run


def _expect(start: np.ndarray, move: np.ndarray, emit: np.ndarray):
    """Expected counts of a partition under the current model; symbols below 0 hold moves and starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, m = emit.shape[1], len(emit)
        seen, moves, starts = np.zeros((m, k)), np.zeros((k, k)), np.zeros(k)
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy()
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            parts = -(-sizes // STRETCH)
            first = np.repeat(np.cumsum(sizes) - sizes, parts) + STRETCH * (
                np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            )
            length = np.minimum(np.repeat(np.cumsum(sizes), parts) - first, STRETCH)
            for lot in range(0, len(first), 20_000):
                own = np.argsort(-length[lot : lot + 20_000], kind="stable") + lot
                begin, size = first[own], length[own]
                alive = [int((size > t).sum()) for t in range(int(size[0]))]
                forward, scale = [], []
                for t, n in enumerate(alive):
                    a = (start if t == 0 else forward[-1][:n] @ move) * emit[flat[begin[:n] + t]]
                    total = a.sum(1, keepdims=True)
                    forward.append(a / total)
                    scale.append(total)
                back = np.ones((alive[-1], k), np.float32)
                for t in range(len(alive) - 1, -1, -1):
                    n = alive[t]
                    if len(back) < n:
                        back = np.concatenate([back, np.ones((n - len(back), k), np.float32)])
                    state = forward[t] * back
                    symbol = flat[begin[:n] + t]
                    for j in range(k):
                        seen[:, j] += np.bincount(symbol, state[:, j], m)
                    if t:
                        ahead = emit[symbol] * back / scale[t]
                        moves += move * (forward[t - 1][:n].T @ ahead)
                        back = ahead @ move.T
                    else:
                        starts += state.sum(0)
        used = np.flatnonzero(seen.sum(1))
        names = np.concatenate([used, -1 - np.arange(k), [-1 - k]])
        values = np.concatenate([seen[used], moves, starts[None]])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, k, dtype=np.int32)), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(names), lists], ["symbol", "counts"])

    return run


def _score(start: np.ndarray, move: np.ndarray, emit: np.ndarray, unigram: np.ndarray, inside: np.ndarray, spread: float):
    """Scaled forward recursion over whole texts, all texts of a batch side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(3).flatten().to_numpy()
            sizes = np.diff(batch.column(3).offsets.to_numpy())
            own = np.argsort(-sizes, kind="stable")
            begin, size = (np.cumsum(sizes) - sizes)[own], sizes[own]
            alive = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), "left")
            score, state = np.zeros(len(size)), None
            for t, n in enumerate(alive):
                state = (start if t == 0 else state[:n] @ move) * emit[flat[begin[:n] + t]]
                total = state.sum(1)
                score[:n] += np.log10(total)
                state = state / total[:, None]
            whole = np.zeros(len(size))
            whole[own] = score
            ends = np.cumsum(sizes)
            add = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values)])[np.concatenate([[0], ends])])
            rare = flat < CLASSES
            n_listed, listed = batch.column(4).to_numpy(), batch.column(5).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(sizes.astype(np.int64)),
                    pa.array(np.rint(add(~rare)).astype(np.int64) + n_listed),
                    pa.array(add(np.where(rare, -spread, unigram[flat])) + listed),
                    pa.array(whole - add(np.where(rare, inside[flat % CLASSES], 0.0)) + listed),
                ],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out`` and score every row.

    Tokens are words between ASCII white space, lower-cased in A-Z, and one end per text; a null text has only
    the end. Returned are doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (under the model). A null ``held_out``
    counts as false. Without training rows all tokens are unknown and both scores come from smoothing alone.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = rows.where("not held_out").select("text").mapInArrow(_count, "word long, class long, n long")
    counts = materialize(counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "words")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    own = (F.col("n") >= total * FREQUENT) | (F.col("word") == _END)
    in_list = own | (F.col("n") >= total * LISTED)
    top = counts.where(in_list).select("word", "n", own.alias("own")).toArrow()
    top = top if len(top) else pa.table({"word": [_END], "n": [0], "own": [True]})
    listed, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(np.float64)
    order = np.argsort(listed)
    listed, times, chosen = listed[order], times[order], top["own"].to_numpy()[order].astype(bool)
    frequent, known = listed[chosen], times[chosen]
    spread = np.log10(total + 0.5 * (distinct + 1))
    mass = np.full(CLASSES, 0.5)
    class_rows = counts.where(~own).groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("m")).collect()
    for r in class_rows:
        mass[r["class"]] += r["m"]
    schema = "row long, doc_id long, held_out boolean, symbols array<int>, n_listed long, inside double, rare array<long>"
    encode = _encode(frequent, listed, np.log10(times + 0.5))
    texts = materialize(rows.select("doc_id", "text", "held_out").mapInArrow(encode, schema), "symbols")

    counts_by_symbol = np.concatenate([mass, known + 0.5])
    unigram = counts_by_symbol / counts_by_symbol.sum()
    noise = np.random.default_rng(7).gamma(1.0, size=(len(unigram), states)) + 0.1
    emit = unigram[:, None] * noise
    emit /= emit.sum(0)
    start, move = np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states)
    training = texts.where("not held_out").select("symbols")
    for _ in range(rounds if total else 0):
        model = (x.astype(np.float32) for x in (start, move, emit))
        sums = training.mapInArrow(_expect(*model), "symbol long, counts array<double>")
        sums = sums.groupBy("symbol").agg(*[F.sum(F.get("counts", F.lit(j))).alias(f"c{j}") for j in range(states)])
        table = sums.toPandas().to_numpy()
        names, values = table[:, 0].astype(int), table[:, 1:]
        seen = np.zeros_like(emit)
        seen[names[names >= 0]] = values[names >= 0]
        emit = seen + 20 * unigram[:, None] + 1e-9
        emit /= emit.sum(0)
        move = np.full((states, states), 0.1)
        for name, row in zip(names, values):
            if name == -1 - states:
                start = (row + 1) / (row + 1).sum()
            elif name < 0:
                move[-1 - name] += row
        move /= move.sum(1, keepdims=True)

    base = np.concatenate([np.zeros(CLASSES), np.log10(known + 0.5) - spread])
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = texts.select("row", "doc_id", "held_out", "symbols", "n_listed", "inside").mapInArrow(
        _score(start, move, emit, base, np.log10(mass), float(spread)), schema
    )
    rare = texts.select("row", F.explode("rare").alias("word"))
    rare = rare.join(counts.where(~in_list).select("word", "n"), "word", "left").select(
        "row",
        F.col("n").isNotNull().cast("long").alias("n_known"),
        F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("inside"),
    )
    both = scored.withColumn("inside", F.lit(0.0)).unionByName(rare, allowMissingColumns=True)
    return (
        both.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") if total else F.lit(0)).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum("base_score") + F.sum("inside")).alias("base_score"),
            (F.sum("score") + F.sum("inside")).alias("score"),
        )
        .drop("row")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of them, chosen by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
