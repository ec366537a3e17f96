"""N-gram Jaccard join: documents whose word-shingle sets are at least ``threshold`` similar.

The search keeps a token-group matrix. A document's tokens are the first of its shingles in an order that all documents
share: some more than a similar set can lack, so two similar sets always have a known number of tokens in common. The
order is by hash, with the most common shingles last, so that a passage found in many different texts does not bring
them together. Documents that share
tokens are put in groups, the matrix lists every group's token union, and the tokens that a document finds in a union
bound its overlap with any member. Tokens found in many groups are not looked up as long as the rest still decides. Only
groups that reach the bound are opened: first their token lists are compared pair by pair, then the whole sets of
those that still qualify. Neither bound rules out a true link.

Equal sets are one node from the start. Large groups are split into blocks, and a block comparison returns a
spanning forest of its links, so the output grows with the documents and not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.llm.components import connected_components
from tripline.llm.sorted import shared_rows
from tripline.llm.words import mix, shingles, white_space, word_blocks
from tripline.operators.materialize import materialize

#: A token in more groups than this is looked up only where the others do not decide.
COMMON = 4
#: How many of the most common shingles come last in the order, and in how many texts each is found at least.
LAST, OFTEN = 200_000, 20
#: Shingles in one block of a group.
BLOCK_SHINGLES = 400_000
#: Where a set is compared: as a member of its own block, or as a query of another.
_PLACE = [("block", pa.int64()), ("chunk", pa.int32()), ("node", pa.int64()), ("member", pa.bool_())]


def token_counts(n: int, t: Fraction) -> tuple[int, int]:
    """How many of the first shingles of a set of ``n`` are its tokens, and how many of them every similar set has too.

    A similar set lacks at most ``n - least`` of the shingles. Each token beyond that number is one more in common, as
    far as the other set, which may be as small as ``least``, has as many to spare."""
    def spare(size: int) -> int:
        return min(max(4, int(size * (1 - t) / 2)), math.ceil(t * size))

    least = math.ceil(t * n)
    return n - least + spare(n), spare(least)


def common_tokens(sizes: np.ndarray, t: Fraction) -> Callable[[int, np.ndarray], np.ndarray]:
    """For sets of these sizes, a function of one position and others: how many tokens that set and each other have in
    common if they are similar. Where sizes are too far apart for that, it gives more than there are.

    The set whose last token is the lower one has all its tokens within the range of the other's, so those that are not
    in common are missing from the other set, which a link allows for few of its shingles."""
    p, q = t.numerator, t.denominator
    different, at = np.unique(sizes, return_inverse=True)
    beyond = np.array([token_counts(int(n), t)[0] - int(n) for n in different], np.int64)[at]

    def least(i: int, others: np.ndarray) -> np.ndarray:
        n, m = sizes[i], sizes[others]
        both = -(-p * (n + m) // (p + q))
        far = np.minimum(n, m) * q < np.maximum(n, m) * p
        return np.where(far, n + 1, np.minimum(beyond[i], beyond[others]) + both)

    return least


def _node(values: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix(np.array([np.add.reduce(mix(values))]) + np.uint64(len(values)))[0].view(np.int64))


def _shingle_sets(ids: pa.Array, texts: pa.Array, k: int) -> Iterator[tuple[object, np.ndarray]]:
    for block in word_blocks(texts, white_space()):
        hashes, doc = shingles(block, k)
        cuts = np.searchsorted(doc, np.arange(len(block.ends) + 1))
        for i in range(len(block.ends)):
            yield ids[block.rows.start + i].as_py(), np.unique(hashes[cuts[i] : cuts[i + 1]])


def _sizes(k: int, t: Fraction):
    """Size and number of each text's set, with the number of tokens that a similar set must share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _shingle_sets(batch.column(0), batch.column(1), k)
            found = [(i, len(v), _node(v), token_counts(len(v), t)[1]) for i, v in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c] for row in found], pa.int64()) for c in range(4)], ["doc_id", "n_shingles", "node", "need"]
            )

    return run


def _repeated(k: int):
    """Shingles found in several texts of one batch, with their number of texts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Of equal sets only one counts: they are one node.
            sets = {_node(v): v for _, v in _shingle_sets(batch.column(0), batch.column(1), k)}
            values, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            several = texts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[several].view(np.int64)), pa.array(texts[several])], ["shingle", "texts"])

    return run


def common_shingles(texts: DataFrame, k: int) -> np.ndarray:
    """The most common shingles of ``texts`` (doc_id, text), rarest first. Which ones they are decides how many pairs
    have to be compared, not which are found, so those that never meet in one batch may be missing."""
    counts = texts.mapInArrow(_repeated(k), "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    most = counts.where(F.col("texts") >= OFTEN).orderBy(F.desc("texts"), "shingle").limit(LAST)
    return most.select("shingle").toArrow()["shingle"].to_numpy()[::-1].view(np.uint64)


def in_order(common: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that turns the shingles of a set into numbers in the order of tokens: by hash, then the common ones."""
    by_hash = np.argsort(common)
    known = common[by_hash]

    def run(values: np.ndarray) -> np.ndarray:
        out = values >> np.uint64(1)
        if len(known):
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            out = np.where(known[at] == values, by_hash[at].astype(np.uint64) + np.uint64(2**63), out)
        return np.sort(out)

    return run


def _tokens(k: int, t: Fraction, common: np.ndarray):
    """Tokens of each text's set, with the set's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, ordered = set(), in_order(common)
        for batch in batches:
            nodes, sizes, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for _, values in _shingle_sets(batch.column(0), batch.column(1), k):
                node = _node(values)
                if not len(values) or node in seen:
                    continue
                # Copies in one task need their tokens once.
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
                count, _ = token_counts(len(values), t)
                tokens.append(ordered(values)[:count])
                nodes.append(np.full(count, node))
                sizes.append(np.full(count, len(values), np.int32))
            flat = np.concatenate(tokens).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes))], ["token", "node", "n"]
            )

    return run


def _packed(values: np.ndarray) -> bytes:
    """A set as the first six bytes of each number: enough to tell the shingles of one comparison apart."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    out = np.zeros((data.size // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sets(k: int):
    """The whole set of each text, once for every place in which it is compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, (_, values) in enumerate(_shingle_sets(batch.column(0), batch.column(1), k)):
                node = _node(values)
                places = [p for p in batch.column(2)[i].as_py() if p["node"] == node]
                if not places or node in seen:
                    continue
                seen.add(node)
                columns = [pa.array([p[c] for p in places], t) for c, t in _PLACE]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([_packed(values)] * len(places), pa.binary())], [*(c for c, _ in _PLACE), "values"]
                )

    return run


def _share_enough(t: Fraction):
    """Rows of a block that have as many tokens in common with another set as a link between sets of their sizes needs."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, least = table["node"].to_numpy(), common_tokens(table["n"].to_numpy(), t)
        lists = [x.values.to_numpy() for x in table["tokens"]]
        inside = np.flatnonzero(table["member"].to_numpy(zero_copy_only=False))
        tokens = np.concatenate([np.zeros(0, np.int32), *(lists[i] for i in inside)])
        order = np.argsort(tokens, kind="stable")
        owner, tokens = np.repeat(inside, [len(lists[i]) for i in inside])[order], tokens[order]
        keep = np.zeros(len(node), bool)
        for i, own in enumerate(lists):
            low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            count = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(node))
            some = np.flatnonzero((both > 0) & (node != node[i]))
            near = some[both[some] >= least(i, some)]
            keep[near] = True
            keep[i] |= len(near) > 0
        return table.select([c for c, _ in _PLACE]).filter(pa.array(keep))

    return run


def _open(threshold: Fraction):
    """Compare the queries of a block with its members; return each node with the root of its links."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        member = table["member"].to_numpy(zero_copy_only=False)
        sets = [_unpacked(v.as_buffer()) for v in table["values"]]
        inside = np.flatnonzero(member)
        sizes = np.array([len(sets[i]) for i in inside])
        values = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in inside)])
        order = np.argsort(values, kind="stable")
        owner, values = np.repeat(np.arange(len(inside)), sizes)[order], values[order]
        root = {int(n): int(n) for n in nodes}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for i in range(len(nodes)):
            low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            count = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(inside))
            union = sizes + len(sets[i]) - both
            for j in np.flatnonzero(both * threshold.denominator >= union * threshold.numerator):
                a, b = find(int(nodes[i])), find(int(nodes[inside[j]]))
                root[max(a, b)] = min(a, b)
        pairs = [(n, find(n)) for n in root if find(n) != n]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return run


def one_group(sets: DataFrame) -> DataFrame:
    """``sets`` (node, leaders, ...) with a ``leader`` in place of the leaders.

    Near copies that each lack other tokens have different first leaders. If each of these led a group of its own, every
    copy would be looked up in all of them. So a set takes over the least leader of those it shares one with, twice."""
    led = sets.select("node", F.explode("leaders").alias("by"), F.array_min("leaders").alias("leader"))
    for _ in range(2):
        least = led.groupBy("by").agg(F.min("leader").alias("leader"))
        nodes = led.select("node", "by").join(least, "by").groupBy("node").agg(F.min("leader").alias("leader"))
        led = led.select("node", "by").join(nodes, "node")
    return sets.drop("leaders").join(nodes, "node")


def similar_documents(docs: DataFrame, k: int = 5, threshold: str = "0.8") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are lower-cased in A-Z and cut into words at ASCII white space. Two rows link when the Jaccard
    similarity of their sets of ``k``-word shingles is at least ``threshold``; a shorter text has its whole
    word sequence as its only shingle. ``component_id`` is the smallest doc_id that links reach. A null or
    blank text has an empty set and links with nothing. Rows that repeat an id are rows of their own.
    """
    t = Fraction(threshold)
    texts = docs.select("doc_id", "text")
    rows = materialize(texts.mapInArrow(_sizes(k, t), "doc_id long, n_shingles long, node long, need long"), "sizes")
    sets = rows.where("n_shingles > 0").groupBy("node", "need").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"))
    # Texts are cut a second time here: their tokens take more room than the texts and only pass through one shuffle.
    dealt = texts.mapInArrow(_tokens(k, t, common_shingles(texts, k)), "token long, node long, n int").repartition("token").sortWithinPartitions("token", "n", "node")
    # Sets that differ more in size than similar ones can do not count as sharing a token.
    shared = dealt.mapInArrow(shared_rows(near=("n", t)), "token long, node long, n int, leader long, copy boolean")
    tokens = materialize(shared.select("token", "node", "leader"), "tokens")
    # A set with fewer shared tokens than a similar one would have in common with it has no link.
    shared = tokens.groupBy("node").agg(F.collect_set("leader").alias("leaders"), F.count(F.lit(1)).alias("shared"))
    grouped = one_group(materialize(shared.join(sets, "node").where("shared >= need").drop("shared"), "grouped"))
    total = grouped.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = grouped.join(total, "leader").select(
        "node", "least", "n", "need", F.xxhash64("leader", F.pmod("node", "blocks")).alias("block")
    )
    members = materialize(members, "members")
    # The matrix: which tokens occur in which block.
    placed = materialize(tokens.select("node", "token").join(members.select("node", "block", "n", "need"), "node"), "placed")
    matrix = placed.groupBy("token", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    ratio = float(t) - 1e-9
    # Of the tokens that a similar set must share, all but one may be left out; those in most groups are.
    spread = placed.join(matrix.groupBy("token").agg(F.count(F.lit(1)).alias("groups")), "token")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("groups"), "token"))
    left_out = (F.col("groups") > COMMON) & (F.col("rank") < F.col("need"))
    ranked = spread.withColumn("rank", rank).withColumn("left_out", left_out)
    rest = F.col("need") - F.sum(F.col("left_out").cast("int")).over(Window.partitionBy("node"))
    found = (
        ranked.withColumn("rest", rest)
        .where("not left_out")
        .select("token", "node", "n", "rest", F.col("block").alias("own"))
        .join(matrix, "token")
        .where((F.col("high") >= ratio * F.col("n")) & (F.col("low") * ratio <= F.col("n")))
        .groupBy("node", "n", "rest", "own", "block")
        .agg(F.count(F.lit(1)).alias("overlap"))
        .where("overlap >= rest")
        .select("node", "n", "block", (F.col("own") == F.col("block")).alias("member"))
    )
    own = members.select("node", "n", "block", F.lit(True).alias("member"))
    queries = materialize(found.unionByName(own).distinct(), "queries")
    # A block with one member still has to be opened when sets of other blocks reach it.
    chunks = queries.groupBy("block").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("chunks"), (F.min("node") < F.max("node")).alias("several")
    )
    opened = queries.join(chunks.where("several"), "block")
    lots = opened.select(
        "node", "n", "block", "member",
        F.explode(
            F.when(F.col("member"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(
                F.array(F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
            )
        ).alias("chunk"),
    )
    # Pairs are held against each other by their tokens first; whole sets are read again only for those that remain.
    # Half of a token's bits are enough: two tokens that agree in them by chance can only let a pair pass to the sets.
    lists = placed.groupBy("node").agg(F.collect_list(F.col("token").bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("tokens"))
    place = "block long, chunk int, node long, member boolean"
    near = lots.join(lists, "node").groupBy("block", "chunk").applyInArrow(_share_enough(t), place).distinct()
    near = near.join(members.select("node", F.col("least").alias("doc_id")), "node")
    places = near.groupBy("doc_id").agg(F.collect_list(F.struct("block", "chunk", "node", "member")).alias("places"))
    values = texts.join(places.hint("merge"), "doc_id").select("doc_id", "text", "places")
    values = values.mapInArrow(_sets(k), f"{place}, values binary")
    links = values.groupBy("block", "chunk").applyInArrow(_open(t), "a long, b long")
    roots = connected_components(links)
    least = roots.join(members.select("node", "least"), "node")
    named = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    alone = sets.select("node", "least")
    known = alone.join(named, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their 3-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), k=3, threshold="0.9")
