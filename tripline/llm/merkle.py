"""Merkle manifest of a dataset: one digest that pins every row, and a proof for each row.

Every row is a leaf. The leaves of a tree (such as the documents of one source) are hashed in runs of ``FAN``
until one node is left, its subroot; the subroots are hashed the same way into the root. A row's proof holds the
siblings on its way to the root. Whoever has the row and its proof can recompute the root without the dataset.

Proofs come from pointer jumping. Each inner node starts with its own siblings and a pointer to its parent; every
self-join appends the steps of the node pointed at and doubles the distance, so depth d takes log2(d) joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.operators.materialize import materialize

#: Nodes hashed together.
FAN = 16
#: Bits of ``monotonically_increasing_id`` that count rows within a task.
_ROW_BITS = 33
_DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
_TOP_TREE = -1
#: What a node hands upwards: where it stands, its name and its digest.
_NODE = ("tree", "level", "pos", "size", "id", "digest")


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(**fields: Column | str) -> Column:
    """Digest of a row's fields in the order given: each as its length in UTF-8 bytes, ``:`` and its text, or ``-``
    for a null, so that no two different rows give the same bytes."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in fields.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def siblings_digest(steps: Column | str) -> Column:
    """Digest of all siblings of a proof, from the leaf upwards, left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda node, s: digest(s["before"], node, s["after"]))


def _numbered(df: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree_start`` (rows of all trees before), ``pos`` (rows of the tree before) and ``size`` (rows of the tree).

    Rows are range-partitioned by (tree, order), so a tree with any share of all rows spreads over many tasks. Only
    one count per task and per tree in a task is added up; the rows are written once and never gathered.
    """
    keys = [tree, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("_task", F.shiftright("_row", _ROW_BITS))
    runs = rows.groupBy("_task", F.col(tree).alias("_tree")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    runs = materialize(runs, "leaf_runs")
    tasks = runs.groupBy("_task").agg(F.sum("_n").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    # Rows before the task, less the row numbers it starts with: added to a row's number, its place among all rows.
    tasks = tasks.select("_task", (before - F.shiftleft("_task", _ROW_BITS)).alias("_shift"))
    runs = materialize(runs.join(tasks, "_task"), "leaf_runs")
    trees = runs.groupBy(F.col("_tree").alias("_t")).agg(
        F.min(F.col("_first") + F.col("_shift")).alias("tree_start"), F.sum("_n").alias("size")
    )
    runs = runs.join(trees, F.col("_tree").eqNullSafe(F.col("_t"))).select(
        F.col("_task").alias("_at"), "_tree", "tree_start", "size", (F.col("_shift") - F.col("tree_start")).alias("_shift")
    )
    placed = rows.join(runs, (F.col("_task") == F.col("_at")) & F.col(tree).eqNullSafe(F.col("_tree")))
    return placed.select(*df.columns, "tree_start", (F.col("_row") + F.col("_shift")).alias("pos"), "size")


def _step(digests: Column, i: Column) -> Column:
    """Siblings before and after the node at place ``i`` of its run."""
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
        F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("after"),
    )


def _grouped(nodes: DataFrame, member: Column) -> DataFrame:
    """One row per run of ``FAN`` neighbours: its members in order and the node above, named by tree, level and place."""
    runs = nodes.groupBy("tree", F.expr(f"pos div {FAN}").alias("run")).agg(
        F.first("size").alias("below"), F.first("level").alias("_level"), F.sort_array(F.collect_list(member)).alias("members")
    )
    return runs.select(
        "tree",
        (F.col("_level") + 1).alias("level"),
        F.col("run").alias("pos"),
        F.ceil(F.col("below") / FAN).alias("size"),
        F.struct("tree", (F.col("_level") + 1).alias("level"), F.col("run").alias("pos")).alias("id"),
        "below",
        "members",
    )


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash the nodes of every tree level by level. Returns the nodes with their first step and parent (``links``),
    and the last node of each tree (``tops``), as one table per level."""
    links, tops = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select(*_NODE))
        if largest <= 1:
            return links, tops
        runs = materialize(_grouped(nodes.where("size > 1"), F.struct("pos", "id", "digest")), "runs")
        digests = F.col("members.digest")
        links.append(
            runs.select(F.posexplode("members").alias("i", "m"), F.col("id").alias("up"), digests.alias("digests")).select(
                "m.id", "up", F.array(_step(F.col("digests"), F.col("i"))).alias("steps")
            )
        )
        nodes = runs.select("tree", "level", "pos", "size", "id", digest(F.array_join(digests, "")).alias("digest"))
        largest = -(-largest // FAN)


def _jump(nodes: DataFrame, depth: int) -> DataFrame:
    """Extend every node's steps up to the root.

    After a join over distance d a pointer is shared by at most FAN^d nodes, while only one node in FAN^(d+1) is still
    pointed at: either no key is hot, or the other side is a handful of rows that Spark broadcasts by their size.
    """
    distance = 1
    while distance < depth:
        far = nodes.select(
            F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("subroot").alias("_subroot")
        )
        moved = nodes.where("up is not null").join(far, "up").select(
            "id", F.col("_up").alias("up"), F.concat("steps", "_steps").alias("steps"), F.coalesce("subroot", "_subroot").alias("subroot")
        )
        nodes = materialize(moved.unionByName(nodes.where("up is null")), "proofs")
        distance *= 2
    return nodes


def with_proofs(leaves: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` (the proof: an array of siblings ``before`` and ``after``, leaf first).

    ``leaves`` holds a ``leaf`` digest per row; trees are the values of ``tree``, a null being one of them and the
    first. Leaves ascend by ``order``, nulls first; rows equal in it follow each other by digest, and repeated rows
    are leaves of their own. An empty table gives an empty result. Other columns must be sortable and are kept.
    """
    keys = [F.col(name).alias(f"key{i}") for i, name in enumerate(order)]
    keyed = leaves.select(F.col(tree).alias("source"), *keys, "leaf", F.struct(*leaves.columns).alias("row"))
    placed = _numbered(keyed, "source", [f"key{i}" for i in range(len(order))] + ["leaf"]).select(
        F.col("tree_start").alias("tree"), F.lit(0).alias("level"), "pos", "size", "leaf", "row"
    )
    runs = materialize(_grouped(placed, F.struct("pos", "leaf", "row")), "leaf_nodes")
    alone = F.col("below") == 1
    node = F.when(alone, F.col("members")[0]["leaf"]).otherwise(digest(F.array_join("members.leaf", "")))
    links, tops = _climb(runs.withColumn("digest", node).select(*_NODE))
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    subroots = materialize(subroots.select(F.col("tree").alias("source_tree"), "id", "digest"), "subroots")
    top = _numbered(subroots.withColumn("_all", F.lit(0)), "_all", ["source_tree"]).select(
        F.lit(_TOP_TREE).cast("long").alias("tree"), F.lit(0).alias("level"), "pos", "size", "id", "digest"
    )
    top_links, roots = _climb(materialize(top, "subroots"))
    inner = None
    for part in links + top_links + [r.select("id", F.lit(None).cast(r.schema["id"].dataType).alias("up"), F.array().alias("steps")) for r in roots]:
        inner = part if inner is None else inner.unionByName(part)
    own = subroots.select("id", F.col("digest").alias("subroot"))
    inner = _jump(materialize(inner.join(own, "id", "left"), "proofs"), len(links) + len(top_links) + 1)
    root = next((r[0] for r in (part.select("digest").first() for part in roots) if r), None)
    leaf_rows = runs.select("id", alone.alias("alone"), "members").join(inner.drop("up"), "id")
    leaf_rows = leaf_rows.select("alone", "subroot", "steps", F.col("members.leaf").alias("digests"), F.posexplode("members").alias("i", "m"))
    first = F.when(F.col("alone"), F.slice(F.array(_step(F.col("digests"), F.col("i"))), 1, 0)).otherwise(
        F.array(_step(F.col("digests"), F.col("i")))
    )
    return leaf_rows.select("m.row.*", "subroot", F.lit(root).cast("string").alias("root"), F.concat(first, "steps").alias("steps"))


def manifest(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """Per document its leaf, subroot and root, the digest of its proof, and the check of ``altered`` texts.

    ``altered`` is the text that a reader holds, by default the document's own. ``folded_root`` is the root that
    follows from it and the proof; ``verified`` says whether it is the manifest's root. Only the five fields doc_id,
    source, lang, n_chars and text count; any of them may be null or empty, and further columns are ignored.
    """
    fields = {name: name for name in _DOCUMENT}
    held = fields | {"text": F.col("text") if altered is None else altered}
    # The second digest is kept only where it differs.
    leaf, other = row_digest(**fields), row_digest(**held)
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), other.alias("held"))
    leaves = leaves.select("doc_id", "source", "leaf", F.when(F.col("held") != F.col("leaf"), F.col("held")).alias("held"))
    proved = with_proofs(leaves, "source", ["doc_id"])
    out = proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest("steps").alias("proof_sha256"),
        fold(F.coalesce("held", "leaf"), "steps").alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents table, checked against copies of which every fifth (by the CRC-32 of its id) had its
    text put in lower case: exactly those whose text changed must fail."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return manifest(docs, F.when(changed, lowered).otherwise(F.col("text")))
