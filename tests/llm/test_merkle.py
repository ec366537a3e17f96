"""The Merkle manifest against hashes worked out in plain Python over rows made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tripline.llm.merkle import FAN, document_manifest, manifest, with_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, pos string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: dict) -> str:
    fields = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def _hash_up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest and, for every node, its siblings before and after on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // FAN * FAN
            proofs[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + FAN])))
        nodes = [_h(*nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
        at = [place // FAN for place in at]
    return nodes[0], proofs


def _expected(rows: list[dict]) -> dict:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r["source"] == s), key=lambda r: r["doc_id"])
        trees[s] = (own, *_hash_up([_leaf(r) for r in own]))
    root, upper = _hash_up([trees[s][1] for s in sources])
    out = {}
    for s, above in zip(sources, upper):
        own, subroot, proofs = trees[s]
        for row, steps in zip(own, proofs):
            steps = steps + above
            held = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None:
                held["text"] = "".join(c.lower() if c.isascii() else c for c in row["text"])
            folded = _leaf(held)
            for before, after in steps:
                folded = _h(before, folded, after)
            out[row["doc_id"]] = (_leaf(row), subroot, root, _h(*[a + b for a, b in steps]), folded, folded == root)
    return out


def _rows() -> list[dict]:
    """One source with most rows, one with a single row, a null source, empty and null fields, a long text."""
    rows = []
    for i in range(700):
        source = "hot" if i % 3 else ("é" if i % 2 else None)
        text = None if i % 50 == 7 else "" if i % 50 == 8 else f"Text {i} ÄB" * (1 + i % 4)
        rows.append(dict(doc_id=i * 7 % 701, text=text, lang="en" if i % 5 else None, source=source, n_chars=i, pos="x"))
    rows.append(dict(doc_id=9000, text="Long " * 40_000, lang="en", source="alone", n_chars=None, pos=None))
    rows += [dict(doc_id=10_000 + i, text="Few", lang="", source=f"few{i}", n_chars=3, pos="") for i in range(20)]
    return rows


def test_matches_hashes_in_plain_python(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame([tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars", "pos")) for r in rows], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = {r["doc_id"]: tuple(r)[1:] for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == _expected(rows)
    assert {v[-1] for v in got.values()} == {True, False}


@pytest.mark.parametrize("n", [1, 2, 16, 17, 257])
def test_one_source_of_any_size(spark, n):
    rows = [dict(doc_id=i, text=f"t{i}", lang="en", source="s", n_chars=1, pos=None) for i in range(n)]
    df = spark.createDataFrame([tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars", "pos")) for r in rows], SCHEMA)
    expected = _expected(rows)
    for r in manifest(df).collect():
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[r.doc_id][:4]
        assert r.verified


def test_repeated_rows_null_ids_and_empty_tables(spark):
    row = (None, "same", "en", "s", 4, "x")
    df = spark.createDataFrame([row, row, (5, "other", None, None, None, None)], SCHEMA)
    out = manifest(df).collect()
    assert len(out) == 3 and all(r.verified for r in out)
    assert manifest(df.limit(0)).collect() == []


def test_other_columns_stay_whatever_their_names(spark):
    df = spark.createDataFrame([("a", 1, "l1", 9, 8), ("a", 2, "l2", 7, 6)], "tree string, pos int, leaf string, size int, level int")
    out = {r["pos"]: r for r in with_proofs(df, "tree", ["pos"]).collect()}
    assert out[1]["size"] == 9 and out[2]["level"] == 6
    assert out[1]["root"] == _h("l1", "l2") and out[2]["steps"][0]["before"] == "l1"
