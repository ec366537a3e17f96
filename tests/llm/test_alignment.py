"""Token alignment against a plain Python version over texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tripline.llm import alignment
from tripline.llm.alignment import align_tokens, gallop

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéü漢", k=rng.randint(1, 9))) for _ in range(200)] + ["<|endoftext|>", "</s>", "123,45", "🙂"]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces \n\n and\ttabs ", "a" * 3000, " " * 500, "▁ mark", "é  x", "\x00 zero", texts[0]]
    return texts + [" ".join(rng.choices(words, k=20_000))]


def _plain(texts: list[str | None]) -> dict[int, tuple]:
    """The same figures with the vocabulary's other library, sets and loops."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = {c: i for i, c in _byte_letters().items()}
    docs, holders = {}, defaultdict(set)
    for i, text in enumerate(texts):
        docs[i] = ([], 0, 0)
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [second.id_to_piece(t)]]
        if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            continue
        ends_a, ends_b = (list(accumulate(map(len, tokens))) for tokens in (bytes_a, bytes_b))
        groups, at_a, at_b = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(cut, at_a) + 1, ends_b.index(cut, at_b) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        docs[i] = (groups, len(a), len(b))
        for x, y in ((x, y) for g in groups for x in g[0] for y in g[1]):
            holders[x, y].add(i)
    most = defaultdict(int)
    for (x, _), held in holders.items():
        most[x] = max(most[x], len(held))
    out = {}
    for i, (groups, n_a, n_b) in docs.items():
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        best = sum(len(holders[p]) == most[p[0]] for p in links)
        out[i] = (n_a, n_b, len(groups), len(links), digest, best, sum(len(holders[p]) for p in links))
    return out


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _align(df):
    return align_tokens(df, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 1000)
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    per_doc, pairs = _align(df)
    assert {r[0]: tuple(r)[1:] for r in per_doc.collect()} == _plain(texts)
    top = pairs.where("best").groupBy("a").count().count()
    assert top == pairs.select("a").distinct().count()


def test_rows_stay_small_whatever_the_block(spark):
    texts = [(i, text) for i, text in enumerate(_texts() * 20)]
    align = alignment._align(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).mapInArrow(align, alignment._ROWS).collect()
    assert sorted(r.doc.doc_id for r in rows if r.doc) == [i for i, _ in texts]
    assert len({r.block for r in rows}) > 1
    assert all(len(r.pairs) <= alignment.PAIRS for r in rows if r.pairs is not None)


def test_tables_without_tokens(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (None, "")], "doc_id long, text string")
    per_doc, pairs = _align(df)
    assert [tuple(r)[1:] for r in per_doc.collect()] == [(0, 0, 0, 0, "", 0, 0)] * 3 and pairs.count() == 0
    assert _align(df.limit(0))[0].count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 60_001 + "b", "a" + "\n" * 60_000, " " * 60_000 + "x  y", "a" + " " * 1_000_000 + "b"])
def test_very_long_white_space(text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(" " + text, add_special_tokens=False).ids
    assert alignment.ByteTokens(f"{FOLDER}/byte_bpe_50k.tiktoken").encode(text) == whole


def test_galloping_search_from_any_guess():
    rng = np.random.default_rng(1)
    ends = np.cumsum(rng.integers(1, 5, 1000))
    values = np.sort(rng.integers(0, ends[-1] + 1, 300))
    for guess in (np.zeros(300, int), np.full(300, 999), rng.integers(0, 1000, 300)):
        assert (gallop(values, ends, guess) == np.searchsorted(ends, values)).all()
