"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripline.llm import hmm, repeats
from tripline.llm.contamination import find_benchmark_passages, without_benchmark_passages
from tripline.llm.hmm import score_texts
from tripline.llm.huffman import canonical, code_lengths, pack, unpack
from tripline.llm.jaccard import common_tokens, similar_documents, token_counts
from tripline.llm.licenses import NOTICES, PHRASES, scan_licenses
from tripline.llm.mixture import mix_sources, schedule
from tripline.llm.repeats import remove_repeats
from tripline.llm.sorted import shared_rows
from tripline.llm.tokens import WordEncoder, token_digests, write_tokens
from tripline.llm.tools import link_tool_calls
from tripline.llm.warc import arc_records, parse_arc, read_warc, write_warc
from tripline.operators.materialize import materialize
from tripline.sources.tables import scratch_dir


def _texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: near and exact copies, repeats, a long one, empty and null ones, repeated and null ids."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(40):
        base = rng.choices(words, k=rng.randint(60, 120))
        rows.append((len(rows), " ".join(base)))
        if i % 4 == 0:
            for cut in range(1, 5):
                rows.append((len(rows), " ".join(base[:-cut] + ["new"] * (i % 8 > 0))))
    rows.append((len(rows), " ".join(rng.choices(words, k=5000)) + "\n" + "again and again " * 80))
    return rows + [(len(rows), ""), (len(rows) + 1, None), (3, rows[3][1]), (7, "short text"), (None, "no id " * 30)]


SCHEMA = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", "x") for i, t in _texts()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(row):
    return tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in row)


def test_similar_documents_finds_every_link(docs, empty):
    rows = [r for r in _texts() if r[0] is not None]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    expected = sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))
    got = similar_documents(docs.where("doc_id is not null"), 3, "0.9").collect()
    assert sorted(map(tuple, got)) == expected
    assert len({x[2] for x in expected}) < len(expected) - 10
    assert similar_documents(empty).count() == 0


def test_long_near_copies_link_across_blocks(spark, monkeypatch):
    """Each pair of made-up texts is larger than a block, so most pairs lie in two blocks of one text each."""
    monkeypatch.setattr("tripline.llm.jaccard.BLOCK_SHINGLES", 100)
    rng = random.Random(8)
    rows = []
    for i in range(0, 24, 2):
        words = [str(rng.random()) for _ in range(300)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-3]))]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, "0.9").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_near_copies_are_looked_up_in_few_groups(spark, monkeypatch):
    """Made-up near copies, most of them not similar enough to link, and different texts around one passage."""
    rng = random.Random(6)
    word = lambda: str(rng.randrange(10**9))
    base, passage = [word() for _ in range(150)], [word() for _ in range(30)]
    rows = [(i, " ".join(word() if rng.random() < 0.03 else w for w in base)) for i in range(300)]
    rows += [(i, " ".join([*(word() for _ in range(40)), *passage])) for i in range(300, 600)]
    steps = {}

    def counted(df, name):
        steps[name] = materialize(df, name)
        return steps[name]

    monkeypatch.setattr("tripline.llm.jaccard.materialize", counted)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, "0.9").collect()
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))
    # Texts that share only the passage are in no group; each of the others is looked up about once.
    assert steps["members"].count() <= 300
    assert steps["queries"].count() <= 330


def _scan_for_repeats(texts):
    seen: set[bytes] = set()
    expected = []
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), kept.hex()))
    return sorted(expected, key=_key)


def test_remove_repeats_matches_a_scan_of_all_strings(docs, empty):
    got = [(*r[:4], bytes(r[4]).hex()) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=_key) == _scan_for_repeats(_texts())
    assert remove_repeats(empty).count() == 0


def test_a_passage_in_many_texts_is_not_sorted_in_one_place(spark, monkeypatch):
    """The passage and its surroundings are made up for the test."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(300)
    texts = [(i, letters(150) + passage + letters(150)) for i in range(80)] + _texts()
    sort = repeats._sort

    def bounded(table):
        sizes = Counter()
        for name, part in zip(table["name"].to_pylist(), table["bytes"].to_pylist()):
            sizes[name] += len(part)
        assert max(sizes.values()) <= 4000
        return sort(table)

    monkeypatch.setattr(repeats, "_sort", bounded)
    monkeypatch.setattr(repeats, "CROWDED", 4000, raising=False)
    got = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = _scan_for_repeats([(i, t) for i, t in texts])
    assert sorted(((*r[:4], bytes(r[4]).hex()) for r in got), key=_key) == expected


def test_texts_are_dealt_out_once_even_with_a_common_passage(spark, monkeypatch):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    texts = [(i, "".join(rng.choices("ijklmnop ", k=200)) + passage[i % 20 :]) for i in range(60)]
    monkeypatch.setattr(repeats, "CROWDED", 4000)
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", 20)
    # Without broadcasts, as with large tables.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
        got = sorted((*r[:4], bytes(r[4]).hex()) for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == sorted(_scan_for_repeats(texts))
    assert plan.count("monotonically_increasing_id()") == 1 and plan.count("ReusedExchange") >= 2


def test_sorting_many_strings_needs_little_memory():
    """Made-up segments of nearly as many bytes as one sort may get."""
    data = np.random.default_rng(5).integers(97, 123, 1_900_000).astype(np.uint8).tobytes()
    parts = [data, data[500:900]]
    table = pa.table({"doc_id": [1, 2], "row": [0, 1], "start": [0, 7], "name": [3, 3], "bytes": pa.array(parts, pa.binary())})
    tracemalloc.start()
    try:
        found = repeats._sort(table).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"row": 1, "start": 7, "end": 407}]
    assert peak < 120e6


def test_benchmark_passages(spark, docs, empty):
    words = _texts()[0][1].split()
    items = [(1, " ".join(words[5:35]).upper().replace("É", "é")), (2, "not there at all in any text of these"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    holders = {i for i, t in _texts() if t and " ".join(words[5:35]) in t}
    assert {r["doc_id"] for r in found} == holders and {r["item_id"] for r in found} == {1}
    assert without_benchmark_passages(docs, benchmark).count() == docs.count() - len(found)
    assert find_benchmark_passages(empty, benchmark).count() == 0


def test_mixture_stays_within_one_block(docs, empty):
    for weights in ({"a": 5, "b": 3.3, "c": 0.01}, {f"s{i}": 1 for i in range(20)}, {"a": 0.9, "b": 0.0989, "c": 0.001, "d": 0.0001}):
        served, exact = Counter(), {s: Fraction(w) for s, w in weights.items()}
        total = sum(exact.values())
        for at, source in enumerate(islice(schedule(weights), 30_000), 1):
            served[source] += 1
            assert all(abs(served[s] * total - w * at) < total for s, w in exact.items())
    rows = mix_sources(docs, block=2).collect()
    assert {r["doc_id"] for r in rows} == {i for i, _ in _texts()}
    assert len({(r["slot"], r["place"]) for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        mix_sources(docs, {"s0": 1.0})
    assert mix_sources(empty).count() == 0


def test_mixture_holds_small_weights_over_a_long_run(spark):
    weights = {"a": 0.9, "b": 0.099, "c": 0.001}
    docs = spark.createDataFrame([(i, "c" if i < 6 else "ab"[i % 2]) for i in range(600)], "doc_id long, source string")
    rows = sorted((r["slot"], r["source"]) for r in mix_sources(docs, weights, block=1).collect())
    assert [slot for slot, _ in rows] == list(range(len(rows))) and len(rows) > 5000
    served = Counter()
    for slot, source in rows:
        served[source] += 1
        assert all(abs(served[s] - w * (slot + 1)) < 1 + 1e-9 for s, w in weights.items())


def test_license_phrases(spark, empty):
    texts = [(1, "Under CC-BY, cc by!"), (1, None), (2, "the GNU General Public License"), (3, "all rights are reserved")]
    got = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    rows = sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got)
    assert rows[0] == (1, 0, 0, None, None, "") and rows[1] == (1, 5, 2, 1, 3, "cc-by")
    assert rows[2] == (2, 5, 1, 2, 2, "gpl") and rows[3] == (3, 4, 0, None, None, "")
    assert scan_licenses(empty).count() == 0


def test_license_notices_against_a_plain_alignment(spark):
    """Labels of made-up texts: notices whole, with words added, lost, shuffled or repeated, and in a very long text."""
    rng, texts = random.Random(6), []
    for _, notice in NOTICES:
        words = notice.split()
        shuffled = rng.sample(words, len(words))
        for other in (words, words[: len(words) // 2], shuffled, words[:6] + ["indeed"] + words[6:], words[1:], words[:4] * 3):
            texts.append(" ".join(["It", "is", *other, "so."]))
    texts += ["under the under the MIT license", "filler word " * 50_000 + "released under the MIT license", "the mit " * 3000]

    def pairs(words):
        return list(zip(words, words[1:]))

    expected = []
    for text in texts:
        own, labels = pairs(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())), set()
        for label, notice in NOTICES:
            wanted = pairs(notice.split())
            # The longest common subsequence within a window that leaves room for a few words more.
            for at in [i for i, p in enumerate(own) if p in wanted[: len(wanted) // 4 + 1]][:50]:
                part, row = own[at : at + len(wanted) + 3], [0] * (len(wanted) + 1)
                for p in part:
                    new = [0]
                    for j, q in enumerate(wanted):
                        new.append(row[j] + 1 if p == q else max(row[j + 1], new[j]))
                    row = new
                if row[-1] >= 0.8 * len(wanted):
                    labels.add(label)
        joined = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
        labels |= {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {joined} "}
        expected.append(",".join(sorted(labels)))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    assert expected[-3:] == ["", "mit", ""]


def test_without_training_texts_nothing_is_known(spark):
    rows = score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), F.lit(True)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows} == {1: (3, 0, 0), 2: (1, 0, 0)}


def test_language_model_beats_word_counts_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "xyz"]
    texts = [(i, " ".join(rng.choices(tongues[i % 3], k=80))) for i in range(300)] + [(300, None), (301, "unseen")]
    rows = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 1).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 302 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 20 * len(held)
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[300] == 1
    assert score_texts(empty, F.lit(False)).count() == 0


def test_listed_words_are_not_looked_up_by_a_join(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(rng.choices(words, range(60, 0, -1), k=50)) + f" only{i}") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    stored = {}

    def store(df, name="materialized"):
        stored[name] = materialize(df, name)
        return stored[name]

    monkeypatch.setattr(hmm, "materialize", store)
    monkeypatch.setattr(hmm, "FREQUENT", 0.02)
    results = []
    for listed, joined in ((1e-9, 10), (0.005, None)):
        monkeypatch.setattr(hmm, "LISTED", listed, raising=False)
        results.append({r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 == 1).collect()})
        if joined:
            # Only the ten words that no training text has are left.
            assert stored["symbols"].select(F.sum(F.size("rare"))).first()[0] == joined
    train = Counter(w for i, t in texts if i % 4 != 1 for w in [*t.split(), ""])
    scale = train.total() + 0.5 * (len(train) + 1)
    for i, text in texts:
        tokens = [*text.split(), ""]
        for row in (rows[i] for rows in results):
            assert row["n_known"] == sum(w in train for w in tokens)
            assert row["base_score"] == pytest.approx(sum(np.log10((train[w] + 0.5) / scale) for w in tokens))
        assert results[0][i]["score"] == pytest.approx(results[1][i]["score"])


def test_huffman_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(700, int), rng.zipf(1.3, 5000) % 900, np.arange(1)):
        lengths = code_lengths(np.bincount(ids), 12)
        assert lengths.max() <= 12 and sum(2.0 ** -int(x) for x in lengths if x) <= 1
        code = canonical(lengths)
        payload, offsets = pack(ids, code)
        assert (unpack(payload, offsets, len(ids), code) == ids).all()


def test_words_encode_like_whole_texts():
    # Made-up words with odd letters, marks, spaces and special tokens.
    texts = [
        "don't I'll a'b 'S Straße! ẞ İstanbul \u212bngstr\u00f6m \u212a cafe\u0301 café µm ª º × ÷ a×b a1b --a-- 12,5",
        "a<|endoftext|>b <|endoftext|> x<| ŒUVRE 日本語 Ω ﬁ ǅ \ttab\r\nline \x85z \u0301a É.,É",
        "", " ", "\n\n", "A", "&&&", "x" * 3000,
    ]
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = encoder.encoder.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [w.ids for w in whole]


def test_files_of_a_token_folder_ascend_and_checksums_hold(spark):
    folder = scratch_dir(spark, "test-tokens")
    texts = [(i, "Some words, twice. " * (1 + i % 50 * i)) for i in range(400)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(8)
    write_tokens(df, folder, path)
    local = f"{folder}/blocks".removeprefix("file:")
    ids = [i for name in sorted(os.listdir(local)) if name.endswith(".parquet") for row in pq.read_table(f"{local}/{name}")["doc_ids"].to_pylist() for i in row]
    assert ids == list(range(400))
    whole = WordEncoder(path).encoder
    got = {r["doc_id"]: r["ids_crc32"] for r in token_digests(df).collect()}
    for i in (0, 1, 77, 399):
        expected = np.array(whole.encode(texts[i][1], add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert got[i] == zlib.crc32(expected)


def test_token_folder_keeps_order_and_length(docs, empty):
    rows = sorted(token_digests(docs).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in _texts()), key=lambda i: (i is not None, i or 0))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
    assert token_digests(empty).count() == 0


def test_tool_calls(spark):
    """The calls are made up for the test."""
    calls = [
        ("c", 1, "a", None, "add", '{"y":2,"x":1}'), ("c", 3, "b", "a", "add", '{"x":"1"}'), ("c", 5, "d", "b", "add", '{"x":1}}'),
        ("c", 7, "e", "f", "add", '{"x":1}'), ("c", 8, "f", "e", "add", '{"x":1}'), ("c", 9, "g", None, "sub", "{}"), ("c", 9, None, None, None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id string, turn long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("a", 2, "3"), ("z", 2, "?")], "call_id string, turn long, content string")
    fields = [("add", [("x", "integer", True), ("y", "integer", False)])]
    schemas = spark.createDataFrame(fields, "tool string, fields array<struct<name:string,type:string,required:boolean>>")
    got = {r["call_id"]: r for r in link_tool_calls(calls, results, schemas).collect()}
    states = {"a": "linked", "b": "bad_arguments", "d": "bad_json", "e": "circular", "f": "circular", "g": "unknown_tool", "z": "orphan_result"}
    assert {k: r["state"] for k, r in got.items()} == states
    assert [got[k]["depth"] for k in "abd"] == [0, 1, 2]
    assert got["a"]["record"] == '{"arguments":{"x":1,"y":2},"call_id":"a","result":"3","tool":"add"}'


def test_archives_round_trip(spark):
    """The archive is made up for the test."""
    pages = [(1, b"a" * 1200), (2, b"b\r\n\r\nWARC/1.1\r\n\r\n"), (3, b"a" * 1200), (4, b"")]
    data = b"filedesc://x 0.0.0.0 20240102030405 text/plain 4\n1 0\n\n"
    for rank, body in pages:
        block = b"HTTP/1.1 200 OK\r\nX-Archive-Rank: %d\r\n\r\n" % rank + body
        data += b"http://h/%d 1.2.3.4 20240102030405 text/html %d\n" % (rank, len(block)) + block + b"\n"
    files = spark.createDataFrame([("x.arc", bytearray(data)), ("empty.arc", bytearray())], "path string, content binary")
    folder = scratch_dir(spark, "warc-test")
    write_warc(arc_records(files), folder)
    rows = {r["uri"][-1]: r for r in read_warc(spark, folder).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response"}
    assert rows["1"]["refers_to"] == rows["3"]["record_id"] and rows["1"]["date"] == "2024-01-02T03:04:05Z"
    assert bytes(rows["2"]["payload"]) == pages[1][1] and rows["1"]["digest"] == hashlib.sha1(pages[0][1]).hexdigest()
    with pytest.raises(ValueError):
        list(parse_arc(data[:-20]))


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9"])
def test_similar_sets_share_the_tokens_they_must(threshold):
    t, rng, seen = Fraction(threshold), random.Random(1), 0
    while seen < 2000:
        x = {rng.random() for _ in range(rng.randint(1, 120))}
        y = set(rng.sample(sorted(x), rng.randint(len(x) // 2, len(x)))) | {rng.random() for _ in range(rng.randint(0, len(x) // 4))}
        if not y or len(x & y) < t * len(x | y):
            continue
        seen += 1
        (size_x, need_x), (size_y, need_y) = token_counts(len(x), t), token_counts(len(y), t)
        shared = set(sorted(x)[:size_x]) & set(sorted(y)[:size_y])
        assert min(need_x, need_y) > 0 and len(shared) >= max(need_x, need_y)


def test_similar_sets_share_the_expected_tokens():
    rng, t, seen = random.Random(5), Fraction("0.9"), 0
    for _ in range(3000):
        both = rng.sample(range(10**9), rng.randint(1, 300))
        extra = rng.sample(range(10**9, 2 * 10**9), 40)
        # Lowest values are tokens, so what only one set has is spread over the same range.
        left = {x // 2 for x in extra[: rng.randint(0, len(both) // 15)]}
        right = {x // 3 for x in extra[20 : 20 + rng.randint(0, len(both) // 15)]}
        a, b = sorted({*both, *left}), sorted({*both, *right})
        if Fraction(len({*a} & {*b}), len({*a} | {*b})) < t:
            continue
        seen += 1
        common = len({*a[: token_counts(len(a), t)[0]]} & {*b[: token_counts(len(b), t)[0]]})
        least = common_tokens(np.array([len(a), len(b)]), t)(0, np.array([1]))[0]
        assert token_counts(len(a), t)[1] <= least <= common
    assert seen > 1000
    # One set of 100 and one of 50 cannot be similar, whatever they share.
    assert common_tokens(np.array([100, 50]), t)(0, np.array([1]))[0] > 100


def test_rows_share_a_group_only_with_rows_of_about_their_size():
    rows = [(1, 11, 10), (1, 13, 95), (1, 12, 100), (1, 14, 200), (2, 11, 10), (2, 12, 100), (3, 15, 9), (3, 16, 10)]
    table = pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], ["token", "node", "n"])
    for size in (1, 2, 3, len(rows)):
        found = pa.Table.from_batches(shared_rows(near=("n", Fraction("0.9")))(iter(table.to_batches(max_chunksize=size))))
        got = sorted(zip(*(found[c].to_pylist() for c in ("token", "node", "leader"))))
        assert got == [(1, 12, 13), (1, 13, 13), (3, 15, 15), (3, 16, 15)]
