"""The corpus pipeline over documents made up for the test, with clashing column names and odd rows."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, mix_to_weights, reject_poor_texts, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words int, kept string, slot int"


def _write(spark, folder) -> list[tuple]:
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    leak = text(40)
    texts = [text(rng.randint(80, 200)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", "too short", "", None, "again and again " * 60, f"{text(80)} {leak} {text(80)}"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 1, -i, "mine", 7) for i, t in enumerate(texts)] + [(5, texts[5], "en", "c", 1, -5, "mine", 7)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def test_stages_keep_columns_and_reject_what_they_should(spark, tmp_path):
    rows = _write(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = reject_poor_texts(spark, docs, str(tmp_path)).collect()
    assert kept and {tuple(r) for r in kept} <= set(rows)
    assert not {r.doc_id for r in kept} & {62, 63, 64, 65}
    mixed = mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)
    ids = [r.doc_id for r in run(spark, str(tmp_path)).collect()]
    assert len(STAGES) == 5 and {60, 61, 62, 63, 64, 65, 66}.isdisjoint(ids) and 0 in ids
    assert set(ids) <= {r.doc_id for r in kept}


def test_empty_documents(spark, tmp_path):
    _write(spark, tmp_path)
    none = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    assert reject_poor_texts(spark, none, str(tmp_path)).count() == mix_to_weights(spark, none, str(tmp_path)).count() == 0
