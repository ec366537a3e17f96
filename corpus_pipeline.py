"""From raw documents to token files: reject poor texts, keep one of each group of near copies, remove
documents with benchmark passages, mix the sources and write token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written as Parquet and read
again by the next, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.contamination import without_benchmark_passages
from tripline.llm.jaccard import similar_documents
from tripline.llm.mixture import mix_sources
from tripline.llm.quality import apply_quality, fit_quality, trusted_documents
from tripline.llm.tokens import token_digests
from tripline.operators.materialize import materialize


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the columns that a stage uses; all others wait in one, so that no name can clash."""
    return docs.select(*used, F.struct(F.lit(0), *[c for c in docs.columns if c not in used]).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text limits and the likelihood-ratio rule. Null and empty texts do not; repeated rows share
    their verdict."""
    model = fit_quality(docs, trusted_documents(spark, data_dir))
    return _unpacked(apply_quality(_packed(docs, "doc_id", "text"), model).where("kept"), docs, "doc_id", "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; rows without an id stay."""
    groups = similar_documents(docs.where("doc_id is not null"))
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of sources below their weight again until the weights hold."""
    return _unpacked(mix_sources(_packed(docs, "doc_id", "source")), docs, "doc_id", "source")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts, places and checksums, read back from the token folder."""
    return token_digests(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
