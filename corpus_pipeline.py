"""The corpus pipeline: documents in, packed training sequences out.

Each stage reads what the one before it wrote and keeps or drops whole documents; the last one packs
the documents that are left. ``run`` writes the stages below the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.plan import materialized
from ledgerloom.llm import packing, ranking, similarity, toxicity
from ledgerloom.llm.queries import tokenizer_file
from ledgerloom.session import run_folder


def _where_scored(docs: DataFrame, score: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` whose scores meet ``condition``; columns of theirs named like scores are kept."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("score", "predicted")}
    kept = score(docs.withColumnsRenamed(own)).where(condition)
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones among them, lets pass."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    net = toxicity.fit_toxicity(docs, labels)
    return _where_scored(docs, lambda rows: toxicity.score_toxicity(rows, net), "predicted = 0")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that rank above the quality cut."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("better"))
    model = ranking.fit_ranking(docs, labels)
    return _where_scored(docs, lambda rows: ranking.score_quality(rows, model), "predicted = 1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group that shares 80 % or more of its five-word shingles: the one with the
    smallest id, or any of those where ids repeat or are missing. Documents without words have no group
    and stay."""
    # Ids can repeat or be null, so rows get numbers of their own; writing them keeps them the same.
    rows = materialized(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = similarity.near_duplicates(rows, key="_row", words=5, percent=80)
    groups = materialized(groups.join(rows.select("_row", "doc_id"), "_row"), "document_groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, one row per piece of a document."""
    return packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
