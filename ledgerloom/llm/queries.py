"""Corpus jobs over the landed text tables: each takes ``(spark, folder)`` and returns a DataFrame.

A job applies one operator of this package to its whole table and derives compact result columns
(counts, digests, scores) from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    chat,
    divergence,
    language_model,
    neighbours,
    packing,
    pieces,
    quality_rules,
    ranking,
    similarity,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from ledgerloom.llm.text import id_remainder
from ledgerloom.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filter_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics of every document and whether it reads like the documents labelled good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    # Labels grow with the corpus: the same merge join at every size.
    trusted = docs.join(good.hint("merge"), "doc_id", "left_semi")
    scored = quality_rules.apply_quality_rules(docs, trusted)
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens: one row per piece."""
    content = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    packed = packing.pack_sequences(_table(spark, folder, "documents"), content)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back: counts and digests per conversation."""
    back = chat.read_back(chat.format_chat(conversations))
    return back.select(
        "conv_id",
        F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2(F.col("turns_text").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from preferences between labelled ones; every
    fifth part of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(id_remainder("doc_id", 5) != 0)
    model = ranking.fit_ranking(docs, labels.select("doc_id", F.col("quality").alias("better")))
    held_out = (id_remainder("doc_id", 5) == 0).alias("held_out")
    return ranking.score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; every third part of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(id_remainder("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Writes all pages as WARC files under ``location`` (by default a new folder below the session's
    checkpoint folder), reads the archive back and returns what each record says."""
    location = location or run_folder(spark, "archive_pages")
    warc.write_warc(_table(spark, folder, "pages"), location)
    records = warc.read_warc(spark, location, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all of them."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id that links of at least 85 % equal 4-word shingles reach."""
    return similarity.near_duplicates(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("restored"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn("held_out", id_remainder("doc_id", 10) == 0))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector along the strongest eight components of all, scaled to unit variance."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    rows = whitening.whiten(vectors, model)
    explained = F.array(*[F.lit(float(v / model.total) if model.total else 0.0) for v in model.variances])
    error = whitening.identity_error(rows, len(model.variances))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of every source are from its language and from the language's other sources."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def count_document_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens. Counts are kept
    in the folder ``cache``; without one, a new folder below the session's checkpoint folder."""
    tokenizer, cache = tokenizer_file("byte_bpe_50k.json", tokenizers), cache or run_folder(spark, "token_counts")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer, cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
