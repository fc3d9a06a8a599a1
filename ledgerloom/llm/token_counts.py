"""Token counts of texts, kept in a table of digests so that no text is tokenized twice.

A count belongs to the digest of a text, as the tokenizer normalises it, and the digest of the
tokenizer file. Texts whose pair of digests is stored are not tokenized again; of the others one copy
each is, and the new counts are appended to the table for later runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.tokens import fragment_coder, slices
from ledgerloom.session import path_exists

STORED = "content binary, n_tokens long, tokenizer string"


def content_digest(tokenizer: bytes) -> Callable[[str], bytes]:
    """Digest of a text after the tokenizer's own normalisation: texts of equal digest have equal counts.
    Special strings are found before it, so a text that holds one, or would after it, is taken as it is."""
    if not tokenizer.startswith(b"{"):
        return lambda text: hashlib.sha256(text.encode()).digest()
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer.decode())
    if library.normalizer is None:
        return lambda text: hashlib.sha256(text.encode()).digest()
    special = [t.content for t in library.get_added_tokens_decoder().values()]

    def digest(text: str) -> bytes:
        normal = library.normalizer.normalize_str(text)
        if any(s in text or s in normal for s in special):
            return hashlib.sha256(b"\xff" + text.encode()).digest()  # no text begins with this byte
        return hashlib.sha256(normal.encode()).digest()

    return digest


def token_counter(tokenizer: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of a batch of texts as the library does, without added special tokens."""
    if tokenizer.startswith(b"{"):
        return fragment_coder(tokenizer.decode()).count
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=tokenizer)
    return lambda texts: np.array([len(model.encode(t)) for t in texts.to_pylist()], np.int64)


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The stored counts of one tokenizer version: one row per content. Runs at the same time may have
    stored a count twice."""
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    stored = spark.read.schema(STORED).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: bytes, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer`` is the content of a tokenizer's JSON file or of a SentencePiece model file. ``cache`` is a
    folder of stored counts, created when missing; only this call's new contents are tokenized and
    appended. Null texts count as empty; null and repeated keys are kept; other columns are ignored.
    """
    spark, version = docs.sparkSession, hashlib.sha256(tokenizer).hexdigest()
    key_type = docs.schema[key].dataType
    schema = pa.schema([(key, to_arrow_type(key_type)), ("n_bytes", pa.int64()), ("content", pa.binary())])
    texts = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = content_digest(tokenizer)
        for batch in batches:
            found = [digest(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], schema=schema)

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each content once per task, so that copies are not shuffled."""
        digest, seen = content_digest(tokenizer), set()
        for batch in batches:
            found = [digest(t) for t in batch.column(0).to_pylist()]
            new = [at for at, d in enumerate(found) if d not in seen and not seen.add(d)]
            columns = [pa.array([found[at] for at in new], pa.binary()), batch.column(0).take(pa.array(new, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["content", "text"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        count = token_counter(tokenizer)
        for batch in batches:
            for at, n in slices(batch.column(1)):
                part = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count(part.column(1)), pa.int64())], names=["content", "n_tokens"]
                )

    # The stored table can hold any number of contents, so it is merged with and never sent to all tasks.
    known = stored_counts(spark, cache, version).select("content").hint("merge")
    copies = docs.select(texts).mapInArrow(first_copies, "content binary, text string")
    missing = copies.join(known, "content", "left_anti").dropDuplicates(["content"])
    counted = missing.mapInArrow(counts, "content binary, n_tokens long").withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)

    ddl = f"`{key}` {key_type.simpleString()}, n_bytes long, content binary"
    rows = docs.select(F.col(key), texts).withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(digests, ddl)
    known = stored_counts(spark, cache, version).hint("merge")
    return rows.join(known, "content").select(key, "n_bytes", "n_tokens")
