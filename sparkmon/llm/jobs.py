"""Corpus jobs with production settings, run over a directory of Parquet tables named ``<table>.parquet``.

Reports take ``(spark, data_dir)`` and return an operator's decision for each row. Pipeline stages take
``(spark, docs, data_dir)`` and apply those decisions. See each operator for its edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmon.llm.embedding_dedup import find_near_duplicate_vectors
from sparkmon.llm.kd_sharding import assign_shards
from sparkmon.llm.line_dedup import LineIndex
from sparkmon.llm.mixing import cyclic_weights, mix, plan_mix, word_count
from sparkmon.llm.packing import assign_chunks_to_sequences, tokenize_into_chunks
from sparkmon.llm.passage_dedup import find_repeated_passages
from sparkmon.llm.rows import pack_rows, unpack_rows, utf8
from sparkmon.llm.simhash import drop_near_duplicates, find_near_duplicate_texts
from sparkmon.llm.toxicity import ToxicityModel, fit_toxicity
from sparkmon.operators.grouping import extend
from sparkmon.sources.tables import read_with_inferred_schema, repartition_small_scan

HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 5 = 0, TRUE)"
N_SHARDS = 16
SEQUENCE_TOKENS, END_ID = 4096, 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return repartition_small_scan(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a deterministic 20% for evaluation."""
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    return fit_toxicity(
        read_documents(spark, data_dir), labels.filter(f"NOT {HOLDOUT_FILTER}")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count (same label, cosine similarity >= 0.98), component and ``kept`` flag."""
    return find_near_duplicate_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings"), 0.98, label="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it is in the holdout set. Null ids are always held out."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "score", "predicted", "margin"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, partitioned by language, source and length.

    Identical texts are grouped together. The tree is built for a fixed shard count, so ``grown_shard`` is null.
    """
    text = utf8("text")
    text_stats = (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).alias(
        "text_crc32"
    )
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    metadata = docs.select(
        "doc_id", "lang", "source", *text_stats, F.xxhash64(text).alias("text_hash")
    )
    assignments = assign_shards(
        metadata,
        ["lang", "source", F.log("size")],
        n_shards=N_SHARDS,
        group="text_hash",
    )
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of repeated lines dropped, and the SHA-256 of its remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_dropped_expr = "bigint(size(dropped_lines)) AS n_dropped"
    checksum_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return (
        LineIndex.of(docs)
        .deduplicate(docs)
        .selectExpr("doc_id", "n_lines", n_dropped_expr, checksum_expr)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the long passages each document shares with others, and those that deduplication removes from it."""
    word_count_exprs = (
        f"aggregate({name}, 0L, (total, span) -> total + span.end - span.start) AS n_{name}_words"
        for name in ("repeated", "removed")
    )
    passages = find_repeated_passages(read_documents(spark, data_dir))
    return passages.selectExpr(
        "doc_id", *word_count_exprs, "repeated", "removed", "paragraphs"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its component at Hamming distance <= 2."""
    components = find_near_duplicate_texts(read_documents(spark, data_dir))
    return extend(components, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 4,096-token sequences."""
    return pack_documents(spark, read_documents(spark, data_dir), data_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's total and target, and the words sampled into the mix."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    plan = plan_mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out rows flagged by the toxicity model trained on ``data_dir``. Texts without words are kept."""
    return train_toxicity_model(spark, data_dir).drop_toxic(docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated lines from each document, recomputing ``n_chars`` if any were removed.

    A document with all lines removed is kept with empty text. Nulls and other columns are unchanged.
    """
    without_text = F.col("row").withField("text", F.lit(""))
    rows = pack_rows(docs, doc_id="doc_id", text="text", n_chars="n_chars").withColumn(
        "row", without_text
    )
    cleaned = LineIndex.of(rows).deduplicate(rows)
    return unpack_rows(
        extend(cleaned, n_chars="IF(size(dropped_lines) > 0, length(text), n_chars)"),
        "text",
        "n_chars",
    )


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group. Duplicate rows form a group, as do all blank texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row unchanged 0, 1 or 2 times. The null source sorts last."""
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token id checksum and packed position. A duplicate row is packed again as a ``copy``."""
    chunks = tokenize_into_chunks(docs, SEQUENCE_TOKENS, END_ID)
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
