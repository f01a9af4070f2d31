"""Queries that run each operator on the full tables in a data directory.

Results contain digests in place of long texts.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    context_mixing,
    decontamination,
    jaccard_join,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    substring_doubling,
    suffix_array,
    unigram,
    warc,
)
from jobtide.llm.documents import DOC_KEY, key_columns, text_or_empty, words
from jobtide.operators.frames import null_safe_join, repartition_small_input
from jobtide.sources.storage import materialize, new_folder

SHARD_TREE = sharding.build_balanced_tree(16)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in earlier documents and summarise the result."""
    return _summarize_span_removal(
        suffix_array.remove_repeated_passages(_read_documents(spark, data_dir))
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality and toxicity per document, using source as the host and language as the path."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    scored = quality_classifier.classify(
        docs, model, host=F.col("source"), path=F.col("lang")
    )
    return scored.select(
        "doc_id",
        "kept",
        "quality",
        "toxicity",
        "text_quality",
        "host_quality",
        "path_quality",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards, and report each one's shard after adding a 17th."""
    text_bytes = text_or_empty().cast("binary")
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.add_shard(SHARD_TREE)
    )
    return sharding.assign_shards(doc_sizes, SHARD_TREE).withColumn(
        "grown_shard", rebalanced_shard
    )


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each one leaks."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    items = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items")
    return flagged.select(
        "doc_id", "contaminated", "matched_words", "reparameterised", items
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and summarise each record read back through the index."""
    archive = warc.WarcArchive(spark, new_folder(spark, "archive"))
    archive.write(repartition_small_input(read_table(spark, data_dir, "pages")))
    payload_length = F.length("payload").cast("long")
    records = materialize(
        archive.read(archive.index()).withColumn("payload", payload_length)
    )
    sizes_by_digest = records.groupBy("payload_digest").agg(
        F.max("payload").alias("payload_bytes")
    )
    return null_safe_join(records, sizes_by_digest, ["payload_digest"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with near-uniform source weights, one row per document and epoch."""
    mixed = mixing.mix_sources(_read_documents(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "epoch", "n_tokens", "source_weight", "mix_position"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and count links at Jaccard similarity >= 0.85 on four-word shingles."""
    docs = _read_documents(spark, data_dir)
    clusters = jaccard_join.cluster_near_duplicates(
        docs, shingle_words=4, threshold=0.85, count_links=True
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents and summarise the result."""
    return _summarize_span_removal(
        substring_doubling.remove_repeated_windows(_read_documents(spark, data_dir))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document, flagging length or word repetition failures."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    return quality_rules.apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        *quality_rules.COUNTS,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with context-mixing and unigram models trained with a 20% holdout."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    train_docs = docs.filter(~F.col("held_out"))
    # Score with each model separately to keep the text column out of the joins.
    docs = docs.withColumn("text_hash", key_columns()["text_hash"])
    mixing_scores = context_mixing.score_texts(
        docs, context_mixing.train_model(train_docs)
    )
    mixing_scores = mixing_scores.select(
        *DOC_KEY, "score", "bits_per_byte"
    ).dropDuplicates(list(DOC_KEY))
    unigram_scores = unigram.score_unigrams(docs, train_docs).drop(
        "score", "bits_per_byte"
    )
    return null_safe_join(unigram_scores, mixing_scores, DOC_KEY, "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _summarize_span_removal(deduplicated: DataFrame) -> DataFrame:
    digest = F.sha2(F.array_join(words("kept_text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
