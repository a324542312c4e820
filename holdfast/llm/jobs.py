"""Jobs that run the corpus operators on a data directory with ``documents``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    extraction,
    packing,
    piece_codec,
    sharding,
    simhash,
    token_counts,
)
from holdfast.llm.cotraining import CoTraining, build_view_features
from holdfast.llm.quality import COUNT_COLUMNS, QualityRules
from holdfast.llm.toxicity import fit_toxicity

NUM_SHARDS = 8
HOLDOUT_MODULUS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for model evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_layout(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and position. Shards are balanced by bytes; adding one requires a new k-d tree."""
    docs = read_corpus(spark, data_dir)
    assigned_df = sharding.build_kd_tree(docs, shards=shards).assign(docs)
    manifest_df = assigned_df.select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
            "text_crc32"
        ),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return sharding.with_shard_positions(manifest_df, ["doc_id"]).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    counts_df = token_counts.count_tokens(read_corpus(spark, data_dir))
    return counts_df.select("doc_id", "n_tokens", "unigram_tokens", "unigram_score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, verified against the native library and by round-trip decoding."""
    encoded_df = piece_codec.encode_and_verify(read_corpus(spark, data_dir))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "matches_native", "round_trips")


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence assigned to each document chunk, with a checksum in place of its token IDs."""
    chunks_df = packing.decompose_documents(read_corpus(spark, data_dir))
    manifest_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.bucket(manifest_df).select(
        *manifest_df.columns, "sequence_id", "offset", "position", "batch"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the signals on which it is an outlier among its peers."""
    report_df = QualityRules().report(read_corpus(spark, data_dir))
    return report_df.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_signals",
        *COUNT_COLUMNS[5:],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its content, its metadata and both."""
    features_df = build_view_features(read_corpus(spark, data_dir))
    model = CoTraining().fit(features_df, training_labels(spark, data_dir))
    return model.score(features_df).withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus(spark, data_dir)
    scored_df = fit_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_marked_blocks"
    )
