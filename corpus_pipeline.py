"""Turn raw documents into training sequences: quality filtering, toxicity filtering, near-deduplication, packing.

Each stage takes a session, the output of the previous stage, and the data directory. Its result is materialized
as Parquet, so losing an executor recomputes at most part of one stage. The three filters return the retained rows
unchanged, including any extra columns, and every stage returns an empty DataFrame for empty input.

    python corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import jobs, packing, simhash
from holdfast.llm.quality import QualityRules
from holdfast.llm.toxicity import fit_toxicity
from holdfast.session import build_session
from holdfast.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source."""
    return QualityRules().keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled ``docs`` and drop predicted toxic rows. Keep all rows if a class is missing."""
    return fit_toxicity(docs, jobs.training_labels(spark, sf_dir)).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into sequences of length 1,024 or a smaller power of two. Null text gives only EOS."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = jobs.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, with one subfolder per length"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.partitionBy("length").parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
