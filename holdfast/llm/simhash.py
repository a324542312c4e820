"""Near-duplicate detection and removal using SimHash (Charikar, 2002).

Texts are read once to compute their fingerprints. Fingerprints are deduplicated before any comparison, similar ones
are linked through anchors, and the resulting edges are grouped into connected components. Finding the groups does not
shuffle any text.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.llm.anchors import ROWS_PER_TILE, find_spanning_edges
from holdfast.llm.columns import sanitize_text, with_computed_columns
from holdfast.llm.components import connected_components
from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased and words
    are split on ASCII whitespace. Repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted = [
            words[start + offset : start + offset + SHINGLE_BATCH_SIZE]
            for offset in range(shingle_size)
        ]
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see `simhash`), ``component_id`` and ``is_first`` for each input row.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest key in the row's connected component, and ``is_first`` flags the document with that key.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not truncated.
    Duplicate rows get identical results. Null keys sort last, so ``component_id`` is null only if every key in the
    group is null. Other columns are ignored, and empty input produces an empty result.
    """
    texts_df = docs.select(
        F.col(quoted(key)).alias("doc_id"), F.col(quoted(text)).alias("text")
    )
    hashed_df = materialize(_with_fingerprint(texts_df, shingle_words).drop("text"))
    fingerprints_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
        )
    )
    # Repartition explicitly: each fingerprint expands into many rows, so input size underestimates the work per task.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges_df = find_spanning_edges(
        fingerprints_df.select("fingerprint").repartition(
            num_partitions, "fingerprint"
        ),
        max_distance,
        tile_rows,
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, connected_components(edges_df)
    )
    document = F.struct("doc_id", "fingerprint")
    representative = F.coalesce("first", document)
    return join_lookup(
        hashed_df, representatives_df, ["fingerprint"], ["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == document).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the first document, with all its columns, of each group from `find_near_duplicate_groups`.

    Rows with null or duplicate keys are distinguished by fingerprint. Duplicate rows are reduced to one.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance, key, text)
    key_stats_df = groups_df.groupBy("doc_id").agg(
        F.bool_or("is_first").alias("has_first"), F.count("*").alias("rows")
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter("NOT has_first OR rows > 1").drop("rows")
    )
    packed_df = docs.select(
        F.col(quoted(key)).alias("doc_id"), F.struct("*").alias("row")
    )
    flagged_df = join_lookup(
        packed_df,
        duplicate_keys_df,
        ["doc_id"],
        [f"row.{quoted(text)}"],
        null_safe=True,
    )
    result_df = flagged_df.filter("has_first IS NULL").select("row")
    if not duplicate_keys_df.filter("has_first").isEmpty():
        shared_key_df = _with_fingerprint(
            flagged_df.filter("has_first").withColumn("text", F.col("row")[text]),
            shingle_words,
        )
        dedup_key = F.struct("doc_id", "fingerprint").alias("identity")
        deduplicated_df = shared_key_df.groupBy(dedup_key).agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        representatives_df = groups_df.filter("is_first").select(dedup_key).distinct()
        result_df = result_df.union(
            deduplicated_df.join(representatives_df, "identity", "left_semi").select(
                "row"
            )
        )
    return result_df.select("row.*")


def _with_fingerprint(df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> list[tuple]:
        return [(simhash(text, shingle_words),) for text in texts.to_pylist()]

    return with_computed_columns(
        df,
        sanitize_text("text").cast("binary"),
        lambda: compute_fingerprints,
        "fingerprint long",
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Map each ``fingerprint`` to the ``first`` document of its group, for groups with more than one row."""
    members_df = materialize(
        fingerprints_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    document = F.struct("doc_id", "fingerprint")
    groups_df = members_df.groupBy("root").agg(
        F.min_by(document, F.struct(F.isnull("doc_id"), document)).alias("first"),
        F.sum("rows").alias("size"),
    )
    duplicate_groups_df = materialize(groups_df.filter("size > 1").drop("size"))
    return (
        join_lookup(members_df, duplicate_groups_df, ["root"], ["fingerprint"])
        .dropna(subset="first")
        .select("fingerprint", "first")
    )
