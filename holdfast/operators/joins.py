"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.storage import checkpoint, materialize

BROADCAST_SETTING = "spark.holdfast.broadcast.bytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate (the file size for a stored table) is within the broadcast limit."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= broadcast_limit(table.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, without sending a hot key's rows to one task.

    The lookup is broadcast if its estimated size is within the limit. Otherwise it is materialized to
    get its actual size, and if it is still too large the join is salted. ``spread_by`` names the columns
    hashed into the salt, which should vary within a key. With ``null_safe``, null keys match each other.
    """
    keys = list(keys)
    if null_safe:
        key_struct = F.struct(*keys)
        rows = rows.withColumn("_key", key_struct)
        lookup = lookup.withColumn("_key", key_struct).drop(*keys)
        return join_lookup(rows, lookup, ["_key"], spread_by).drop("_key")
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
        if not fits_broadcast(lookup):
            return salted_join(rows, lookup, keys, spread_by or rows.columns)
    return rows.join(F.broadcast(lookup), keys, "left")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join with salting, spreading each key across shuffle partitions in proportion to its row count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    key_counts = checkpoint(rows.groupBy(key_hash).count())
    rows_per_salt = max(
        (key_counts.agg(F.sum("count")).first()[0] or 0) / (4 * num_partitions), 1.0
    )
    # Fewer than 4 * num_partitions keys can exceed this threshold, which bounds the broadcast size and replication.
    hot_keys = key_counts.filter(F.col("count") > rows_per_salt).select(
        "_key_hash", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_key_hash", "left")
            .drop("_key_hash")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
