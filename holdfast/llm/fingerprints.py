"""Weighted MinHash document fingerprints via consistent weighted sampling, using only built-in Spark functions.

A text is treated as a bag of lowercased words weighted by term frequency. Each sample in a signature selects one word
and one quantized level of its weight, such that two texts collide with probability equal to their generalized Jaccard
similarity: the sum of the minimum weights over the sum of the maximum weights (Ioffe, "Improved Consistent Sampling,
Weighted Minhash and L1 Sketching", 2010). With r and c from Gamma(2, 1) and a uniform beta, all seeded by the word and
the sample:

    level = floor(ln(weight) / r + beta)
    a = c / exp(r * (level - beta + 1))

and the word with the smallest a is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column, prevent_inlining, quoted
from holdfast.llm.columns import sanitize_text

NUM_SAMPLES = 64
CODE_BITS = 16
# Pruning cutoff. A text's minimum a is exponentially distributed with rate equal to the text's total weight. It exceeds
# this multiple of its mean with probability 1e-7, about 1% of the chance that two different selections share a code.
HORIZON = 16.0
_ASCII_WHITESPACE = " \t\n\x0b\f\r"


def compute_weighted_minhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per distinct value of ``keys``, including null, with a ``signature`` of one 16-bit code per sample.

    Identical texts have identical signatures, and long texts are not truncated. Null, empty and blank texts are
    treated as a single empty word, so they match only each other. Duplicate rows yield one result; different texts
    with the same key are merged into one bag using each word's maximum count. Other columns are ignored, and an empty
    input yields an empty result.

    Words are counted within each row, so only the selected samples are shuffled. No shuffle is needed if ``docs`` is
    already partitioned by a subset of the keys.
    """
    if samples < 1:
        raise ValueError("A signature needs at least one sample.")
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    texts_df = docs.select(
        *[F.col(quoted(key)).alias(alias) for key, alias in zip(keys, key_aliases)],
        sanitize_text(text),
    )
    candidates_df = _generate_candidates(
        _compute_term_weights(texts_df.toDF(*key_aliases, "text"), key_aliases),
        key_aliases,
        samples,
        seed,
    )
    codes_df = candidates_df.groupBy(*key_aliases, "sample").agg(
        F.min("pick").bitwiseAND(2**CODE_BITS - 1).alias("code")
    )
    codes_sql = ", ".join(
        f"int(max(if(sample = {index}, code, 0)))" for index in range(samples)
    )
    return (
        codes_df.groupBy(*key_aliases)
        .agg(F.expr(f"array({codes_sql})"))
        .toDF(*keys, "signature")
    )


def estimate_jaccard(left: ColumnLike, right: ColumnLike) -> Column:
    """Estimate generalized Jaccard similarity as the fraction of samples on which two signatures match."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(as_column(left))


def signature_to_hex(signature: ColumnLike) -> Column:
    """Format a signature as a string with four lowercase hex digits per sample."""
    return F.lower(
        F.array_join(
            F.transform(
                signature, lambda code: F.lpad(F.hex(code), CODE_BITS // 4, "0")
            ),
            "",
        )
    )


def _compute_term_weights(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct word in each text by run-length encoding its sorted word hashes."""
    words = F.split(F.btrim(F.lower("text"), F.lit(_ASCII_WHITESPACE)), r"\s+")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    run_ends = F.expr(
        "filter(sequence(1, size(hashes)), end -> NOT hashes[end - 1] <=> get(hashes, end))"
    )
    return (
        texts_df.select(*keys, prevent_inlining(hashes).alias("hashes"))
        .withColumn("ends", prevent_inlining(run_ends))
        .select("*", F.posexplode("ends").alias("run", "end"))
        .selectExpr(
            *keys,
            "hashes[end - 1] AS term",
            "double(end - coalesce(get(ends, run - 1), 0)) AS weight",
            f"{HORIZON}D / size(hashes) AS horizon",
        )
    )


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    halves = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1)
    return tuple((half.cast("double") + 0.5) * 2.0**-32 for half in halves)


def _generate_candidates(
    terms_df: DataFrame, keys: Sequence[str], samples: int, seed: int
) -> DataFrame:
    """Return ``sample`` and ``pick``, which packs a into its high bits and the (word, level) code into its low bits.

    Four uniform variates give r = -ln(u1 u2), beta = -ln(u1) / r, which is independent of r, and c = -ln(u3 u4). Most
    draws are too large to be the minimum, so they are pruned using a lower bound on a before computing any logarithm.
    """
    salts = F.array(
        *[F.xxhash64(F.lit(seed), F.lit(index)) for index in range(samples)]
    )
    bits = F.xxhash64(F.col("term").bitwiseXOR(F.col("salt")))
    draws_df = terms_df.select("*", F.posexplode(salts).alias("sample", "salt"))
    draws_df = draws_df.withColumns({"bits": bits, "more_bits": F.xxhash64(bits)})
    (u1, u2), (u3, u4), weight = (
        _uniform_pair(F.col("bits")),
        _uniform_pair(F.col("more_bits")),
        F.col("weight"),
    )

    # c is at least 2 (1 - u3 u4) / (1 + u3 u4). a / c is u2 at level 0, and at least u1 u2 / weight above it.
    is_level_0 = u2 * weight < 1
    factor_lower_bound = F.when(is_level_0, u2).otherwise(u1 * u2 / weight)
    is_candidate = (1 - u3 * u4) * 2 * factor_lower_bound < F.col("horizon") * (
        1 + u3 * u4
    )
    level = F.when(is_level_0, 0).otherwise(
        F.floor(F.log(u1 / weight) / F.log(u1 * u2))
    )
    # Use explode instead of a filter, where the optimizer would inline the hash expressions once per reference.
    candidates_df = draws_df.withColumn(
        "level", F.explode(F.when(is_candidate, F.array(level)))
    )

    factor = F.when(is_level_0, u2).otherwise(u2 * F.pow(u1 * u2, "level"))
    scaled_a = F.least(
        -F.log(u3 * u4) * factor / F.col("horizon"), F.lit(1.0)
    ) * 2.0 ** (62 - CODE_BITS)
    code = F.xxhash64("bits", "level").bitwiseAND(2**CODE_BITS - 1)
    return candidates_df.select(
        *keys,
        "sample",
        (F.shiftleft(F.floor(scaled_a), CODE_BITS) + code).alias("pick"),
    )
