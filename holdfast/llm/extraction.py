"""Extract the main text of web pages using a suffix array per host.

Pages from the same host share a template. Their tag and word token streams are concatenated, a suffix array finds the
long n-grams shared by distinct pages, and the blocks those n-grams identify as template text are removed. Repetition
cannot detect reader comments or the template of a single-page host, so the remaining blocks are then filtered using
the boilerplate hints in the markup itself.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from functools import reduce
from itertools import chain, repeat, starmap
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from holdfast.functions.columns import quoted
from holdfast.llm import run_counts
from holdfast.llm.columns import sanitize_text
from holdfast.llm.markup import ARTICLE, MAIN, Block, parse_page
from holdfast.llm.suffix_array import count_pages_sharing_ngrams
from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

MIN_NGRAM_TOKENS = 8
PAGES_PER_PARTITION = 256
BYTES_PER_PARTITION = 16 << 20
# Thresholds for classifying a repeated block as boilerplate: the fraction of pages it appears on, and its page
# frequency relative to that of the main content. Text inside a marked-up article uses the stricter thresholds.
TEMPLATE_SHARE, TEMPLATE_FACTOR = 0.5, 1.5
ARTICLE_TEMPLATE_SHARE = 0.8
ARTICLE_TEMPLATE_FACTOR = 4.0
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_repeated_blocks": pa.int64(),
        "n_marked_blocks": pa.int64(),
    }
)
# Fractional word counts are stored as fixed-point integers so that sums do not depend on aggregation order.
_WORD_COUNT_SCALE = math.lcm(*range(1, 17)) << 40
_SCALED_COUNT_TYPE = pa.decimal128(38, 0)
_SLOT_TOTALS_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "words": pa.int64(),
        "original": _SCALED_COUNT_TYPE,
        "as_content": _SCALED_COUNT_TYPE,
    }
)
_PARTITION_FIELDS = {"host": pa.string(), "part": pa.int64()}
_PARTITION_STATS_TYPE = pa.struct(
    {
        **_PARTITION_FIELDS,
        "reaches": pa.binary(),
        "pages": pa.int64(),
        "slots": pa.list_(_SLOT_TOTALS_TYPE),
    }
)
_RANGE_ENTRIES_TYPE = pa.struct(
    {**_PARTITION_FIELDS, "range": pa.int64(), "entries": pa.binary()}
)
# This many hash buckets per byte of a host's HTML keeps the collision rate to a few percent.
_HASH_BUCKETS_PER_BYTE = 2
_COMPRESSION_LEVEL = 5
_block_values = attrgetter(*[field.name for field in fields(Block)])


class _Page(NamedTuple):
    """Output of `parse_page`, with one token per line. Large hosts are shuffled in this form to avoid reparsing."""

    stream: str
    blocks: list[Block]
    slots: dict[tuple, int]

    @classmethod
    def of(cls, html: str) -> "_Page":
        slots = {}
        tokens, blocks = parse_page(html, slots)
        return cls("\n".join(tokens), blocks, slots)

    def packed(self) -> bytes:
        payload = pickle.dumps(
            (self.stream, list(zip(*map(_block_values, self.blocks))), self.slots)
        )
        return len(payload).to_bytes(4) + pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
            payload, asbytes=True
        )

    @classmethod
    def unpacked(cls, data: bytes) -> "_Page":
        stream, columns, slots = pickle.loads(
            pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd")
        )
        return cls(stream, list(starmap(Block, zip(*columns))), slots)

    def paths(self) -> list[int]:
        """Return the hash of each slot's DOM path. Hashes are consistent across pages."""
        path_hashes = [0]
        for parent, *names in self.slots:
            path_hashes.append(
                xxhash.xxh64_intdigest(" ".join(names).encode(), path_hashes[parent])
                >> 1
            )
        return path_hashes


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_ngram_tokens: int = MIN_NGRAM_TOKENS,
    part_pages: int = PAGES_PER_PARTITION,
    part_bytes: int = BYTES_PER_PARTITION,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``text`` and counts of blocks removed by repetition and by markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. Passages shared by some articles, and articles duplicated across several pages, are kept.

    A host with more than ``part_pages`` pages or ``part_bytes`` bytes is hash-partitioned into partitions of about
    that size. Each partition gets its own suffix array, so no task holds the entire host. N-gram and slot counts are
    aggregated across all partitions before any block is classified, so the result does not depend on partition size.

    Null or empty HTML yields empty text, malformed HTML is parsed best-effort, and long pages are not truncated.
    Pages whose URL has no host are processed individually. Duplicate rows are all returned but count as one page.
    Other columns are ignored, and an empty input yields an empty result.
    """
    if min(min_ngram_tokens, part_pages, part_bytes) < 1:
        raise ValueError("The run length and the part sizes must be positive.")
    columns = quoted(key), F.col(quoted(url)).cast("string"), sanitize_text(html)
    input_df = pages.select(*columns).toDF("page_id", "url", "html")
    with_host_df = input_df.withColumn("host", parse_url_host(F.col("url")))
    host_bytes = F.sum(F.octet_length("html"))
    num_partitions = F.greatest(
        F.ceil(F.count("*") / part_pages), F.ceil(host_bytes / part_bytes)
    )
    host_sizes_df = (
        with_host_df.filter("host != ''")
        .groupBy("host")
        .agg(num_partitions.alias("parts"), host_bytes.alias("host_bytes"))
    )
    large_hosts_df = materialize(host_sizes_df.filter("parts > 1"))
    row_hash = F.xxhash64("page_id", "url", "html")
    partition_id = F.when(F.col("host") == "", row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("parts", F.lit(1)))
    )
    partitioned_df = (
        join_lookup(with_host_df, large_hosts_df, ["host"], ["page_id", "url"])
        .withColumn("part", partition_id)
        .drop("parts")
    )
    schema = StructType(
        [*input_df.drop("html").schema, *from_arrow_type(_RESULT_TYPE)]
    ).toNullable()

    def extract_small_host(rows: pa.Table) -> pa.Table:
        results = pa.array(
            extract_host_texts(rows["html"].to_pylist(), min_ngram_tokens), _RESULT_TYPE
        )
        return pa.table(
            [rows["page_id"], rows["url"], *results.flatten()], schema.names
        )

    def extract_partition(rows: pa.Table, totals: pa.Table) -> pa.Table:
        digests, distinct_pages, _ = _deduplicate_pages(rows)
        (stats,) = totals.to_pylist()
        frequencies = run_counts.split_like(
            *run_counts.unpacked(stats["reaches"]),
            [page.blocks for page in distinct_pages],
        )
        factors = dict(stats["factors"])
        results_by_digest = {
            digest: _extract_page_text(
                page, block_frequencies.tolist(), factors, stats["pages"]
            )
            for digest, page, block_frequencies in zip(
                digests, distinct_pages, frequencies
            )
        }
        results = pa.array(
            [results_by_digest[digest] for digest in rows["digest"].to_pylist()],
            _RESULT_TYPE,
        )
        return pa.table(
            [rows["page_id"], rows["url"], *results.flatten()], schema.names
        )

    small_host_texts_df = (
        partitioned_df.filter("host_bytes IS NULL")
        .groupBy(*_PARTITION_FIELDS)
        .applyInArrow(extract_small_host, schema)
    )
    if large_hosts_df.isEmpty():
        return small_host_texts_df
    # All passes over the partitions run in one query, so they reuse the same shuffle and no page is stored twice.
    grouped_pages = _parse_and_group_pages(
        partitioned_df.filter("host_bytes IS NOT NULL")
    )
    totals_df = _with_host_totals(
        _compute_partition_stats(grouped_pages, min_ngram_tokens, part_bytes)
    )
    return small_host_texts_df.union(
        grouped_pages.cogroup(totals_df.groupBy(*_PARTITION_FIELDS)).applyInArrow(
            extract_partition, schema
        )
    )


def parse_url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            F.coalesce(url, F.lit("")),
            r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
            1,
        )
    )


def extract_host_texts(
    pages: Sequence[str], min_ngram_tokens: int = MIN_NGRAM_TOKENS
) -> list[tuple[str, int, int]]:
    """Return the text and the counts of blocks removed by repetition and by markup for each given page of one host."""
    distinct_html = sorted(set(pages))
    parsed_pages = list(map(_Page.of, distinct_html))
    frequencies = _compute_block_frequencies(parsed_pages, min_ngram_tokens)
    factors = _compute_repetition_factors(
        _compute_slot_totals(parsed_pages, frequencies, repeat(True))
    )
    results = {
        html: _extract_page_text(page, block_frequencies, factors, len(parsed_pages))
        for html, page, block_frequencies in zip(
            distinct_html, parsed_pages, frequencies
        )
    }
    return [results[html] for html in pages]


def _parse_and_group_pages(partitioned_df: DataFrame) -> GroupedData:
    """Parse pages and group by partition. A page duplicated across partitions is ``counted`` only in the lowest."""
    with_digest_df = partitioned_df.withColumn("digest", F.unhex(F.sha2("html", 256)))
    partition_bounds_df = with_digest_df.groupBy("host", "digest").agg(
        F.min("part").alias("home"), F.max("part").alias("last")
    )
    duplicates_df = materialize(
        partition_bounds_df.filter(F.col("home") < F.col("last")).drop("last")
    )
    joined_df = join_lookup(
        with_digest_df, duplicates_df, ["host", "digest"], ["page_id", "url"]
    )
    is_counted = (F.col("home").isNull() | (F.col("home") == F.col("part"))).alias(
        "counted"
    )
    parse_udf = F.arrow_udf(
        lambda pages: pa.array([_Page.of(html.as_py()).packed() for html in pages]),
        "binary",
    )
    parsed_df = joined_df.select(
        "page_id",
        "url",
        *_PARTITION_FIELDS,
        "host_bytes",
        "digest",
        is_counted,
        parse_udf("html").alias("parsed"),
    )
    return parsed_df.groupBy(*_PARTITION_FIELDS)


def _deduplicate_pages(rows: pa.Table) -> tuple[list[bytes], list[_Page], list[bool]]:
    """Return the sorted distinct digests of a `_parse_and_group_pages` group, their pages and ``counted`` flags."""
    index_by_digest = {
        digest: index for index, digest in enumerate(rows["digest"].to_pylist())
    }
    digests = sorted(index_by_digest)
    distinct_rows = rows.select(["parsed", "counted"]).take(
        [index_by_digest[digest] for digest in digests]
    )
    return (
        digests,
        list(map(_Page.unpacked, distinct_rows["parsed"].to_pylist())),
        distinct_rows["counted"].to_pylist(),
    )


def _compute_partition_stats(
    grouped_pages: GroupedData, min_ngram_tokens: int, part_bytes: int
) -> DataFrame:
    """Compute each partition's host-wide block frequencies (``reaches``) and its ``pages`` and ``slots`` subtotals."""

    def build_partition_table(
        rows: pa.Table, struct_type: pa.StructType, records: Iterable[tuple]
    ) -> pa.Table:
        partition_key = [rows[name][0].as_py() for name in _PARTITION_FIELDS]
        return pa.Table.from_struct_array(
            pa.array([(*partition_key, *record) for record in records], struct_type)
        )

    def get_bucket_and_range_counts(rows: pa.Table) -> tuple[int, int]:
        host_bytes = rows["host_bytes"][0].as_py()
        return _HASH_BUCKETS_PER_BYTE * host_bytes + 1, host_bytes // part_bytes + 1

    def hash_page_tokens(pages: Sequence[_Page]) -> list[np.ndarray]:
        return run_counts.hash_tokens(
            *run_counts.dictionary_encode_tokens([page.stream for page in pages])
        )

    def get_sorted_entries(merged: pa.Table) -> list[bytes]:
        return merged.sort_by("range")["entries"].to_pylist()

    def emit_buckets(rows: pa.Table) -> pa.Table:
        (_, pages, _), (num_buckets, num_ranges) = _deduplicate_pages(
            rows
        ), get_bucket_and_range_counts(rows)
        buckets = run_counts.compute_ngram_buckets(
            hash_page_tokens(pages), min_ngram_tokens, num_buckets
        )
        return build_partition_table(
            rows,
            _RANGE_ENTRIES_TYPE,
            run_counts.serialize_buckets_by_range(buckets, num_buckets, num_ranges),
        )

    def emit_ngrams(rows: pa.Table, merged_buckets: pa.Table) -> pa.Table:
        (_, pages, counted_flags), (num_buckets, num_ranges) = _deduplicate_pages(
            rows
        ), get_bucket_and_range_counts(rows)
        token_hashes = hash_page_tokens(pages)
        ngrams = run_counts.hash_ngrams(token_hashes, min_ngram_tokens)
        buckets = run_counts.compute_ngram_buckets(
            token_hashes, min_ngram_tokens, num_buckets
        )
        return build_partition_table(
            rows,
            _RANGE_ENTRIES_TYPE,
            run_counts.serialize_ngrams_by_range(
                ngrams,
                counted_flags,
                buckets,
                get_sorted_entries(merged_buckets),
                num_ranges,
            ),
        )

    def compute_stats(rows: pa.Table, merged_ngrams: pa.Table) -> pa.Table:
        _, pages, counted_flags = _deduplicate_pages(rows)
        frequencies = _compute_block_frequencies(
            pages, min_ngram_tokens, get_sorted_entries(merged_ngrams)
        )
        slot_totals = [
            (slot, *sums)
            for slot, sums in _compute_slot_totals(
                pages, frequencies, counted_flags
            ).items()
        ]
        packed_frequencies = run_counts.packed(
            np.fromiter(chain.from_iterable(frequencies), np.int64)
        )
        return build_partition_table(
            rows,
            _PARTITION_STATS_TYPE,
            [(packed_frequencies, sum(counted_flags), slot_totals)],
        )

    def merge_across_partitions(
        entries_df: DataFrame, merge_fn: Callable[[list[bytes]], list[bytes]]
    ) -> GroupedData:
        def merge_range(range_rows: pa.Table) -> pa.Table:
            merged_entries = pa.array(
                merge_fn(range_rows["entries"].to_pylist()), pa.binary()
            )
            return range_rows.drop_columns("entries").append_column(
                "entries", merged_entries
            )

        return (
            entries_df.groupBy("host", "range")
            .applyInArrow(merge_range, entries_df.schema)
            .groupBy(*_PARTITION_FIELDS)
        )

    buckets_df = grouped_pages.applyInArrow(
        emit_buckets, from_arrow_type(_RANGE_ENTRIES_TYPE)
    )
    ngrams_df = grouped_pages.cogroup(
        merge_across_partitions(buckets_df, run_counts.merged_marks)
    ).applyInArrow(emit_ngrams, from_arrow_type(_RANGE_ENTRIES_TYPE))
    stats_df = grouped_pages.cogroup(
        merge_across_partitions(ngrams_df, run_counts.merged_runs)
    ).applyInArrow(compute_stats, from_arrow_type(_PARTITION_STATS_TYPE))
    # The identity UDF blocks column pruning, so all consumers reuse this shuffle and the stats are computed only once.
    return stats_df.repartition(*_PARTITION_FIELDS).mapInArrow(
        lambda batches: batches, stats_df.schema
    )


def _with_host_totals(stats_df: DataFrame) -> DataFrame:
    """Return each partition's ``reaches``, host-wide distinct ``pages`` count and ``factors`` for repetitive slots."""
    # Both windows hold at most one narrow row per partition.
    slot_window = Window.partitionBy("host", "slot")
    host_window = Window.partitionBy("host")
    partition_cols = list(_PARTITION_FIELDS)
    slot_sums = {
        name: F.sum(name).over(slot_window).cast("double")
        for name in ("as_content", "words", "original")
    }
    slots_df = stats_df.select(
        *partition_cols, "pages", F.inline_outer("slots")
    ).withColumns(slot_sums)
    partitions_df = slots_df.groupBy(partition_cols).agg(
        F.max("pages").alias("pages"), F.max(F.struct(*slot_sums)).alias("content")
    )
    host_totals_df = partitions_df.withColumns(
        {
            "pages": F.sum("pages").over(host_window),
            "content": F.max("content").over(host_window),
        }
    )
    factor = _repetition_factor(
        *map(F.col, ("words", "original", "content.words", "content.original"))
    )
    # Factors below both thresholds cannot affect the result, so drop them.
    factor_entry = F.when(
        factor >= min(TEMPLATE_FACTOR, ARTICLE_TEMPLATE_FACTOR),
        F.struct("slot", factor),
    )
    factor_map = F.map_from_entries(F.collect_list(factor_entry)).alias("factors")
    factors_df = (
        slots_df.drop("pages")
        .join(host_totals_df, partition_cols)
        .groupBy(*partition_cols, "pages")
        .agg(factor_map)
    )
    return stats_df.select(*partition_cols, "reaches").join(factors_df, partition_cols)


def _compute_block_frequencies(
    pages: Sequence[_Page], min_ngram_tokens: int, ngram_totals: Sequence[bytes] = ()
) -> list[list[int]]:
    """Return each block's page frequency, given distinct pages. ``ngram_totals`` counts cross-partition n-grams."""
    token_ids, vocabulary = run_counts.dictionary_encode_tokens(
        [page.stream for page in pages]
    )
    page_counts = count_pages_sharing_ngrams(token_ids, min_ngram_tokens)
    if ngram_totals:
        ngram_hashes = run_counts.hash_ngrams(
            run_counts.hash_tokens(token_ids, vocabulary), min_ngram_tokens
        )
        page_counts = run_counts.merge_cross_partition_counts(
            page_counts, ngram_hashes, ngram_totals, min_ngram_tokens
        )
    return [
        [_block_frequency(block, counts) for block in page.blocks]
        for page, counts in zip(pages, page_counts)
    ]


def _extract_page_text(
    page: _Page, reaches: Sequence[int], slot_factors: dict[int, float], pages: int
) -> tuple[str, int, int]:
    factors = {
        slot: slot_factors.get(path_hash, 0.0)
        for slot, path_hash in enumerate(page.paths())
    }
    non_template_blocks = _remove_template_blocks(page.blocks, reaches, factors, pages)
    article_blocks = _select_article_blocks(
        non_template_blocks, {slot: parent for (parent, *_), slot in page.slots.items()}
    )
    tokens = page.stream.split("\n")
    text = "\n".join(
        " ".join(tokens[block.start : block.end]) for block in article_blocks
    )
    return (
        text,
        len(page.blocks) - len(non_template_blocks),
        len(non_template_blocks) - len(article_blocks),
    )


def _block_frequency(block: Block, page_counts: np.ndarray) -> int:
    """Return the number of pages that share three quarters of a block's words."""
    return sorted(page_counts[block.start : block.end].tolist())[len(block) // 4]


def _compute_slot_totals(
    pages: Sequence[_Page], reaches: Sequence[list[int]], counted: Iterable[bool]
) -> dict[int, list[int]]:
    """Sum total, original and non-boilerplate original words per slot over the ``counted`` pages.

    Original words are word counts divided by block frequency. Slots found only on uncounted pages get zero totals.
    """
    totals = defaultdict(lambda: [0, 0, 0])
    for page, block_frequencies, is_counted in zip(pages, reaches, counted):
        path_hashes = page.paths()
        for block, frequency in zip(page.blocks, block_frequencies):
            sums = totals[path_hashes[block.slot]]
            word_count = len(block) if is_counted else 0
            original_count = word_count * _WORD_COUNT_SCALE // frequency
            sums[0] += word_count
            sums[1] += original_count
            sums[2] += 0 if block.is_furniture else original_count
    return totals


def _compute_repetition_factors(totals: dict[int, list[int]]) -> dict[int, float]:
    """Return each slot's repetition relative to the content slot, which has the most non-boilerplate original words."""
    if not totals:
        return {}
    sums = {slot: tuple(map(float, counts)) for slot, counts in totals.items()}
    _, *content_totals = max(
        (as_content, words, original) for words, original, as_content in sums.values()
    )
    return {
        slot: _repetition_factor(words, original, *content_totals)
        for slot, (words, original, _) in sums.items()
    }


def _repetition_factor[T: (float, Column)](
    words: T, original: T, content_words: T, content_original: T
) -> T:
    return words * content_original / (original * content_words)


def _remove_template_blocks(
    blocks: Sequence[Block],
    reaches: Sequence[int],
    slot_factors: dict[int, float],
    pages: int,
) -> list[Block]:
    """Remove repeated blocks that appear on most pages or in a highly repetitive slot, such as rotating ads."""
    content_candidates = [
        (len(block) / frequency, frequency)
        for block, frequency in zip(blocks, reaches)
        if not block.is_furniture
    ]
    content_frequency = max(content_candidates, default=(0, 1))[1]

    def is_template(block: Block, frequency: int) -> bool:
        in_article = block.zone == ARTICLE
        min_share = ARTICLE_TEMPLATE_SHARE if in_article else TEMPLATE_SHARE
        min_factor = ARTICLE_TEMPLATE_FACTOR if in_article else TEMPLATE_FACTOR
        return frequency > 1 and (
            frequency >= max(min_share * pages, min_factor * content_frequency)
            or slot_factors[block.slot] >= min_factor
        )

    return [
        block
        for block, frequency in zip(blocks, reaches)
        if not is_template(block, frequency)
    ]


def _select_article_blocks(
    blocks: Sequence[Block], parents: dict[int, int]
) -> list[Block]:
    """Drop marked-up boilerplate, then narrow to the article or main zone if it has the title or most words left."""
    candidates = [block for block in blocks if not block.is_furniture]
    candidates = [
        block
        for block in candidates
        if not block.is_link or block.is_title or block.zone == ARTICLE
    ]
    for zone in (ARTICLE, MAIN):
        zone_blocks = [block for block in candidates if block.zone >= zone]
        has_title = any(block.is_title for block in zone_blocks)
        if has_title or 2 * sum(map(len, zone_blocks)) > sum(map(len, candidates)):
            candidates = (
                zone_blocks
                if has_title
                else [
                    block
                    for block in candidates
                    if block.zone >= zone or block.is_title
                ]
            )
            if zone == ARTICLE:
                return candidates
    return _select_blocks_around_title(candidates, parents)


def _select_blocks_around_title(
    blocks: list[Block], parents: dict[int, int]
) -> list[Block]:
    """Infer an unmarked article as the lowest common ancestor of the title and the slot with the most words."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.slot] += 0 if block.is_title else len(block)
    title_slots = [block.slot for block in blocks if block.is_title]
    if not title_slots or not word_counts.total():
        return blocks

    def find_common_ancestor(left: int, right: int) -> int:
        # A slot's ID is always greater than those of its ancestors.
        while left != right:
            left, right = min(left, right), parents[max(left, right)]
        return left

    container = reduce(
        find_common_ancestor, title_slots, max(word_counts, key=word_counts.get)
    )
    article_slots = {
        slot
        for slot in word_counts
        if find_common_ancestor(slot, container) == container
    }
    return [block for block in blocks if block.slot in article_slots]
