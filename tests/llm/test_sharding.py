import math
import zlib
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from holdfast.llm import jobs, sharding
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, sorted_rows


@pytest.fixture(scope="module")
def skewed(table):
    """Return a skewed DataFrame in which a third of the rows have identical text and metadata."""
    rng = Random(0)
    sizes = [rng.randint(1, 200) for _ in range(2_000)]
    rows = [("x" * size, rng.choice("abc"), rng.choice("ssst"), size) for size in sizes]
    rows += [("y" * 150, "a", "s", 150)] * 1_000
    return table(DOCUMENT_COLUMNS, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_shards_meet_target_size_regardless_of_input_partitioning(skewed, as_if_large):
    tree = sharding.build_kd_tree(skewed, target_bytes=80_000)
    assigned = tree.assign(skewed).toPandas()
    shard_sizes = (assigned["n_chars"] + 1).groupby(assigned["shard"]).sum()
    assert list(shard_sizes.index) == list(range(5)) and tree.shards == math.ceil(
        shard_sizes.sum() / 80_000
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= 201
    assert (
        sharding.build_kd_tree(skewed.repartition(3), target_bytes=80_000).levels
        == tree.levels
    )


def test_nodes_split_at_weighted_median_of_widest_dimension(table):
    # Left of the root split, y spans its full range while x spans only a small part of its range. On the right, y is constant.
    left = [(0, 0, 1), (1, 9, 1), (2, 0, 1), (3, 9, 1), (4, 0, 1), (5, 9, 1)]
    right = [(50, 5, 5), (90, 5, 2), (100, 5, 2)]
    rows = [
        (doc_id, "." * size, x, date(2025, 1, 1 + y))
        for doc_id, (x, y, size) in enumerate(left + right)
    ]
    docs_df = table("doc_id long, text string, x double, y date", rows)
    tree = sharding.build_kd_tree(docs_df, shards=4, dimensions=["x", "y"])
    assert [row.shard for row in tree.assign(docs_df).orderBy("doc_id").collect()] == [
        0,
        1,
        0,
        1,
        0,
        1,
        2,
        3,
        3,
    ]


def test_assigns_shard_and_slot_to_every_edge_case_row(odd_docs):
    assigned_df = sharding.with_shard_positions(
        sharding.build_kd_tree(odd_docs, shards=3).assign(odd_docs)
    )
    assert assigned_df.columns == odd_docs.columns
    assert sorted_rows(assigned_df.drop("shard", "slot").collect()) == sorted_rows(
        odd_docs.drop("shard", "slot").collect()
    )
    actual = assigned_df.select("doc_id", "shard", "slot").toPandas()
    assert (
        set(actual["shard"]) <= {0, 1, 2}
        and actual.query("doc_id == 100")["shard"].nunique() == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard")["slot"]
    )


def test_handles_empty_input_and_fewer_documents_than_shards(spark, no_docs):
    assert sharding.with_shard_positions(
        sharding.build_kd_tree(no_docs).assign(no_docs)
    ).isEmpty()
    two_docs_df = documents(spark, ["one", "two"])
    assert (
        len(
            {
                row.shard
                for row in sharding.build_kd_tree(two_docs_df, shards=4)
                .assign(two_docs_df)
                .collect()
            }
        )
        == 2
    )
    with pytest.raises(ValueError, match="positive"):
        sharding.build_kd_tree(two_docs_df, shards=0)


def test_writes_one_file_per_shard_in_slot_order(skewed, tmp_path):
    tree = sharding.build_kd_tree(skewed, shards=2)
    sharding.write_shards(skewed, tree, f"{tmp_path}/shards")
    assigned = (
        sharding.with_shard_positions(tree.assign(skewed))
        .toPandas()
        .sort_values("slot")
    )
    for shard, expected in assigned.groupby("shard")["doc_id"]:
        (shard_file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        assert pq.read_table(shard_file)["doc_id"].to_pylist() == expected.tolist()


def test_shard_layout_job_assigns_every_document_to_balanced_shards(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_corpus(spark, small_dir).collect()
    }
    layout = jobs.shard_layout(spark, small_dir).toPandas().sort_values("doc_id")
    expected = [
        [doc_id, len(text) + 1, zlib.crc32(text)]
        for doc_id, text in sorted(texts.items())
    ]
    assert layout[["doc_id", "size", "text_crc32"]].values.tolist() == expected
    shard_sizes = layout.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= layout["size"].max()
    )
