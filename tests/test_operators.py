"""Tests for the DataFrame operators, checked against pure Python reference implementations."""

import random
import time
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, concat, spark_partition_id

from stockwire.operators.components import connected_components
from stockwire.operators.concurrency import run_concurrently
from stockwire.operators.cooccurrence import find_frequent_pairs
from stockwire.operators.lookups import BROADCAST_LIMIT_KEY, broadcast_if_small
from stockwire.operators.numbering import with_row_number
from stockwire.operators.running import HOT_GROUP_ROWS_KEY, SkewAwareWindow
from stockwire.operators.staging import (
    CHECKPOINT_DIR_KEY,
    scratch_scope,
    stage,
    stage_parts,
    stage_result,
)
from stockwire.session import override_conf
from tests.support import CLUSTER_LIKE_CONF, collect_sorted


@pytest.fixture
def skewed(spark):
    """Yield (key, at, value) rows as a sorted list and a DataFrame. About half have key 0."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            sort_key,
            rng.choice([None, *range(-9, 10)]),
        )
        for sort_key in rng.sample(range(10**6), 12_000)
    ]
    with override_conf(spark, CLUSTER_LIKE_CONF):
        yield sorted(rows), spark.createDataFrame(rows, "key int, at int, value int")


def group_values_by_key(rows):
    return {
        key: [row[2] for row in group]
        for key, group in groupby(rows, lambda row: row[0])
    }


def test_row_numbers_are_contiguous_per_key(skewed):
    rows, df = skewed
    numbered_rows = collect_sorted(
        with_row_number(df, ["key"], ["at"], "place"), "key", "at", "place"
    )
    expected = [
        i + 1
        for values in group_values_by_key(rows).values()
        for i in range(len(values))
    ]
    assert [row_number for *_, row_number in numbered_rows] == expected


def test_duplicate_rows_get_consecutive_row_numbers(spark, as_on_a_cluster):
    duplicates_df = spark.range(50).selectExpr("1 AS key", "id % 2 AS at")
    numbered_df = with_row_number(duplicates_df, ["key"], ["at"], "place")
    assert collect_sorted(numbered_df, "at", "place") == [
        (i // 25, i + 1) for i in range(50)
    ]


def test_row_numbers_for_ties_are_stable_after_shuffle_output_loss(spark, skewed):
    _, df = skewed
    numbered_df = with_row_number(df.repartition(3), ["key"], ["value"], "place")
    expected = collect_sorted(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(numbered_df) == expected
    assert numbered_df.inputFiles()


def test_hot_key_is_split_across_slices(skewed):
    _, df = skewed
    hot_key_df = SkewAwareWindow(["key"], ["at"]).slice(df).where("key = 0")
    slice_sizes = [
        size
        for (size,) in collect_sorted(hot_key_df.groupBy("_slice").count(), "count")
    ]
    assert max(slice_sizes) < 0.4 * sum(slice_sizes)


@pytest.mark.parametrize(("fold", "plain"), [(F.sum, sum), (F.min, min), (F.max, max)])
def test_running_aggregates_accumulate_across_slices(skewed, fold, plain):
    def aggregate_non_null(*operands):
        non_null_values = [value for value in operands if value is not None]
        return plain(non_null_values) if non_null_values else None

    rows, df = skewed
    window = SkewAwareWindow(["key"], ["at"])
    result_df = window.running(window.slice(df), so_far=(fold, col("value")))
    groups = group_values_by_key(rows).values()
    expected = [
        value for values in groups for value in accumulate(values, aggregate_non_null)
    ]
    assert [
        running_value
        for *_, running_value in collect_sorted(result_df, "key", "at", "so_far")
    ] == expected


@pytest.mark.parametrize("hot_rows", ["3", "1000000"])
def test_reduce_preserves_order_across_blocks_and_slices(spark, skewed, hot_rows):
    rows, df = skewed
    window = SkewAwareWindow(["key"], ["at"])
    with override_conf(spark, {HOT_GROUP_ROWS_KEY: hot_rows}):
        sliced_df = window.slice(df.withColumn("values", array("value")))
    reduced_df = window.reduce(
        sliced_df, "values", lambda left, right: concat(left, right)
    )
    assert dict(collect_sorted(reduced_df)) == group_values_by_key(rows)


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1500)]
    pair = [(7000, 7001), (7001, 7000)]
    edges_df = spark.createDataFrame(chain + star + pair, "node int, other int")
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        list(range(201)),
        list(range(1000, 1500)),
        [7000, 7001],
    ]


@pytest.mark.parametrize("least", [1, 3])
def test_pair_counts_are_exact_for_baskets_of_any_size(spark, least):
    rng = random.Random(2)
    basket_sizes = [
        150,
        120,
        120,
        90,
        40,
        33,
        32,
        *(rng.randint(1, 6) for _ in range(200)),
    ]
    baskets = [sorted(rng.sample(range(160), size)) for size in basket_sizes]
    rows = [
        ("shop", basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    basket_items_df = stage(
        spark.createDataFrame(rows, "scope string, basket int, item int")
    )
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    actual = collect_sorted(
        find_frequent_pairs(basket_items_df, ["scope"], least),
        "item",
        "other",
        "baskets",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= least
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "0 AS scope", "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = spark.range(2).selectExpr(
        "0 AS scope", "2L AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(
        stage(large_baskets_df.union(small_basket_df)), ["scope"], 3
    )
    assert collect_sorted(pairs_df) == [(0, 0, 1, 3)]


def test_broadcast_hint_requires_known_size_within_limit(spark, capsys):
    def gets_broadcast_hint(df):
        broadcast_if_small(df).explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    staged_df = stage(spark.range(1000))
    assert gets_broadcast_hint(staged_df)
    assert not gets_broadcast_hint(
        spark.createDataFrame(staged_df.rdd, staged_df.schema)
    )
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "100"}):
        assert not gets_broadcast_hint(staged_df)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    unrelated_file = tmp_path / "someone else's"
    unrelated_file.touch()
    with override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_conf(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}), scratch_scope():
            (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
            assert all(str(tmp_path) in path for path in staged_df.inputFiles())
            assert staged_df.count() == 3
    assert list(Path(tmp_path).iterdir()) == [unrelated_file]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_stage_parts_cleans_up_shuffle_files_between_parts(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            name
            for name in disk_block_manager.getAllFiles().mkString("|").split("|")
            if "shuffle_" in name
        }

    def generate_parts():
        initial_files = list_shuffle_files()
        for start in (0, 50):
            yield spark.range(start, start + 50).repartition(3)
            deadline = time.monotonic() + 5
            while list_shuffle_files() - initial_files and time.monotonic() < deadline:
                time.sleep(0.05)
            assert not list_shuffle_files() - initial_files

    assert sorted(
        row.id for row in stage_parts(spark, generate_parts).collect()
    ) == list(range(100))


def test_small_table_is_staged_as_one_file_without_reducing_parallelism(spark):
    with override_conf(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "40"}
    ):
        df = (
            spark.range(2000).repartition("id").withColumn("task", spark_partition_id())
        )
        staged_dfs = (
            stage(df),
            stage_result(spark, lambda: df),
            stage_parts(spark, lambda: [df]),
        )
    for staged_df in staged_dfs:
        ids, partition_ids = zip(*staged_df.collect())
        assert sorted(ids) == list(range(2000))
        assert set(partition_ids) == set(range(40))
        assert len(staged_df.inputFiles()) == 1


@pytest.mark.parametrize(("count", "files"), [(1_200_000, 3), (2_400_000, 16)])
def test_staged_file_count_scales_with_input_size_up_to_one_per_task(
    spark, count, files
):
    with override_conf(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        staged_df = stage(spark.range(count, numPartitions=16))
    assert (staged_df.count(), len(staged_df.inputFiles())) == (count, files)
