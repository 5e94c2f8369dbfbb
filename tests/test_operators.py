"""Test the operators against plain Python references, covering both the regular and hot-key code paths."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.operators.frames import repeat_rows
from almoner.operators.graph import connected_components, page_rank
from almoner.operators.ordering import (
    max_before,
    rank,
    with_global_row_number,
    sum_before,
)
from almoner.operators.set_similarity import find_similar_sets
from almoner.operators.skew import (
    HOT_KEY_ROWS,
    many_to_many_join,
    find_hot_keys,
    lookup_join,
)
from almoner.operators.spelling import link_similar_texts
from tests import brute_force
from tests.support import LARGE_SCALE_CONF, settings, sorted_tuples


def create_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    ).repartition(5)


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    keys = [1] * 6 + [None] * 4 + list(range(2, 10))
    return [
        (row_id, rng.choice(keys), rng.choice([None, 0, 0, 0, rng.randint(-9, 9)]))
        for row_id in range(400)
    ]


@pytest.fixture
def a_third_on_one_key(spark):
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS: "500"},
    ):
        yield spark.range(0, 60_000, numPartitions=32).withColumn(
            "key", F.expr("if(id % 3 = 0, -1, id)")
        )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, any_size, skewed_rows, how):
    df = create_df(spark, skewed_rows, "id", "key", "value")
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (77, "e")], "key", "label"
    )
    assert sorted_tuples(lookup_join(df, lookup_df, "key", how)) == sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_join_type_unsafe_for_salting(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_many_to_many_join_matches_native_join(spark, any_size, skewed_rows):
    left = create_df(spark, skewed_rows + skewed_rows[:50], "id", "key", "value")
    right = create_df(spark, skewed_rows[:90], "other_id", "key", "other_value")
    assert sorted_tuples(many_to_many_join(left, right, "key")) == sorted_tuples(
        left.join(right, "key")
    )


def test_find_hot_keys_detects_single_hot_key(a_third_on_one_key):
    assert len(find_hot_keys(a_third_on_one_key, "key")) == 1


def test_lookup_join_reduces_skew_with_aggregated_lookup(a_third_on_one_key):
    counts_df = a_third_on_one_key.groupBy("key").count()
    assert max_partition_fraction(a_third_on_one_key.join(counts_df, "key")) > 0.33
    assert (
        max_partition_fraction(lookup_join(a_third_on_one_key, counts_df, "key")) < 0.17
    )


def test_many_to_many_join_reduces_skew_with_hot_key_on_both_sides(a_third_on_one_key):
    small_df = a_third_on_one_key.where("id < 90").toDF("other_id", "key")
    assert (
        max_partition_fraction(many_to_many_join(a_third_on_one_key, small_df, "key"))
        < 0.25
    )


def test_sum_before_distributes_hot_key_across_partitions(a_third_on_one_key):
    totals_df = sum_before(a_third_on_one_key, ["key"], ["id"], before=F.lit(1))
    assert max_partition_fraction(totals_df.where("before >= 0")) < 0.17


def test_sum_before_and_max_before_aggregate_preceding_rows(
    spark, any_size, skewed_rows
):
    df = create_df(spark, skewed_rows, "id", "key", "value")
    preceding = {
        row_id: [
            value
            for other_id, other_key, value in skewed_rows
            if other_key == key and other_id > row_id and value is not None
        ]
        for row_id, key, _ in skewed_rows
    }
    for operator, aggregate in (
        (sum_before, sum),
        (max_before, lambda values: max(values, default=None)),
    ):
        result_df = operator(df, ["key"], [F.desc("id")], result=F.col("value"))
        assert sorted_tuples(result_df, "id", "result") == [
            (row_id, aggregate(values)) for row_id, values in preceding.items()
        ]


@pytest.mark.parametrize("descending", [False, True])
def test_rank_gives_ties_equal_rank_and_sorts_nulls_first(
    spark, any_size, skewed_rows, descending
):
    def sort_key(value):
        return -99 if value is None else -value if descending else value

    ranked_df = rank(
        create_df(spark, skewed_rows, "id", "key", "value"),
        ["key"],
        "value",
        "rank",
        descending,
    )
    assert sorted_tuples(ranked_df, "id", "rank") == [
        (
            row_id,
            1
            + sum(
                other_key == key and sort_key(other_value) < sort_key(value)
                for _, other_key, other_value in skewed_rows
            ),
        )
        for row_id, key, value in skewed_rows
    ]


def test_global_row_number_skips_excluded_rows_without_gaps(
    spark, any_size, skewed_rows
):
    numbered_df = with_global_row_number(
        create_df(spark, skewed_rows, "id", "key", "value"),
        ["id"],
        "serial",
        F.col("value") >= 0,
    )
    included_ids = [
        row_id for row_id, _, value in skewed_rows if value is not None and value >= 0
    ]
    expected = [
        (row_id, included_ids.index(row_id) + 1 if row_id in included_ids else None)
        for row_id, _, _ in skewed_rows
    ]
    assert sorted_tuples(numbered_df, "id", "serial") == expected


def test_results_are_deterministic_after_executor_data_loss(
    spark, as_if_large, skewed_rows
):
    df = create_df(spark, skewed_rows, "id", "key", "value")
    numbered_df = with_global_row_number(
        rank(df, ["key"], "value", "rank"), ["id"], "serial"
    )
    result_df = lookup_join(numbered_df, df.groupBy("key").count(), "key", "left")
    expected = result_df.collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert Counter(result_df.collect()) == Counter(expected)


def test_repeat_rows_across_blocks(spark):
    repeated_df = repeat_rows(
        create_df(spark, [(0,), (1,), (9000,), (None,)], "times"), "times", "index"
    )
    assert sorted_tuples(repeated_df) == [(1, 0)] + [
        (9000, index) for index in range(9000)
    ]


def test_connected_components_handles_long_chain_star_and_cycles(spark, any_size):
    chain = random.Random(0).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2040)),
        (3000, 3000),
        (-1, -2),
        (-2, -1),
    ]
    node_labels = sorted_tuples(
        connected_components(create_df(spark, edges, "source", "target"))
    )
    components = {
        frozenset(node for node, label in node_labels if label == component)
        for _, component in node_labels
    }
    assert components == {
        frozenset(chain),
        frozenset(range(2000, 2040)),
        frozenset({-1, -2}),
    }
    assert len(node_labels) == 102


def test_page_rank_handles_dangling_and_isolated_nodes(spark, any_size):
    weights = Counter(
        {(1, 2): 3, (1, 3): 1, (1, 4): 2, (1, 6): 1, (2, 1): 1, (3, 4): 5}
    )
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source",
        "target",
        "weight",
    )
    scores = dict(
        sorted_tuples(
            page_rank(
                spark.range(1, 7).toDF("node"), edges_df, iterations=7, damping=0.85
            )
        )
    )
    assert scores == pytest.approx(
        brute_force.page_rank(range(1, 7), weights, 7), rel=1e-12
    )


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(3, 10), 5), (Fraction(1, 2), 1)]
)
def test_find_similar_sets_matches_brute_force(
    spark, any_size, threshold, min_shared, monkeypatch
):
    monkeypatch.setattr("almoner.operators.set_similarity._RARE_SETS", 12)
    rng = random.Random(0)
    member_pools = [range(start, start + 25) for start in (0, 15, 30)]
    sets = [
        {0, *rng.sample(member_pools[set_id % 3], rng.randint(0, 18))}
        for set_id in range(70)
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    memberships_df = create_df(spark, rows, "set_id", "member")
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(min_shared, threshold * len(set_a | set_b))
    ]
    assert (
        expected
        and sorted_tuples(find_similar_sets(memberships_df, threshold, min_shared))
        == expected
    )


def test_link_similar_texts_handles_large_block(spark, any_size):
    rng = random.Random(0)
    large_block = {
        "".join(rng.choices("abcdé🌱", k=rng.randint(1, 9))) for _ in range(170)
    }
    large_block |= {"x" * length for length in (16, 18, 20, 23)} | {
        "y" * 300,
        "y" * 150 + "zz" + "y" * 149,
    }
    texts = list(
        enumerate(
            [("crowd", text) for text in sorted(large_block)]
            + [("few", "abc"), ("few", "a"), ("one", "ab")]
        )
    )
    similar_pairs = {
        (a, b)
        for (a, (block_a, text_a)), (b, (block_b, text_b)) in combinations(texts, 2)
        if block_a == block_b and brute_force.edit_distance(text_a, text_b) <= 2
    }
    edges = sorted_tuples(
        link_similar_texts(
            create_df(
                spark, [(node, *text) for node, text in texts], "node", "block", "text"
            )
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert brute_force.groups(range(len(texts)), edges) == brute_force.groups(
        range(len(texts)), similar_pairs
    )
