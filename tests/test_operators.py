"""Compare the distributed operators with simple single-node reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import checks, components, ordering, skew
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cube import exact_cube
from tallyhouse.operators.joins import join_as_of
from tallyhouse.operators.profiling import profile_domain
from tests.support import count_rows_by_value, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark, chance):
    """Return a DataFrame where a third of the rows are identical and another third have a null key."""
    rows = [("hot", 5)] * 300 + [
        (None, chance.choice([None, *range(50)])) for _ in range(300)
    ]
    rows += [(f"k{chance.randrange(80)}", chance.randrange(9)) for _ in range(300)]
    return create_df(spark, rows, "key STRING, value INT").repartition(6)


@pytest.mark.parametrize("partitions", [1, 13])
def test_global_row_numbers_are_consecutive_and_ordered(skewed, partitions):
    numbered_df = ordering.add_global_row_number(
        skewed.repartition(partitions), ["key", F.desc("value")], "n"
    )
    expected_row_number = F.row_number().over(Window.orderBy("key", F.desc("value")))
    assert count_rows_by_value(numbered_df) == count_rows_by_value(
        skewed.withColumn("n", expected_row_number)
    )


def test_global_row_number_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select((F.col("id") * 0).alias("value"))
    numbered_df = ordering.add_global_row_number(duplicates_df, ["value"], "n")
    assert sorted(n for _, n in collect_rows(numbered_df)) == list(range(1, 8001))
    assert len(numbered_df.inputFiles()) > 4


def test_running_share(spark, chance):
    rows = [(key, chance.randint(1, 20)) for key in range(500)]
    df = create_df(spark, rows, "key INT, value BIGINT")
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(value for _, value in rows))
    expected = [
        (*row, i + 1, running_totals[i], running_totals[i] / running_totals[-1])
        for i, row in enumerate(rows)
    ]
    assert count_rows_by_value(
        ordering.running_share(df, [F.desc("value"), "key"], "value")
    ) == count_rows_by_value(expected)


def test_split_hot_groups_isolates_hot_keys(skewed):
    regular_df, hot_df = ordering.split_hot_groups(skewed, ["key"], hot_rows=100)
    assert count_rows_by_value(hot_df.select("key")) == {("hot",): 300, (None,): 300}
    assert count_rows_by_value(regular_df) + count_rows_by_value(
        hot_df
    ) == count_rows_by_value(skewed)


def test_group_row_number_and_lead_match_window_functions_on_hot_keys(skewed):
    window = Window.partitionBy("key").orderBy("value")
    numbered_df = ordering.add_group_row_number(
        skewed, ["key"], ["value"], "n", hot_rows=100
    )
    assert count_rows_by_value(numbered_df) == count_rows_by_value(
        skewed.withColumn("n", F.row_number().over(window))
    )
    lead_df = ordering.add_group_lead(
        skewed, ["key"], ["value"], "value", "next", hot_rows=100
    )
    assert count_rows_by_value(lead_df) == count_rows_by_value(
        skewed.withColumn("next", F.lead("value").over(window))
    )


def test_explode_sequence_handles_long_sequences(spark):
    lengths = [1, 3, 100_000, 250_001]
    exploded_df = ordering.explode_sequence(
        create_df(spark, zip(lengths), "last BIGINT"), "last", "n", spread=True
    )
    totals_df = exploded_df.groupBy("last").agg(F.count_distinct("n"), F.sum("n"))
    assert count_rows_by_value(totals_df) == count_rows_by_value(
        (length, length, length * (length + 1) // 2) for length in lengths
    )


def create_skewed_df(spark, num_rows: int, value_col: str):
    """Create a DataFrame where a third of the rows have the key 'hot' and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    return spark.range(0, num_rows, 1, 16).select(
        key.alias("key"), row_id.alias(value_col)
    )


def assert_equal_and_balanced(actual_df, expected_df):
    assert count_rows_by_value(actual_df) == count_rows_by_value(expected_df)
    partition_sizes = count_rows_by_value(actual_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


@pytest.fixture
def few_rows(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("absent", 4),
        *((str(n), n) for n in range(900)),
    ]
    return create_df(spark, rows, "key STRING, few INT")


def test_look_up_balances_hot_and_null_keys(spark, few_rows):
    large_df = create_skewed_df(spark, 30_000, "many")
    joined_df = skew.look_up(large_df, {"key": few_rows})
    assert_equal_and_balanced(joined_df, large_df.join(few_rows, "key", "left"))


def test_left_join_skewed_right_balances_hot_keys(spark, few_rows):
    large_df = create_skewed_df(spark, 30_000, "many")
    joined_df = skew.left_join_skewed_right(few_rows, large_df, "key")
    assert_equal_and_balanced(joined_df, few_rows.join(large_df, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_salted_balances_hot_composite_key_with_mismatched_types(
    spark, few_rows, how
):
    large_df = create_skewed_df(spark, 30_000, "many").withColumn(
        "kind", (F.col("many") % 3 > 0).cast("bigint")
    )
    small_df = few_rows.withColumn("kind", (F.col("key") != "hot").cast("int"))
    joined_df = skew.join_salted(large_df, small_df, ["key", "kind"], how)
    assert_equal_and_balanced(
        joined_df,
        large_df.join(small_df, ["key", "kind"], how).select(joined_df.columns),
    )


def test_join_as_of_balances_hot_key_events(spark, few_rows):
    events_df = create_skewed_df(spark, 30_000, "day")
    states_df = create_df(
        spark, [("hot", 10, 1), ("hot", 20_000, 2)], "key STRING, day BIGINT, cost INT"
    )
    is_hot, day = F.col("key") == "hot", F.col("day")
    expected_cost = F.when(is_hot & (day >= 20_000), 2).when(is_hot & (day >= 10), 1)
    assert_equal_and_balanced(
        join_as_of(events_df, states_df, "key", "day"),
        events_df.withColumn("cost", expected_cost),
    )


def test_connected_components_avoids_skew_on_large_star_graph(
    spark, few_rows, monkeypatch
):
    max_partition_shares = []

    def look_up_spy(df, tables):
        joined_df = skew.look_up(df, tables)
        partition_sizes = count_rows_by_value(joined_df.select(F.spark_partition_id()))
        max_partition_shares.append(
            max(partition_sizes.values()) / partition_sizes.total()
        )
        return joined_df

    monkeypatch.setattr(components, "look_up", look_up_spy)
    edges_df = spark.range(1, 30_001).select("id", (F.col("id") * 0).alias("centre"))
    assert count_rows_by_value(connected_components(edges_df).select("component")) == {
        (0,): 30_000
    }
    assert max_partition_shares and max(max_partition_shares) < 0.5


def test_fits_broadcast_respects_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**6))


def test_join_as_of_uses_latest_state_on_or_before_event_date(spark):
    events = [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 9), (None, 9)]
    states = [
        ("a", 2, 10),
        ("a", 5, None),
        ("a", None, 30),
        (None, 1, 40),
        ("c", 1, 50),
    ]
    joined_df = join_as_of(
        create_df(spark, events, "key STRING, day INT"),
        create_df(spark, states, "key STRING, day INT, cost INT"),
        "key",
        "day",
    )
    expected_costs = [None, 10, 10, None, None, None]
    assert count_rows_by_value(joined_df) == count_rows_by_value(
        (*event, cost) for event, cost in zip(events, expected_costs)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, chance, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    edges = [*pairwise(range(300)), *pairwise(chance.sample(range(1000, 1300), 300))]
    edges += [(2999, leaf) for leaf in range(2000, 2300)] + [
        (5, 5),
        (7, 6),
        (9000, 9000),
    ]
    edges += [
        (chance.randrange(3000, 3400), chance.randrange(3000, 3400)) for _ in range(250)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert count_rows_by_value(
        connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
    ) == count_rows_by_value(expected)


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 1000), (3, 4), (1, 4), (5, 10)]
)
def test_frequent_pairs_match_brute_force(spark, chance, min_baskets, tile_size):
    sizes = [chance.randint(1, 7) for _ in range(60)] + [15, 25, 25, 40]
    baskets = [sorted(chance.sample(range(40), size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(
        spark, [*rows, *rows[:20], (None, 1), (999, None)], "basket INT, item INT"
    )
    assert count_rows_by_value(
        find_frequent_pairs(basket_items_df, min_baskets, tile_size)
    ) == count_rows_by_value(expected)


def test_frequent_pairs_count_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(200_000).select(
        F.col("id") % 2, F.floor(F.col("id") / 2)
    )
    small_baskets_df = create_df(
        spark, [(7, 10), (7, 20), (8, 10)], "basket BIGINT, item BIGINT"
    )
    assert collect_rows(
        find_frequent_pairs(large_baskets_df.union(small_baskets_df), 3)
    ) == [(10, 20, 3, 4, 3, 1.0)]


@pytest.mark.parametrize("dimensions", ["a", "abc", "abcd"])
def test_exact_cube_matches_builtin_cube(spark, chance, dimensions):
    dimension_values = [None, 1, 2]
    measure_values = [None, *range(25)]
    rows = [
        (*chance.choices(dimension_values, k=4), *chance.choices(measure_values, k=3))
        for _ in range(300)
    ]
    df = create_df(spark, rows, ", ".join(f"{name} INT" for name in "abcdxyz"))
    cube_df = exact_cube(
        df, list(dimensions), {"sum_z": "z"}, {"xs": "x", "ys": "y"}, "level"
    )
    expected_df = df.cube(*dimensions).agg(
        F.grouping_id().alias("level"),
        F.sum("z").alias("sum_z"),
        F.count_distinct("x").alias("xs"),
        F.count_distinct("y").alias("ys"),
    )
    assert count_rows_by_value(cube_df) == count_rows_by_value(
        expected_df.select(cube_df.columns)
    )


def test_null_reference_key_suppresses_violations_only_when_null_aware(spark):
    df = create_df(spark, zip(["known", "unknown", None]), "code STRING")
    reference_df = create_df(spark, zip(["known", "known", None]), "id STRING")
    assert collect_rows(
        checks.check_referential_integrity(df, "code", reference_df)
    ) == [("unknown",)]
    assert (
        collect_rows(
            checks.check_referential_integrity(
                df, "code", reference_df, null_aware=True
            )
        )
        == []
    )


def test_check_whitespace_filters_by_side(spark):
    df = create_df(
        spark, [(" a", "b"), ("a", "b "), ("\ta", None)], "x STRING, y STRING"
    )
    assert collect_rows(checks.check_whitespace(df, "xy", side="leading")) == [
        (" a", "b")
    ]
    assert collect_rows(checks.check_whitespace(df, "xy")) == [(" a", "b"), ("a", "b ")]
    with pytest.raises(ValueError, match="side"):
        checks.check_whitespace(df, "xy", side="left")


def test_composite_keys_are_checked_and_profiled(spark):
    df = create_df(spark, [(1, 1), (1, 1), (1, 2), (2, None)], "a INT, b INT")
    assert count_rows_by_value(
        checks.check_primary_key(df, ["a", "b"])
    ) == count_rows_by_value([(1, 1, 2), (2, None, 1)])
    assert count_rows_by_value(profile_domain(df, ["a", "b"])) == count_rows_by_value(
        [(1, 1, 2), (1, 2, 1), (2, None, 1)]
    )
