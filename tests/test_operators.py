"""Tests for the generic operators against brute-force results on small inputs with edge cases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.operators import ordering, records, statistics
from reelwright.operators.columns import fill_sentinel_from
from reelwright.operators.components import connected_components
from reelwright.operators.counts import find_heavy_hitters
from reelwright.operators.dedup import (
    dedup_keep_first,
    dedup_keep_last,
    keep_latest_version,
)
from reelwright.operators.profile import profile_field_sparsity, sparse_fields
from reelwright.scratch import create_small_dataframe
from tests.support import assert_same_rows, collect_rows


def parsed(spark, *json_strings):
    return records.parse_records(
        create_small_dataframe(spark, enumerate(json_strings), "no int, record string")
    )


def test_dedup_preserves_null_keys_and_values(spark):
    rows = [("a", 0, None), (None, 1, "x"), ("a", 2, "y"), (None, 3, None)]
    df = create_small_dataframe(
        spark, rows, "key string, no int, value string"
    ).repartition(3)
    assert_same_rows(dedup_keep_first(df, ["key"], ["no"]), rows[:2])
    assert_same_rows(dedup_keep_last(df, ["key"], ["no"]), rows[2:])


def test_keep_latest_version_retains_ties(spark):
    rows = [("a", None), ("a", 1), ("a", 2), ("a", 2), ("b", None), ("b", None)]
    df = create_small_dataframe(spark, rows, "key string, version int")
    assert_same_rows(keep_latest_version(df, ["key"], "version"), rows[2:])


def test_fill_sentinel_fills_nulls_only_when_requested(spark):
    df = create_small_dataframe(
        spark, [(5, 9), (0, 9), (0, None), (None, 9)], "a int, b int"
    )
    assert collect_rows(fill_sentinel_from(df, {"a": "b"})) == [
        (5,),
        (9,),
        (None,),
        (None,),
    ]
    assert collect_rows(fill_sentinel_from(df, {"a": "b"}, nulls_too=True))[-1] == (9,)


def test_constant_column_detection_treats_null_as_a_value(spark):
    df = create_small_dataframe(
        spark, [("x", "x", None), ("x", None, None)], "a string, `b.1` string, c int"
    )
    assert profile_field_sparsity(df)[0].columns == ["b.1"]


def test_field_exactly_at_threshold_is_sparse(spark):
    df = parsed(
        spark, '{"a": "", "b": 1, "c": null}', '{"a": [], "b": null}', *["{}"] * 8
    )
    expected = [("a", 10, 8, True), ("b", 10, 9, False), ("c", 10, 10, False)]
    assert_same_rows(sparse_fields(records.normalize_json_nulls(df), 10, 90), expected)


def test_first_alias_takes_precedence_even_when_null(spark):
    df = parsed(
        spark,
        '{"x": 1, "low": 2, "high": null, "Name": 3}',
        '{"Name": 3}',
        '{"name": 4}',
    )
    merged_df = records.merge_key_aliases(df, {"Name": ["high", "low"]}).select(
        F.to_json("fields")
    )
    assert collect_rows(merged_df) == [
        ('{"x":1,"Name":null}',),
        ('{"Name":3}',),
        ('{"name":4}',),
    ]


def test_pivot_round_trip_preserves_colliding_keys_and_value_types(spark):
    df = parsed(
        spark,
        '{"A b": ["1"], "a-b": "1", "no": {}, "": 2, "gone": null}',
        '{"a_b_2": 3}',
    )
    column_names = records.build_column_names(
        records.list_keys_by_frequency(df), reserved=["no"]
    )
    wide_df = records.pivot_records(
        records.normalize_json_nulls(df), column_names, ["no"]
    )
    long_df = records.unpivot_fields(wide_df, column_names, ["no"])
    expected = {"A b": '["1"]', "a-b": '"1"', "no": "{}", "": "2", "a_b_2": "3"}
    assert_same_rows(long_df.select("field", F.to_json("cell")), expected.items())


@pytest.fixture(scope="module")
def positions():
    rng = random.Random(3)
    samples = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(8)
    }
    return sorted(samples | {-(2**63), 2**63 - 1})


def test_ordering_operators_handle_full_bigint_range(spark, positions):
    df = create_small_dataframe(
        spark, [(p,) for p in positions], "position bigint"
    ).repartition(5)
    indexed_rows = [(position, i) for i, position in enumerate(positions)]
    assert_same_rows(ordering.with_row_index(df, "position"), indexed_rows)
    assert_same_rows(
        ordering.slice_rows(df, "position", 100, 300), indexed_rows[100:300]
    )
    assert_same_rows(ordering.slice_rows(df, "position", 10**6, 10**8), [])
    prefix_sum_df = ordering.with_exclusive_prefix_sum(
        df, "position", F.pmod("position", 7), "before"
    )
    expected_sums = accumulate((position % 7 for position in positions), initial=0)
    assert_same_rows(prefix_sum_df, zip(positions, expected_sums, strict=False))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(0, 10_000, 1, num_partitions)
        return set(collect_rows(ordering.sample_rows(df, "id", 400, seed)))

    assert (
        collect_sample(1, seed=7)
        == collect_sample(9, seed=7)
        != collect_sample(9, seed=8)
    )
    quartile_counts = Counter(
        row_id // 2_500 for (row_id,) in collect_sample(3, seed=7)
    )
    assert quartile_counts.total() == 400 and min(quartile_counts.values()) > 70


def test_exact_quantiles_for_groups_spanning_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(4)
    group_sizes = {"hot": 2_000, "pair": 2, "single": 1, "some": 51}
    values = {
        key: [round(rng.gauss(0, 9), 1) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [(key, value) for key in values for value in [*values[key], None]]
    quantiles = {"low": 0.0, "mid": 0.5, "most": 0.9, "top": 1.0}
    df = create_small_dataframe(spark, rows, "key string, value double")
    result = statistics.compute_exact_quantiles(df, "value", quantiles, ["key"])
    expected = [
        (key, *np.quantile(values[key], list(quantiles.values())).tolist())
        for key in values
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("values", "bins"),
    [([0, 5, 10], [1, 6, 10]), ([0, 0.3, 1], [1, 4, 10]), ([2, None], [6])],
)
def test_histogram_bin_edges(spark, values, bins):
    result = statistics.compute_histogram(
        create_small_dataframe(spark, [(v,) for v in values], "v double"), "v"
    )
    expected = [(bin_no, bins.count(bin_no)) for bin_no in range(1, 11)]
    assert_same_rows(result.select("bin_no", "row_count"), expected)


def test_finds_heavy_hitter_at_threshold_among_rare_values(spark):
    values = [-1] * 100 + [-2] * 99 + list(range(19_801)) + [None] * 500
    df = create_small_dataframe(
        spark, [(value,) for value in values], "v bigint"
    ).repartition(7)
    assert collect_rows(find_heavy_hitters(df, "v", 0.005)) == [(-1, 100, 20_000)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (999, leaf) for leaf in range(900, 1000)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    df = create_small_dataframe(spark, [*edges, (1, None)], "a int, b int")
    expected = [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]
    assert_same_rows(connected_components(df, "a", "b"), expected)
