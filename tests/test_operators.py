"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelbook.operators.absorption import compute_absorption_probabilities
from funnelbook.operators.asof import first_date_within
from funnelbook.operators.components import connected_components
from funnelbook.operators.cooccurrence import count_cooccurrences
from funnelbook.operators.joins import (
    LOOKUP_BYTES_SETTING,
    join_dimensions,
    broadcast_if_small,
    salted_join,
)
from funnelbook.operators.quantiles import exact_quantile, histogram
from funnelbook.operators.ranking import rank_rows, top_per_group
from funnelbook.operators.runs import value_runs
from funnelbook.operators.similarity import find_word_prefix_pairs, find_one_edit_pairs
from funnelbook.operators.skew import find_hot_keys
from funnelbook.operators.versions import latest_per_key
from funnelbook.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture
def dice():
    return random.Random(7)


def test_find_hot_keys_returns_frequent_non_null_keys(spark):
    keys = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    assert find_hot_keys(keys, "key") == [-1]


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large
):
    fact = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    dimension = spark.range(9_000).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = (
            salted_join(fact, dimension, ["key"], [0], ["id"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(joined) == 9_000
    assert all(
        row.value == (None if row.key is None else row.key + 1) for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 1_000


def test_join_dimensions_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(
    table, either_size
):
    fact = table(enumerate([1] * 20 + [2, 3, None]), "id long, key long")
    dimension = table(
        [(1, "a"), (1, "b"), (2, "c"), (None, "never")], "key long, value string"
    )
    expected = [(row_id, value) for row_id in range(20) for value in "ab"] + [
        (20, "c"),
        (21, None),
        (22, None),
    ]
    assert (
        collect_sorted_rows(
            join_dimensions(fact, {"key": dimension}, ["id"]), "id", "value"
        )
        == expected
    )


@pytest.mark.parametrize("crowded", [(0, 0), (0, None), (None, None)])
def test_wide_fact_join_balances_partitions_for_skewed_key_pair(
    spark, table, as_if_large, crowded
):
    rows = [(n, *(crowded if n % 2 else (n, n))) for n in range(4_000)]
    dimensions = {
        key: spark.range(4_000).selectExpr(f"id AS {key}", f"id AS found_{key}")
        for key in "ab"
    }
    joined = join_dimensions(
        table(rows, "id long, a long, b long"), dimensions, ["id"], wide=True
    )
    actual = collect_sorted_rows(
        joined.select("id", "found_a", "found_b", F.spark_partition_id())
    )
    assert [row[:3] for row in actual] == rows
    assert max(Counter(row[3] for row in actual).values()) < 1_500


def test_small_fact_prefilters_large_dimension_with_semi_join(spark, table):
    fact = table([(1, 5), (2, None), (3, -1)], "id long, key long")
    joined = join_dimensions(
        fact,
        {"key": spark.range(5_000_000).selectExpr("id AS key", "id * 2 AS value")},
        ["id"],
    )
    assert "LeftSemi" in physical_plan(joined)
    assert collect_sorted_rows(joined, "id", "value") == [(1, 10), (2, None), (3, None)]


def test_lookup_is_broadcast_only_within_size_threshold(spark, table):
    lookup = table([(1,)], "id long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            spark.range(9).join(broadcast_if_small(lookup), "id")
        )
        with settings(spark, {LOOKUP_BYTES_SETTING: "10"}):
            assert "Broadcast" not in physical_plan(
                spark.range(9).join(broadcast_if_small(lookup), "id")
            )


def test_latest_per_key_returns_one_whole_row_and_ranks_nulls_lowest(table):
    rows = [(1, 1, "z"), (1, 2, None), (2, None, "a"), (2, None, None), (None, 9, "x")]
    versions = table(rows, "k int, t int, v string")
    assert collect_sorted_rows(latest_per_key(versions, "k", ["t", "v"])) == [
        (1, 2, None),
        (2, None, "a"),
    ]


def test_top_per_group_applies_limit_before_shuffle(table):
    top = top_per_group(
        table(product([1, None], range(50)), "k int, v int"), ["k"], [F.desc("v")], 2
    )
    assert "Partial" in physical_plan(top)
    assert collect_sorted_rows(top) == [
        (None, 48, 2),
        (None, 49, 1),
        (1, 48, 2),
        (1, 49, 1),
    ]


def test_rank_rows_computes_running_totals_across_range_partitions(
    table, dice, either_size
):
    rows = sorted(
        (dice.choice([5, 5, dice.randrange(100)]), row_id) for row_id in range(300)
    )
    ranked = rank_rows(table(rows, "v long, id long"), ["v", "id"], "rank", add_up="v")
    totals = list(accumulate(v for v, _ in rows))
    assert collect_sorted_rows(ranked) == [
        (*row, index + 1, totals[index], totals[-1]) for index, row in enumerate(rows)
    ]


def test_rank_rows_preserves_decimal_precision_in_large_totals(table, as_if_large):
    amount = Decimal("9" * 27 + ".99")
    ranked = rank_rows(
        table([(n, amount) for n in range(10)], "id int, v decimal(29,2)"),
        ["id"],
        "rank",
        "v",
    )
    assert (
        collect_sorted_rows(ranked, "running_total", "grand_total")[-1]
        == (Decimal("9" * 28 + ".90"),) * 2
    )


def test_rank_rows_assigns_same_rank_to_ties(table, dice, either_size):
    values = [dice.randrange(30) for _ in range(200)]
    ranked = rank_rows(table(zip(values), "v long"), [F.desc("v")], "rank")
    assert collect_sorted_rows(ranked) == sorted(
        (v, 1 + sum(other > v for other in values)) for v in values
    )


def test_exact_quantiles_skip_nulls(table):
    rows = [("ten", v) for v in [*range(1, 11), None]] + [
        ("ties", 1),
        ("ties", 1),
        ("ties", 9),
        ("none", None),
    ]
    quantiles = [
        exact_quantile("v", probability)
        for probability in (Fraction(1, 2), Fraction(9, 10))
    ]
    result = (
        histogram(table(rows, "k string, v int"), ["k"], "v")
        .groupBy("k")
        .agg(*quantiles)
    )
    assert collect_sorted_rows(result) == [
        ("none", None, None),
        ("ten", 5, 9),
        ("ties", 1, 9),
    ]


def test_value_runs_merge_across_range_partitions(table, dice, either_size):
    rows = [(1, time, dice.choice("ab")) for time in range(200)]
    rows += [(2, time, "b" if 150 < time < 390 else "a") for time in range(400)]
    rows += [(3, 5, "a")] * 100
    rows += [
        (dice.randrange(4, 60), dice.randrange(6), dice.choice("abc"))
        for _ in range(250)
    ]

    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        value_by_time = {time: value for _, time, value in key_rows}
        run_starts = [
            (value, next(times))
            for value, times in groupby(value_by_time, value_by_time.get)
        ]
        for run_number, (run, next_run) in enumerate(
            zip(run_starts, [*run_starts[1:], (None, None)]), start=1
        ):
            expected.append((key, run_number, *run, *next_run))
    rows_with_nulls = [(None, 1, "a"), (1, None, "z"), (1, 1, None)]
    assert (
        collect_sorted_rows(
            value_runs(
                table(rows + rows_with_nulls, "k long, t long, v string"), "k", "t", "v"
            )
        )
        == expected
    )


@pytest.mark.parametrize("horizon", [0, 62, 90])
def test_first_date_within(table, dice, either_size, horizon):
    days = [date(1969, 6, 1) + timedelta(offset) for offset in range(400)]
    candidates = [(1, day) for day in dice.sample(days, 4)] + [
        (2, day) for day in days[:200]
    ] * 2
    events = list(product([1, 2, 3, None], [*days, None]))

    def find_first_date(key, start):
        matches = [
            day
            for candidate_key, day in candidates
            if candidate_key == key and start and 0 <= (day - start).days <= horizon
        ]
        return min(matches, default=None)

    candidates_with_nulls = table(
        [*candidates, (None, days[9]), (3, None)], "k int, day date"
    )
    result = first_date_within(
        table(events, "k int, start date"),
        "start",
        candidates_with_nulls,
        "day",
        ["k"],
        horizon,
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(*event, find_first_date(*event)) for event in events],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_one_edit_pairs_finds_every_pair_once(table, dice):
    def make_random_strings():
        return [
            "".join(dice.choices("ab é\U00020000", k=dice.randrange(5)))
            for _ in range(150)
        ]

    left = [*make_random_strings(), "x" * 300 + "y"]
    right = [*make_random_strings(), "x" * 300 + "z"]
    expected = {
        (a, b)
        for a in left
        for b in right
        if abs(len(a) - len(b)) < 2 and edit_distance(a, b) == 1
    }
    result = find_one_edit_pairs(
        table(zip([*left, None]), "t string"), table(zip([*right, None]), "t string")
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_one_edit_pairs_handles_any_edit_position_and_string_length(
    table, dice, either_size
):
    names = [
        "".join(dice.sample("abcdefghijklmnop é\U00020000", length))
        for length in range(17)
    ]
    edits = [("", 1), ("#", 0), ("#", 1)]
    typos = [
        name[:pos] + inserted + name[pos + num_deleted :]
        for name in names
        for pos in range(17)
        for inserted, num_deleted in edits
    ]
    expected = {(a, b) for a in typos for b in names if edit_distance(a, b) == 1}
    left, right = (
        table(zip([*strings, None] * 2), "t string") for strings in (typos, names)
    )
    assert collect_sorted_rows(find_one_edit_pairs(left, right)) == sorted(expected)
    assert collect_sorted_rows(
        find_one_edit_pairs(right, left), "right", "left"
    ) == sorted(expected)
    assert collect_sorted_rows(find_one_edit_pairs(left, right.limit(0))) == []


def test_one_edit_pairs_shuffles_few_rows_for_unmatched_strings(spark, table, dice):
    strings = ["".join(dice.choices("abcdefgh", k=60)) for _ in range(400)]
    left = table(zip([*strings[:200], strings[-1][1:]]), "t string")
    right = table(zip(strings[200:]), "t string")
    pairs = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(
            spark,
            lambda: pairs.extend(collect_sorted_rows(find_one_edit_pairs(left, right))),
        ) < 6 * len(strings)
    assert pairs == [(strings[-1][1:], strings[-1])]


def test_one_edit_pairs_handles_strings_differing_only_in_numeric_suffix(
    table, dice, either_size
):
    left, right = (
        [f"{number:03d}" for number in dice.sample(range(1_000), 100)] for _ in range(2)
    )
    expected = [
        (f"shop account {a}", f"shop account {b}")
        for a in left
        for b in right
        if edit_distance(a, b) == 1
    ]
    sides = (
        table([(f"shop account {number}",) for number in side], "t string")
        for side in (left, right)
    )
    assert collect_sorted_rows(find_one_edit_pairs(*sides)) == sorted(expected)


def test_word_prefix_pairs_match_only_whole_words(table):
    strings = table(
        zip(["a", "a b", "a bc", "a b c", "a b c d", "x b c", None]), "t string"
    )
    assert collect_sorted_rows(find_word_prefix_pairs(strings, 2)) == [
        ("a b", "a b c"),
        ("a b", "a b c d"),
        ("a b c", "a b c d"),
    ]


@pytest.mark.parametrize(
    ("kind", "edges_per_task"), [(int, 1_000_000), (int, 40), (str, 200)]
)
def test_connected_components(table, dice, as_if_large, kind, edges_per_task):
    chain = dice.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_000, leaf) for leaf in range(1_001, 1_200))]
    edges += [
        (dice.randrange(2_000, 2_300), dice.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges = [(kind(a), kind(b)) for a, b in edges]

    expected: list[set] = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    schema = "a long, b long" if kind is int else "a string, b string"
    actual = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(table([*edges, (kind(1), None)], schema), edges_per_task)
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_cooccurrences(spark, table, dice, either_size):
    rows = [(dice.randrange(400), dice.randrange(-3, 12)) for _ in range(1_500)] + [
        (0, item) for item in range(40)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = count_cooccurrences(
            table([*rows, (None, 1), (999, None)], "basket int, item int"),
            "basket",
            "item",
        )
    assert collect_sorted_rows(
        result, "item_a", "item_b", "together", "with_a", "with_b", "baskets"
    ) == sorted(
        (a, b, pair_count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), pair_count in pair_counts.items()
    )


TRANSITION_SCHEMA = "source long, target long, weight double, gain double"


@pytest.mark.parametrize("block_states", [500, 12])
def test_absorption_probabilities_match_transition_matrix_power(
    table, dice, block_states
):
    num_states, won, lost = 30, 30, 31
    transitions = [
        (dice.randrange(24), dice.randrange(32), float(dice.randint(1, 9)))
        for _ in range(60)
    ]
    transitions += [(source, won, 2.0) for source in range(0, 24, 5)]
    closed_cycle = [(24, 25, 1.0), (25, 24, 1.0)]
    weight_matrix = np.zeros((32, 32))
    for source, target, weight in transitions + closed_cycle:
        weight_matrix[source, target] += weight
    weight_matrix[np.diag_indices(32)] += weight_matrix.sum(axis=1) == 0
    expected = np.linalg.matrix_power(
        weight_matrix / weight_matrix.sum(axis=1, keepdims=True), 2**14
    )[:num_states, won]

    rows = [
        (a, None if b in (won, lost) else b, weight, weight * (b == won))
        for a, b, weight in transitions + closed_cycle
    ]
    probabilities = dict(
        collect_sorted_rows(
            compute_absorption_probabilities(
                table(rows, TRANSITION_SCHEMA), block_states
            )
        )
    )
    assert len(set(expected.round(6))) > 10
    assert [
        probabilities.get(state, 0) for state in range(num_states)
    ] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("block_states", [500, 1])
def test_absorption_is_exact_for_cycle_with_low_exit_probability(table, block_states):
    transitions = table(
        [
            (1, 2, 1e12, 0.0),
            (2, 1, 1e12, 0.0),
            (1, None, 1.0, 1.0),
            (2, None, 3.0, 0.0),
        ],
        TRANSITION_SCHEMA,
    )
    assert dict(
        collect_sorted_rows(compute_absorption_probabilities(transitions, block_states))
    ) == pytest.approx({1: 0.25, 2: 0.25}, abs=1e-9)


def test_absorption_in_dense_graph(spark):
    transitions = spark.range(600**2).selectExpr(
        "id div 600 AS source", "id % 600 AS target", "1d AS weight", "0d AS gain"
    )
    absorbing_transitions = spark.range(600).selectExpr(
        "id", "NULL", "600d", "if(id < 150, 600d, 0d)"
    )
    probabilities = dict(
        collect_sorted_rows(
            compute_absorption_probabilities(transitions.union(absorbing_transitions))
        )
    )
    assert probabilities == pytest.approx(
        {state: 0.125 + 0.5 * (state < 150) for state in range(600)}
    )
