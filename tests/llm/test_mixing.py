import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from funnelbook.llm.mixing import mix_sources, plan_mix
from funnelbook.llm.queries import source_mix
from tests.llm.support import documents, random_text
from tests.support import physical_plan, collect_sorted_rows


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each target at twice its source size and redistributing the excess."""
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in targets
        if targets[source] > 2 * sizes[source]
    }
    if not capped:
        return targets
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | allocate_budget(
        sizes, uncapped_weights, budget - sum(capped.values())
    )


def assert_matches_weights(rows: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = allocate_budget(sizes, weights, 1.5 * sizes.total())
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1e-6
        )


def test_sample_corpus_mix_matches_weights(spark, data_dir):
    mix = source_mix(spark, str(data_dir / "sf0.01"))
    rows = mix.collect()
    assert_matches_weights(rows)
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    assert {row.doc_id: row.size for row in rows} == {
        row["doc_id"]: len(row["text"].encode().split()) for row in docs
    }
    assert not re.search(
        "Python|Arrow|Pandas|Sort|hashpartitioning", physical_plan(mix)
    )


def test_sampling_matches_running_sum_in_hash_order(spark):
    rows = [
        (doc_id, random_text(doc_id, 1 + doc_id % 40), "abc"[doc_id % 3])
        for doc_id in range(900)
    ]
    docs = documents(spark, [*rows, (900, "long " * 300_000, "d")])
    hash_by_id = dict(
        collect_sorted_rows(
            docs.selectExpr(
                "doc_id", "shiftrightunsigned(xxhash64(0, doc_id, text), 1)"
            )
        )
    )
    plan = plan_mix(docs, {"a": 3, "b": 1, "c": 2, "d": 100}, [0.6, 1.2]).collect()
    running_sizes = Counter()
    for row in sorted(plan, key=lambda row: hash_by_id[row.doc_id]):
        full_epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == full_epochs + (
            running_sizes[row.budget, row.source] + row.size / 2 < remainder
        )
        running_sizes[row.budget, row.source] += row.size
    assert {row.copies for row in plan} == {0, 1, 2} and running_sizes[
        0.6, "d"
    ] == 300_000


def test_handles_edge_case_rows_deterministically(spark, as_if_large):
    sources = [None, "", "Z", "a", "￿", "😀", "a", "a"]
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 9), sources[doc_id % 8])
        for doc_id in range(200)
    ]
    rows += [
        (None, "no id here", "a"),
        (7, None, "wordless"),
        (8, " ", "wordless"),
        *[(9, "twice", None)] * 2,
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, (3, 1, 2), [1.5]).collect()
    assert len(plan) == len(rows)
    assert_matches_weights(plan)

    mixed = mix_sources(docs.repartition(5), (3, 1, 2), 1.5)
    assert mixed.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "source")) == expected_counts


def test_samples_nest_across_budgets_and_large_buckets_refine_to_exact_word_counts(
    spark,
):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(least(id % 6, 2)) AS source"
    )
    plan = plan_mix(docs, {"0": 1, "2": 2}, [0.1, 0.5, 2])
    assert collect_sorted_rows(
        plan.groupBy("budget", "source")
        .sum("taken")
        .where("source != '1' OR `sum(taken)` > 0")
    ) == [
        (0.1, "0", 3_000),
        (0.1, "2", 6_000),
        (0.5, "0", 15_000),
        (0.5, "2", 30_000),
        (2.0, "0", 30_000),
        (2.0, "2", 120_000),
    ]
    copies = (
        plan.groupBy("doc_id")
        .pivot("budget", [0.1, 0.5, 2.0])
        .sum("copies")
        .toDF("doc_id", "a", "b", "c")
    )
    assert copies.where("a > b OR b > c").isEmpty()


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), (3, 1, 2)).collect() == []
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -1))
