import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelbook.llm import near_duplicates
from funnelbook.llm.minhash import SignatureScheme, pairwise_distances, hash_shingles
from funnelbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from funnelbook.llm.neighbourhoods import TILE_KEY, in_tiles
from tests.llm.support import (
    documents,
    replace_words,
    random_text,
    brute_force_components,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    candidates = (
        (a, b) for a, b in combinations(sets, 2) if not sets[a].isdisjoint(sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    component_ids = brute_force_components(list(sets), edges)
    return sorted(
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sets
    )


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(), SignatureScheme(6, 8, 2, 1), SignatureScheme(9, 3, 0, 4)],
)
def test_signatures_within_max_distance_always_share_a_key(scheme):
    rng = random.Random(0)
    masks = np.array(scheme.error_masks())
    round_robin = [
        (chunk, symbol)
        for symbol in range(scheme.chunk_symbols)
        for chunk in range(scheme.chunks)
    ]

    def shares_key(errors: list[tuple[int, int]]) -> bool:
        difference = np.zeros((scheme.chunks, 8), np.uint8)
        difference[*zip(*errors)] = 1
        return (difference.view("<i8") & masks == 0).any()

    assert shares_key(round_robin[: scheme.max_distance]) and not shares_key(
        round_robin[: scheme.max_distance + 1]
    )
    assert all(
        shares_key(rng.sample(round_robin, scheme.max_distance)) for _ in range(200)
    )


def test_signature_distances_are_binomial_given_jaccard_similarity():
    scheme, z_scores = SignatureScheme(), []
    for seed in range(150):
        texts = [random_text(seed, 300), replace_words(random_text(seed, 300), 5, seed)]
        a, b = map(shingles, texts)
        p_mismatch = (1 - len(a & b) / len(a | b)) * 255 / 256
        signatures = scheme.sign(*hash_shingles(pa.array(texts), 5))
        z_scores.append(
            (pairwise_distances(signatures, signatures)[0, 1] - 168 * p_mismatch)
            / math.sqrt(168 * p_mismatch * (1 - p_mismatch))
        )
    assert abs(np.mean(z_scores)) < 0.25 and np.std(z_scores) < 1.15


@pytest.mark.parametrize("percent", [80, 85])
def test_duplicate_clusters_match_brute_force(spark, data_dir, as_if_large, percent):
    texts = pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    texts += [
        replace_words(random_text("crowd", 200), seed % 7, seed) for seed in range(120)
    ]
    texts += [
        " ".join(random_text("chain", 400).split()[6 * step :][:100])
        for step in range(30)
    ]
    boundary_words = random_text("border", 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: percent + 4]),
        " ".join(boundary_words[101 - percent :]),
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a " * 9,
        "a " * 5,
        "a " * 4,
        "a b",
    ]
    texts += [
        random_text("long", 60_000),
        replace_words(random_text("long", 60_000), 200, 0),
    ]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), percent / 100, block_rows=8
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(
        dict(enumerate(texts)), percent
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a = random_text("a", 200)
    b = random_text("b", 200)
    rows = [
        (None, a),
        (5, a, "y"),
        (5, a, "x"),
        (5, a, "x"),
        (7, replace_words(a, 1, 0)),
        (None, b),
        (None, b),
        (5, "other"),
    ]
    docs = documents(spark, [*rows, (8, None), (9, ""), (9, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(
        result := collect_sorted_rows(deduplicated, "doc_id", "text", "source")
    ) == {
        (None, b, None),
        (5, a, "x"),
        (5, "other", None),
        (8, None, None),
        (9, "", None),
    }
    assert len(result) == 5


@pytest.mark.parametrize(
    ("is_visitor", "group", "tiles"),
    [("false", "if(id < 2995, 0, id)", 31), ("id < 2996", "-id", 32)],
)
def test_tiling_skips_same_group_and_visitor_only_pairs(
    spark, is_visitor, group, tiles
):
    membership_exprs = (
        f"array_repeat(0L, int(NOT {is_visitor})) AS hubs",
        f"array_repeat(0L, int({is_visitor})) AS visits",
    )
    members = spark.range(3_000).selectExpr(
        "id AS node", *membership_exprs, f"{group} AS group"
    )
    sizes = [
        row["count"]
        for row in in_tiles(members, block_rows=100)
        .groupBy(*TILE_KEY)
        .count()
        .collect()
    ]
    assert len(sizes) == tiles and max(sizes) < 150


def make_template_pages(count: int) -> list[str]:
    """Generate pages with Jaccard similarity 0.815, each with one unique field and one shared with two other pages."""
    template = random_text("template", 224)
    return [
        f"{random_text(n, 19)} page{n} {template} field{n // 3} {random_text(f'field {n // 3}', 4)}"
        for n in range(count)
    ]


def test_work_scales_linearly_with_template_page_count(spark, monkeypatch):
    row_counts = []

    def spy_on(name: str, count_rows) -> None:
        original = getattr(near_duplicates, name)
        monkeypatch.setattr(
            near_duplicates,
            name,
            lambda *args: row_counts.append(count_rows(original, *args))
            or original(*args),
        )

    spy_on("in_tiles", lambda original, *args: original(*args).count())
    spy_on(
        "_confirmed",
        lambda _, candidates, *rest: candidates.selectExpr("explode(partners)").count(),
    )
    for count in (600, 2_400):
        row_counts.clear()
        result = find_near_duplicates(
            documents(spark, enumerate(make_template_pages(count))), 0.85
        )
        assert (
            result.filter("kept").count() == count
            and count / 2 < sum(row_counts) < 3 * count
        )


def test_finds_all_near_duplicates_among_template_pages(spark):
    rng, texts = random.Random(0), make_template_pages(90)
    texts += [
        f"{random_text(n, rng.randint(14, 30))} {random_text('template', 224)}"
        for n in range(60)
    ]
    texts += [replace_words(text, n % 5, n) for n, text in enumerate(texts[::3])]
    result = collect_sorted_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), 0.87, block_rows=8)
    )
    assert (
        result == brute_force_near_duplicates(dict(enumerate(texts)), 87)
        and 50 < sum(row[3] for row in result) < 170
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
