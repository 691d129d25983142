"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from funnelbook.llm.arrays import lengths_to_offsets
from funnelbook.llm.decontamination import drop_leaks, find_leaks
from funnelbook.llm.item_index import LeakRules
from funnelbook.llm.queries import benchmark_leaks
from funnelbook.llm.wand import BlockMaxIndex
from tests.llm.support import documents, replace_words, random_text
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("block_items", [1, 4, 64])
def test_retrieval_matches_exhaustive_scoring(block_items):
    rng = np.random.default_rng(block_items)
    impacts = rng.random((60, 150)) * (rng.random((60, 150)) < 0.2)
    queries = rng.random((80, 60)) < rng.random((80, 1)) * 0.4
    for threshold in 0.5, 2, 4:
        index = BlockMaxIndex(
            *np.nonzero(impacts), impacts[impacts > 0], threshold, block_items
        )
        scores = queries @ impacts
        expected = [
            (query, item, float(scores[query, item]))
            for query, item in np.argwhere(scores >= threshold)
        ]
        assert_same_rows(
            index.search(
                np.nonzero(queries)[1], lengths_to_offsets(queries.sum(axis=1))
            ),
            expected,
        )


def test_sample_corpus_matches_reference_bm25(spark, data_dir):
    sf_dir, parts = data_dir / "sf0.01", []
    items = {
        row["item_id"]: tokenize(row["text"])
        for row in pq.read_table(sf_dir / "benchmark.parquet").to_pylist()
    }
    for item, words in items.items():
        question_len = math.ceil(0.75 * len(words))
        parts += [
            (item, list(pairwise(part)))
            for part in (words[:question_len], words[question_len:])
            if len(part) >= 5
        ]
    doc_freq = Counter(term for _, bigrams in parts for term in set(bigrams))
    avg_len = sum(len(bigrams) for _, bigrams in parts) / len(parts)

    def bm25_weight(term: tuple, bigrams: list[tuple]) -> float:
        idf = math.log(1 + (len(parts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * bigrams.count(term)
            / (bigrams.count(term) + 1.2 * (0.25 + 0.75 * len(bigrams) / avg_len))
        )

    def threshold(bigrams: list[tuple]) -> float:
        half = len(bigrams) // 2 + 1
        return (
            sum(
                sorted(
                    bm25_weight(term, bigrams) / bigrams.count(term) for term in bigrams
                )[: half - half // 3]
            )
            - 1e-12
        )

    index = [
        (
            item,
            {term: bm25_weight(term, bigrams) for term in bigrams},
            threshold(bigrams),
        )
        for item, bigrams in parts
    ]
    retrieved, exact_matches = Counter(), set()
    for row in pq.read_table(sf_dir / "documents.parquet").to_pylist():
        words = tokenize(row["text"])
        passages = [
            doc_freq.keys() & pairwise(words[start : start + 128])
            for start in range(0, len(words) + 1, 64)
        ]
        for item, weights, min_score in index:
            if (
                score := max(
                    sum(weights[term] for term in weights.keys() & passage)
                    for passage in passages
                )
            ) >= min_score:
                retrieved |= {(row["doc_id"], item): score / sum(weights.values())}
        normalized_text = " ".join(words)
        exact_matches |= {
            (row["doc_id"], item)
            for item in items
            if " ".join(items[item]) in normalized_text
        }

    leaks = benchmark_leaks(spark, str(sf_dir))
    assert "Exchange" not in physical_plan(leaks)
    rows = leaks.collect()
    matches = [
        (row.doc_id, match.item_id, match.score)
        for row in rows
        for match in row.matches
    ]
    assert_same_rows(matches, [(*pair, score) for pair, score in retrieved.items()])
    assert exact_matches and exact_matches <= {
        (row.doc_id, item) for row in rows for item in row.item_ids
    }


def test_overlap_determines_which_candidates_are_contaminated(spark):
    question = random_text("question", 20)
    answer = random_text("answer", 30)
    benchmark = spark.createDataFrame(
        [(7, question, answer)], "item_id int, question string, answer string"
    )
    texts = [
        f"Q: {question.upper()}? A: {answer}.",
        replace_words(f"{question} {answer}", 5, 0),
        question,
        answer,
    ]
    texts += [
        " and ".join(map(" ".join, pairwise(f"{question} {answer}".split()))),
        random_text("clean", 500),
    ]
    result = find_leaks(documents(spark, enumerate(texts)), benchmark)
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "size(matches)", "contaminated")
    ) == [
        (0, 1, True),
        (1, 1, True),
        (2, 1, True),
        (3, 1, False),
        (4, 1, False),
        (5, 0, False),
    ]


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "Capital of Elfland?", "Mistheim"),
        (2, "精灵王国最长的河流叫什么名字？", "银月河"),
        (3, None, "Xyzzy"),
        (4, "แม่น้ำสายใดยาวที่สุด", None),
    ]
    expected_by_text = {
        "Q: capital of ELFLAND? A: Mistheim.": [1],
        "The capital of Elfland is far away.": [],
        "Mistheim, capital of nothing, lies north of Elfland.": [],
        "今天老师问我们精灵王国最长的河流叫什么名字，答案是银月河。": [2],
        "王国里有很多河流，名字都很长。": [],
        "say xyzzy twice": [3],
        "xyzzyx": [],
        "ครูถามว่าแม่น้ำสายใดยาวที่สุดในโลก": [4],
    }
    benchmark = spark.createDataFrame(
        items, "item_id int, question string, answer string"
    )
    result = find_leaks(documents(spark, enumerate(expected_by_text)), benchmark)
    assert collect_sorted_rows(result, "doc_id", "item_ids") == list(
        enumerate(expected_by_text.values())
    )


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(phrase_words=2, min_overlap=0.7, question_alone=0.6)],
)
def test_leaks_match_brute_force(spark, rules):
    rng = random.Random(0)

    def sample_words(count: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.4))}" for _ in range(count)]

    items = [
        (
            sample_words(rng.choice([1, 2, 3, 4, 6, 9, 20, 70, 150])),
            sample_words(rng.choice([0, 1, 3, 8])),
        )
        for _ in range(50)
    ]
    texts = []
    for question, answer in items * 5:
        noise_rate = rng.random() / 2
        noisy_item = [
            word if rng.random() > noise_rate else "other" for word in question + answer
        ]
        texts.append(
            sample_words(rng.randrange(100))
            + noisy_item
            + sample_words(rng.randrange(50))
        )

    def find_leaked_item_ids(text: list[str]) -> list[int]:
        passages = [
            f" {' '.join(text[start : start + 128])} "
            for start in range(0, len(text), 64)
        ]
        return [
            item_id
            for item_id, item in enumerate(items)
            if rules.judge(*item, passages)[2]
        ]

    benchmark_rows = [
        (item_id, *map(" ".join, item)) for item_id, item in enumerate(items)
    ]
    benchmark = spark.createDataFrame(
        benchmark_rows, "item_id int, question string, answer string"
    )
    result = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark, rules
    )
    expected = list(enumerate(map(find_leaked_item_ids, texts)))
    assert collect_sorted_rows(result, "doc_id", "item_ids") == expected
    assert 50 < sum(doc_id % 50 in item_ids for doc_id, item_ids in expected) < 200


def test_handles_edge_case_rows_with_sharded_index(spark):
    short = random_text("short", 12)
    full = random_text("full", 64)
    long = random_text("long", 700)
    items = [
        (None, short),
        (1, full),
        (1, full),
        (2, long),
        (3, None),
        (4, ""),
        (5, "yes"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaked = [
        (
            100 + offset,
            f"{random_text(offset, offset)} {full} {random_text(-offset, 70)}",
        )
        for offset in range(1, 130)
    ]
    leaked += [
        (None, short),
        (None, "Yes."),
        (300, long),
        (301, f"{random_text('filler', 100_000)} {short}"),
    ]
    clean = [
        (None, "eyes"),
        (1, None),
        (2, ""),
        (3, random_text("clean", 50_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(spark, leaked + clean)
    decontaminated = drop_leaks(docs, benchmark, shard_bytes=1_500)
    assert (
        decontaminated.columns == docs.columns
        and collect_sorted_rows(decontaminated, "doc_id", "text") == clean
    )
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(leaked + clean)
    assert find_leaks(documents(spark, []), benchmark).collect() == []
