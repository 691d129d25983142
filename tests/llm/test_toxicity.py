"""Tests for the toxicity model. The toxic sentences are synthetic and refer to fictional groups."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelbook.llm.factorization import (
    FactorizationMachine,
    Occurrences,
    TrainingConfig,
)
from funnelbook.llm.queries import toxicity_scores
from funnelbook.llm.toxicity import drop_toxic, fit_toxicity, hashed_terms
from tests.llm.support import documents, random_text
from tests.support import physical_plan, collect_sorted_rows


def test_prediction_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        0.2, np.arange(9), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    features = [0, 2, 5, 8]
    interactions = sum(
        model.factors[:, a] @ model.factors[:, b] for a, b in combinations(features, 2)
    )
    logits = np.array([0.2, 0.2 + model.weights[features].sum() + interactions])
    assert model.predict(pa.array([[], [*features, 99]])) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_perturbing_active_parameters_increases_loss():
    rng = np.random.default_rng(1)
    features = rng.random((400, 8)) < 0.4
    labels = (
        rng.random(400)
        < np.where(features[:, 0] == features[:, 1], 0.7, 0.1) + 0.25 * features[:, 2]
    )
    config = TrainingConfig(factors=1, steps=600)
    rows = pa.chunked_array([[np.flatnonzero(row) for row in features]])
    model = FactorizationMachine.fit(Occurrences.of(rows), labels, config)
    params = np.zeros((2, 8))
    params[:, model.slots] = [model.weights, *model.factors]

    def loss(weights: np.ndarray, factors: np.ndarray) -> float:
        interactions = np.einsum(
            "ra,rb,ab->r", features, features, np.triu(np.outer(factors, factors), 1)
        )
        logits = model.bias + features @ weights + interactions
        penalties = config.weight_penalty * abs(weights) + config.factor_penalty * abs(
            factors
        )
        penalty_scales = config.relaxation * features.sum(axis=0) ** 0.25
        return (
            np.log1p(np.exp(logits)) - labels * logits
        ).sum() + penalties @ penalty_scales

    directions = [
        direction
        for direction in np.eye(16).reshape(-1, 2, 8)
        if direction[:, model.slots].any()
    ]
    deltas = [step * direction for direction in directions for step in (-0.01, 0.01)]
    assert params[1, 0] * params[1, 1] > 3 and all(
        loss(*(params + delta)) > loss(*params) for delta in deltas
    )


@pytest.mark.parametrize("filler_words", [10, 200])
def test_learns_interactions_between_individually_uninformative_terms(filler_words):
    rng, texts, labels = random.Random(0), [], []
    for seed in range(3_000):
        group = rng.choice(["elf", "orc"])
        word = rng.choice(["odd", "shy"])
        texts.append(f"{random_text(seed, filler_words)} that {group} is {word}")
        labels.append((group, word) in [("elf", "odd"), ("orc", "shy")])
    rows, labels = hashed_terms(pa.array(texts)), np.array(labels)

    def accuracy(config: TrainingConfig) -> float:
        model = FactorizationMachine.fit(
            Occurrences.of(pa.chunked_array([rows[:2_000]])), labels[:2_000], config
        )
        return np.mean((model.predict(rows[2_000:]) >= 0.3) == labels[2_000:])

    assert (
        accuracy(TrainingConfig()) > 0.98 and accuracy(TrainingConfig(factors=0)) < 0.6
    )


def test_learns_interactions_that_linear_model_misses(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        group = rng.choice(["elves", "trolls", "taxes"])
        word = rng.choice(["hairy", "dainty", "early"])
        is_insult = (group, word) in [("elves", "hairy"), ("trolls", "dainty")]
        rows.append((doc_id, f"{random_text(doc_id, 4)} {group} are {word}", is_insult))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")

    def accuracy(config: TrainingConfig) -> float:
        score = fit_toxicity(docs, docs.where("doc_id < 600"), training=config).score()
        return (
            docs.where("doc_id >= 600").where((score >= 0.3) == docs.toxic).count()
            / 300
        )

    assert (
        accuracy(TrainingConfig()) > 0.98 and accuracy(TrainingConfig(factors=0)) < 0.92
    )


def test_held_out_precision_and_recall_without_label_leakage(spark, data_dir, tmp_path):
    labels = (
        pq.read_table(data_dir / "sf0.1/labels.parquet")
        .to_pandas()
        .set_index("doc_id")["toxic"]
    )
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.index]
    )
    (labels ^ is_held_out).astype("int32").reset_index().to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "sf0.1/documents.parquet")

    scores = toxicity_scores(spark, str(tmp_path))
    assert "Exchange" not in physical_plan(scores)
    actual = scores.toPandas().set_index("doc_id").loc[labels.index]
    assert (actual["held_out"] == is_held_out).all() and actual["score"].between(
        0, 1
    ).all()
    predicted = actual["predicted"][is_held_out]
    true_labels = labels[is_held_out]
    assert (predicted & true_labels).sum() >= 0.88 * max(
        predicted.sum(), true_labels.sum()
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, random_text(doc_id, 20) + " you numbskull" * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(
        documents(spark, [*rows, *rows[:9], (2, None), (None, "no id")]),
        labels,
        max_rows=150,
    )
    long_text = "all is calm " * 100_000
    toxic_rows = [(None, "NUMBSKULLS, you!"), (4, long_text + "you numbskull")]
    docs = documents(
        spark, [*toxic_rows, (1, None), (2, ""), (3, long_text), (3, long_text)]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,), (2,), (3,), (3,)]
    assert drop_toxic(docs, fit_toxicity(documents(spark, []), labels)).count() == 6
    assert drop_toxic(documents(spark, []), model).collect() == []
