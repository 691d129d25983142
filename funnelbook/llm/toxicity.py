"""Scores toxicity with a factorization machine over hashed terms.

A text is represented as the set of its terms and their stems, so an insult counts the same regardless of its position
or the text's length. Features are hashed into a fixed number of slots, so no vocabulary is needed. Spark hashes a
bounded sample of labelled texts, a single task fits the model, and scoring is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.arrays import to_list_array, map_slices, release_memory
from funnelbook.llm.corpus import doc_id, store, valid_utf8_text
from funnelbook.llm.factorization import (
    FactorizationMachine,
    Occurrences,
    TrainingConfig,
)
from funnelbook.llm.words import Words, split_unspaced_scripts, split_terms, with_stems

TOXICITY_THRESHOLD = 0.3

# Only used slots take memory, so the hash space can be large enough that harmless words rarely collide with insults.
SLOT_BITS = 26

_STEM_LENGTHS = (4, 6)


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash slots of each text's terms and stems."""
    terms = split_unspaced_scripts(split_terms(texts))
    terms = terms.rewrite(with_stems(terms.vocabulary, *_STEM_LENGTHS))
    slots = (terms.hashes() >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    hashed = Words(terms.vocabulary, slots[terms.ids], terms.offsets).distinct()
    return to_list_array(hashed.offsets, hashed.ids.astype(np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine trained on :func:`hashed_terms` features."""

    machine: FactorizationMachine

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic. Null or empty texts are scored on bias alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: pa.array(self.machine.predict(hashed_terms(chunk))), texts
            )

        return toxicity(valid_utf8_text())


def _build_training_set(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``toxic`` and ``slots`` for at most ``max_rows`` distinct labelled texts, in a deterministic order."""

    @F.arrow_udf("array<int>")
    def hash_features(texts: pa.Array) -> pa.Array:
        return map_slices(hashed_terms, texts)

    doc_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = (
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select(doc_id(), valid_utf8_text()).join(F.broadcast(sample), "doc_id")
    deduped = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = store(
        deduped.select(
            F.xxhash64("text").alias("digest"),
            "toxic",
            hash_features("text").alias("slots"),
        )
    )
    return examples.orderBy("digest").limit(max_rows)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the full text of the documents that have a ``doc_id`` and a ``toxic`` flag in ``labels``.

    Label rows containing a null are ignored. Duplicate texts count once, and are toxic if any duplicate is labelled
    toxic. If the training set is empty or has no toxic examples, nothing scores as toxic.

    Args:
        max_rows: The maximum size of the training sample, which is selected by id hash. No other limit applies.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        features = Occurrences.of(
            pa.chunked_array(
                [batch["slots"] for batch in batches], pa.list_(pa.int32())
            )
        )
        is_toxic = pa.chunked_array(
            [batch["toxic"] for batch in batches], pa.bool_()
        ).to_numpy()
        batches.clear()
        release_memory()
        params = vars(FactorizationMachine.fit(features, is_toxic, training))
        del features
        release_memory()
        yield pa.record_batch(
            {name: [np.ravel(values)] for name, values in params.items()}
        )

    schema = "bias array<double>, slots array<int>, weights array<double>, factors array<double>"
    params_table = (
        _build_training_set(docs, labels, max_rows)
        .coalesce(1)
        .mapInArrow(fit_partition, schema)
        .toArrow()
    )
    [bias], slots, weights, factors = (
        column[0].values.to_numpy() for column in params_table.columns
    )
    return ToxicityModel(
        FactorizationMachine(
            bias, slots, weights, factors.reshape(training.factors, len(slots))
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
    return docs.filter(model.score() < threshold)
