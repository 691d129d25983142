"""A naive Bayes classifier that is trained by aggregation and applied without a shuffle.

MLlib's additive smoothing adds the same count to every label, so a word seen once strongly favours the rarest labels.
Here each feature is smoothed towards the class priors, which limits the influence of rare words such as company names.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.features import word_features

# Caps the model size regardless of the data: the number of hash slots is this divided by the number of labels.
_MODEL_WEIGHTS = 2**22
# Smoothing strength: a feature needs this many occurrences for its label counts to weigh as much as the class priors.
_PRIOR_ROWS = 20


def _count_by_label_and_slot(
    train_df: DataFrame,
    label_col: str,
    text_col: str,
    attributes: Sequence[Column],
    num_slots: int,
) -> DataFrame:
    """Count rows per label and feature slot. Texts and attributes repeat, so they are aggregated before exploding."""
    attribute_cols = {
        f"attribute_{index}": attribute for index, attribute in enumerate(attributes)
    }
    by_text = (
        train_df.groupBy(label_col, text_col)
        .count()
        .select(label_col, "count", F.explode(word_features(text_col)))
    )
    by_attributes = (
        train_df.withColumns(attribute_cols).groupBy(label_col, *attribute_cols).count()
    )
    features = by_text.union(
        by_attributes.select(label_col, "count", F.explode(F.array(*attribute_cols)))
    )
    return features.groupBy(label_col, F.pmod("col", num_slots).alias("slot")).agg(
        F.sum("count").alias("count")
    )


def fit_naive_bayes(
    train_df: DataFrame, label_col: str, text_col: str, attributes: Sequence[Column]
) -> Column:
    """Fit on ``train_df`` and return the predicted label as a column, which is null if the training set is empty.

    Args:
        label_col: A non-null string column whose values come from a lookup table.
        text_col: A column whose words are used as features.
        attributes: One or more additional features, each as an integer hash.
    """
    label_counts = train_df.groupBy(label_col).count().toArrow().sort_by(label_col)
    if not len(label_counts):
        return F.lit(None).cast("string")
    labels = label_counts[label_col].combine_chunks()
    priors = label_counts["count"].to_numpy() / pc.sum(label_counts["count"]).as_py()

    num_slots = _MODEL_WEIGHTS // len(labels)
    counts = _count_by_label_and_slot(
        train_df, label_col, text_col, attributes, num_slots
    ).toArrow()
    used_slots, rows = np.unique(counts["slot"].to_numpy(), return_inverse=True)
    columns = pc.index_in(counts[label_col], labels).to_numpy()
    # Row 0 stays all zeros and is used for every slot not seen in training.
    weights = np.zeros((len(used_slots) + 1, len(labels)), dtype=np.float32)
    weights[rows + 1, columns] = np.log1p(
        counts["count"].to_numpy() / (_PRIOR_ROWS * priors[columns])
    )
    slot_to_row = np.zeros(num_slots, dtype=np.int32)
    slot_to_row[used_slots] = np.arange(1, len(weights))
    model = train_df.sparkSession.sparkContext.broadcast((weights, slot_to_row))

    @F.arrow_udf("string")
    def predict_label(features: pa.Array) -> pa.Array:
        weights, slot_to_row = model.value
        offsets = features.offsets.to_numpy()
        feature_weights = weights[
            slot_to_row[features.flatten().to_numpy() % num_slots]
        ]
        log_likelihoods = np.add.reduceat(feature_weights, offsets[:-1] - offsets[0])
        return labels.take((log_likelihoods + np.log(priors)).argmax(axis=1))

    return predict_label(F.concat(word_features(text_col), F.array(*attributes)))
