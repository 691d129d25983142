"""Predicts win probability and days to close for new deals, using linear models on hashed features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between, is_before
from funnelbook.functions.features import categorical_features, magnitude_features
from funnelbook.plans.matrix.details import is_won, outcome
from funnelbook.rules import TRAINING_CUTOFF
from funnelbook.sources.inputs import Source, open_inputs

AMOUNT_COLUMNS = ("amount", "estimated_value")
DURATION_PREDICTORS = (
    "pipeline_id",
    "owner_id",
    "deal_source",
    "vertical",
    "deal_size",
    "product_type",
)
WIN_PREDICTORS = (*DURATION_PREDICTORS, "sub_vertical", "deal_type")

_NUM_FEATURES = 2**15
# Total L2 penalty, divided by the row count: it shrinks rare categories' weights and weakens as the training set grows.
_REGULARIZATION_STRENGTH = 8.0
_FIT_PARAMS = {"standardization": False, "maxIter": 50, "tol": 1e-4}


def _split_train_test(
    deals: DataFrame, predictors: tuple[str, ...], label_column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` and return the labelled deals created before the cutoff and all deals created on or after it."""
    terms_df = deals.withColumn(
        "terms",
        F.array(
            *categorical_features(*predictors), *magnitude_features(*AMOUNT_COLUMNS)
        ),
    )
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(terms_df)
    is_before_cutoff = is_before("created_at_utc", cutoff)
    return features_df.filter(
        is_before_cutoff & F.isnotnull(label_column)
    ), features_df.filter(~is_before_cutoff)


def deal_win_model(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each new deal's win probability with logistic regression, as an alternative to manual estimates."""
    columns = (
        "deal_id",
        "created_at_utc",
        "is_closed_won",
        "is_closed_lost",
        *WIN_PREDICTORS,
        *AMOUNT_COLUMNS,
    )
    deals = (
        open_inputs(spark, source)
        .read("deals", *columns)
        .withColumn("outcome", outcome())
    )
    train_df, test_df = _split_train_test(deals, WIN_PREDICTORS, "outcome", cutoff)

    train_count, win_count = train_df.agg(
        F.count("*"), F.count_if(F.col("outcome") == 1)
    ).first()
    if win_count in (0, train_count):
        # With fewer than two classes in the training set, fall back to the Laplace-smoothed win rate.
        return test_df.select(
            "deal_id",
            "outcome",
            F.lit((win_count + 1) / (train_count + 2)).alias("win_probability"),
        )
    model = LogisticRegression(
        labelCol="outcome",
        regParam=_REGULARIZATION_STRENGTH / train_count,
        **_FIT_PARAMS
    ).fit(train_df)
    return model.transform(test_df).select(
        "deal_id", "outcome", vector_to_array("probability")[1].alias("win_probability")
    )


def days_to_close_model(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict how many days each new deal will take to win.

    Durations are long-tailed, so the label is log-transformed and the model predicts a typical duration, not the mean.
    """
    columns = (
        "deal_id",
        "created_at_utc",
        "close_date",
        "is_closed_won",
        *DURATION_PREDICTORS,
        *AMOUNT_COLUMNS,
    )
    days_to_close = days_between("created_at_utc", "close_date")
    deals = open_inputs(spark, source).read("deals", *columns)
    deals = deals.withColumn(
        "actual_days", F.when(is_won() & (days_to_close >= 0), days_to_close)
    )
    train_df, test_df = _split_train_test(
        deals, DURATION_PREDICTORS, "actual_days", cutoff
    )

    train_count, min_days, max_days = train_df.agg(
        F.count("*"), F.min("actual_days"), F.max("actual_days")
    ).first()
    if min_days == max_days:
        return test_df.select(
            "deal_id",
            "actual_days",
            F.lit(float(min_days or 0)).alias("predicted_days"),
        )
    regression = LinearRegression(
        regParam=_REGULARIZATION_STRENGTH / train_count, solver="l-bfgs", **_FIT_PARAMS
    )
    model = regression.fit(train_df.withColumn("label", F.log1p("actual_days")))
    clipped_prediction = F.least(
        F.greatest(F.expm1("prediction"), F.lit(min_days)), F.lit(max_days)
    )
    return model.transform(test_df).select(
        "deal_id", "actual_days", clipped_prediction.alias("predicted_days")
    )
