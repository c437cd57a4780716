"""Predict the probability that a transaction fails, using only features available at transaction time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_expired
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.star import with_details
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.runtime.session import create_small_df

CATEGORICAL_FEATURES = (
    "transaction_type",
    "currency_code",
    "time_of_day",
    "merchant_category",
    "merchant_country",
    "cashout_channel",
    "card_type",
    "card_expired",
)
FEATURE_COLUMNS = (*CATEGORICAL_FEATURES, "log_amount")

HOURS_PER_PERIOD = 3

NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 30

# The aggregated examples are repartitioned and sorted by value, so the fit does not depend on file layout.
COMBINATIONS_PER_TASK = 200_000

# L2 regularization strength, in rows. It mainly affects rare feature values and weakens as the data grows.
REGULARIZATION_ROWS = 5.0


def build_failure_features(
    txns: DataFrame, purchase: DataFrame, cashout: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return each transaction's ``FEATURE_COLUMNS`` and its ``failed`` label, which is null while pending.

    Card status, ``updated_at`` and the authorisation code are excluded to avoid target leakage.
    """
    card_attributes = cards.select(
        "card_id", "card_type", "expiry_year", "expiry_month"
    )
    txns_with_card = lookup_join(
        txns, card_attributes, "card_id", "left", spread_by="transaction_id"
    )
    derived_columns = {
        "failed": F.when(F.col("status") != "PENDING", F.col("status") == "FAILED"),
        "time_of_day": F.floor(F.hour("transaction_date") / HOURS_PER_PERIOD),
        "card_expired": is_expired("transaction_date"),
        "log_amount": F.log1p(F.abs("amount")),
    }
    return (
        with_details(txns_with_card, {"purchase": purchase, "cashout": cashout})
        .withColumns(derived_columns)
        .select("transaction_id", "failed", *FEATURE_COLUMNS)
    )


@temporary_tables()
def train_failure_model(inputs: DataFrame, folder: str) -> None:
    """Fit a logistic regression on all labelled rows from ``build_failure_features`` and save it to a new folder.

    Rows with identical features and label are aggregated into weighted examples, which gives the same
    fit from far fewer rows. One example with null features is added per class, so training succeeds
    even if a class is missing from the data. Features are hashed, so scoring needs no vocabulary.
    """
    weighted_examples, (num_combinations, num_rows) = materialize_measured(
        inputs.filter("failed IS NOT NULL")
        .groupBy(*FEATURE_COLUMNS, F.col("failed").cast("int").alias("label"))
        .count(),
        F.struct(F.count("*"), F.sum("count")),
    )
    placeholder_examples = create_small_df(
        inputs.sparkSession, [(0, 1), (1, 1)], "label int, count bigint"
    )
    training_df = (
        union_by_name([weighted_examples, placeholder_examples])
        .repartition(1 + num_combinations // COMBINATIONS_PER_TASK, *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS, "label")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        categoricalCols=list(CATEGORICAL_FEATURES),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_ROWS / (num_rows or 1),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    Pipeline(stages=[hasher, classifier]).fit(training_df).save(folder)


def predict_failures(inputs: DataFrame, folder: str) -> DataFrame:
    """Return each transaction's label and failure probability (``score``), using the model saved in ``folder``."""
    predictions = PipelineModel.load(folder).transform(inputs)
    return predictions.select(
        "transaction_id",
        "failed",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
