"""Surcharge non-payment risk for zone entries, predicted from features available at pickup time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, hour, lit

from cabcordon.config import DEFAULTS
from cabcordon.functions.clock import in_years, year_start
from cabcordon.functions.trips import paid_surcharge
from cabcordon.workspace import materialize

_INPUTS = ("taxi_type", "vendor_id", "rate_code", "pickup_time", "pickup_loc")
_HOURS_PER_DAY_PART = 4
_HASHED_FEATURES = 2**14
# Each log-odds coefficient has a normal prior with standard deviation 0.5, which matters less as the data grows.
_PRIOR_PRECISION = 4


def score_later_entries(
    entries: DataFrame, training_year: int = DEFAULTS.years.before
) -> DataFrame:
    """Fit a logistic regression on ``training_year`` and return later entries with ``leaked`` and predicted ``risk``.

    All features are categorical, so the solver iterates over aggregated counts rather than individual entries.
    Feature hashing needs no vocabulary and handles unseen values.
    """
    feature_cols = {name: col(name) for name in _INPUTS if name != "pickup_time"}
    feature_cols["day_part"] = floor(hour("pickup_time") / _HOURS_PER_DAY_PART)
    # A missing code is informative about how a trip was booked, so treat null as its own category.
    categories = {
        f"{name}_level": coalesce(value.cast("string"), lit("null"))
        for name, value in feature_cols.items()
    }
    labelled = entries.select(
        *_INPUTS, (~paid_surcharge()).alias("leaked")
    ).withColumns(categories)

    train_df = labelled.filter(in_years("pickup_time", training_year))
    cell_counts = materialize(
        train_df.groupBy(
            *categories, col("leaked").cast("double").alias("label")
        ).count(),
        "cells",
    )
    scoring_df = labelled.filter(col("pickup_time") >= year_start(training_year + 1))

    num_examples = cell_counts.agg(F.sum("count")).first()[0]
    if not num_examples:
        return scoring_df.select(*_INPUTS, "leaked", lit(0.5).alias("risk"))

    hasher = FeatureHasher(
        inputCols=list(categories), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    penalty = _PRIOR_PRECISION / num_examples
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-3
    )
    model = regression.fit(hasher.transform(cell_counts))
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *_INPUTS, "leaked", vector_to_array(col("probability"))[1].alias("risk")
    )
