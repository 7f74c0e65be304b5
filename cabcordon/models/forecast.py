"""Counterfactual forecast of daily demand without pricing."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cos,
    dayofweek,
    dayofyear,
    greatest,
    lit,
    log1p,
    sin,
    sqrt,
)

from cabcordon.config import DEFAULTS, PolicyYears
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize

_YEARLY_HARMONICS = 3
_DAYS_PER_YEAR = 365.25


def forecast_demand(
    daily_counts: DataFrame, weather: DataFrame, years: PolicyYears = DEFAULTS.years
) -> DataFrame:
    """Fit weekday, seasonal and rain effects on the pre-pricing year and predict the priced year's ``expected_trips``.

    Only days present in ``weather`` are included. The model fits the square root of the trip count, which stabilises
    the variance across busy and quiet days and keeps forecasts non-negative.
    """
    year = F.year("trip_date")
    days = materialize(
        daily_counts.filter(year.isin(*years)).join(
            broadcast_if_small(weather), "trip_date"
        ),
        "days",
    )
    days = days.withColumns(
        {"features": _feature_vector(), "label": sqrt("trip_count")}
    )
    train_df, forecast_df = (days.filter(year == policy_year) for policy_year in years)
    if train_df.isEmpty():
        return forecast_df.select(
            "trip_date", "trip_count", lit(0.0).alias("expected_trips")
        )

    model = LinearRegression(solver="normal", regParam=0.02).fit(train_df)
    expected = greatest("prediction", lit(0.0)) ** 2
    return model.transform(forecast_df).select(
        "trip_date", "trip_count", expected.alias("expected_trips")
    )


def _feature_vector() -> Column:
    rain = greatest("precipitation", lit(0.0))
    angle = dayofyear("trip_date") * (2 * math.pi / _DAYS_PER_YEAR)
    weekday_dummies = (
        (dayofweek("trip_date") == day).cast("double") for day in range(1, 8)
    )
    fourier_terms = (
        fn(angle * harmonic)
        for harmonic in range(1, _YEARLY_HARMONICS + 1)
        for fn in (sin, cos)
    )
    return array_to_vector(
        array(*weekday_dummies, *fourier_terms, (rain > 0).cast("double"), log1p(rain))
    )
