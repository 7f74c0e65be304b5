"""Synthetic control estimates of each zone location's demand without pricing, using donors outside the zone.

The baseline is the pooled donor series, scaled to the location's pre-period demand. A ridge regression then upweights
donors with similar pre-period residuals from that pool (see Ben-Michael, Feller and Rothstein, "The Augmented
Synthetic Control Method", 2021). The regression is solved in its dual form, over months rather than locations, so it
needs no pairwise join of locations and only month-by-month sums are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from cabcordon.config import DEFAULTS
from cabcordon.functions.arithmetic import (
    collection_literal,
    percent_change,
    sum_or_zero,
)
from cabcordon.functions.clock import month_of, period_of
from cabcordon.functions.vectors import dot, array_literal, matrix_vector_product
from cabcordon.session import map_concurrently, create_small_df
from cabcordon.workspace import materialize

_FLEET_EFFECTS_SCHEMA = (
    "locationid bigint, observed_trips bigint, synthetic_trips double, monthly_gap double, variance double, "
    "earlier_months bigint, priced_months bigint"
)

# Ridge penalty grid, in units of the donors' mean sum of squares per month.
_RIDGE_PENALTIES = np.logspace(-3, 4, 29)


class _RidgeModel(NamedTuple):
    """Ridge regression of a location's total post-period residual on its pre-period residuals."""

    error: float
    # The dot product with a location's residuals gives the part of that total not explained by the regression.
    contrast: np.ndarray
    inverse_gram: np.ndarray


def pricing_impact(
    trips: DataFrame,
    zone: DataFrame,
    periods: Mapping[str, Sequence[str]],
    pricing_start_year: int = DEFAULTS.years.after,
) -> DataFrame:
    """Compare observed and synthetic pickups from ``pricing_start_year``, for zone locations and others with pickups.

    Each fleet is modelled over its own ``periods``, and the results are summed. ``priced_trips`` counts all of a
    location's post-period pickups. ``observed_trips`` counts only comparable ones: from fleets with pre-period pickups
    there, in months for which they supplied data. ``earlier_months`` and ``priced_months`` total those months across
    fleets. If no fleet can be modelled, the estimates are null and ``reason`` gives the cause.

    Donors get the same analysis as leave-one-out placebos (see ``role``).
    ``gap_score`` is the mean monthly gap standardised by the location's pre-period noise, and ``p_value`` is the
    fraction of placebos with an absolute score at least as large.
    """
    spark = trips.sparkSession
    pickups = trips.dropna(subset="pickup_loc").withColumnRenamed(
        "pickup_loc", "locationid"
    )
    counts = pickups.groupBy(
        "taxi_type", "locationid", month_of("pickup_time").alias("month")
    ).count()
    treated = zone.distinct().withColumn("is_donor", lit(False))
    counts = counts.withColumn("period", period_of("month")).join(
        treated, "locationid", "full"
    )
    counts = materialize(counts.fillna({"is_donor": True}), "pickups")

    def estimate_fleet(fleet: str) -> DataFrame:
        return _estimate_fleet_effects(
            counts.filter(col("taxi_type") == fleet), periods[fleet], pricing_start_year
        )

    fleet_effects = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, estimate_fleet, periods),
        create_small_df(spark, [], _FLEET_EFFECTS_SCHEMA),
    )
    effects = fleet_effects.groupBy("locationid").agg(
        *(F.sum(name).alias(name) for name in fleet_effects.columns[1:])
    )
    is_priced = col("period") >= str(pricing_start_year)
    locations = counts.groupBy("locationid", "is_donor").agg(
        sum_or_zero(when(is_priced, col("count"))).alias("priced_trips"),
        count_if(~is_priced).alias("history"),
    )

    observed = col("observed_trips")
    synthetic = col("synthetic_trips")
    reason = when(col("history") == 0, "no_earlier_pickups").otherwise(
        "no_comparable_months"
    )
    return (
        locations.join(effects, "locationid", "left")
        .select(
            "locationid",
            when(col("is_donor"), "placebo").otherwise("zone").alias("role"),
            "priced_trips",
            zeroifnull(observed).alias("observed_trips"),
            synthetic,
            (observed - synthetic).alias("effect_trips"),
            percent_change(synthetic, observed).alias("effect_pct"),
            (col("monthly_gap") / sqrt("variance")).alias("gap_score"),
            *(
                zeroifnull(name).alias(name)
                for name in ("earlier_months", "priced_months")
            ),
            when(synthetic.isNull(), reason).alias("reason"),
        )
        .transform(_with_p_values)
    )


def _estimate_fleet_effects(
    counts: DataFrame, periods: Sequence[str], pricing_start_year: int
) -> DataFrame:
    """Estimate a fleet's effects at locations with pre-period pickups; empty unless donors have pre and post data."""
    pre_mask = np.array(
        [period < str(pricing_start_year) for period in periods], dtype=bool
    )
    panel = materialize(_monthly_pickups(counts, periods), "panel")
    panel = panel.withColumn("size", _masked_sum("pickups", pre_mask)).filter(
        col("size") > 0
    )

    donor_totals = _vector_sum(panel.filter("is_donor"), col("pickups"), len(periods))
    if not (donor_totals[pre_mask].any() and donor_totals[~pre_mask].any()):
        return create_small_df(counts.sparkSession, [], _FLEET_EFFECTS_SCHEMA)

    panel = _with_residuals(panel, donor_totals, pre_mask)
    return _estimate_effects(
        panel, _fit_ridge_gcv(panel.filter("is_donor"), pre_mask), pre_mask
    )


def _monthly_pickups(counts: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return one row per location with ``is_donor`` and a ``pickups`` array aligned with ``periods``."""
    series = (
        counts.filter(col("period").isin(list(periods)))
        .groupBy("locationid", "is_donor")
        .agg(
            map_from_entries(collect_list(struct("period", "count"))).alias("by_period")
        )
    )
    period_array = collection_literal(list(periods), "array<string>")
    pickups = transform(
        period_array,
        lambda period: coalesce(try_element_at("by_period", period), lit(0.0)),
    )
    return series.select("locationid", "is_donor", pickups.alias("pickups"))


def _with_residuals(
    panel: DataFrame, donor_totals: np.ndarray, pre_mask: np.ndarray
) -> DataFrame:
    """Add monthly residuals (``strays``) from the location's ``share`` of the donor totals, divided by ``scale``.

    The scale is the square root of the mean count, which normalises Poisson noise to about 1 for any location size.
    """
    share = col("size") / float(donor_totals[pre_mask].sum())
    scale = sqrt(col("size") / int(pre_mask.sum()))
    residuals = zip_with(
        "pickups",
        array_literal(donor_totals),
        lambda observed, pooled: (observed - share * pooled) / scale,
    )
    return panel.withColumns({"share": share, "scale": scale, "strays": residuals})


def _fit_ridge_gcv(donors: DataFrame, pre_mask: np.ndarray) -> _RidgeModel:
    """Fit a ridge model on the donors for each penalty and select the best by generalised cross-validation."""
    num_months = len(pre_mask)
    num_pre_months = int(pre_mask.sum())
    num_donors = donors.count()
    outer_product = flatten(
        transform(
            "strays", lambda left: transform("strays", lambda right: left * right)
        )
    )
    gram = _vector_sum(donors, outer_product, num_months**2).reshape(
        num_months, num_months
    )
    pre_idx = np.ix_(pre_mask, pre_mask)

    def fit(penalty: float) -> _RidgeModel:
        inverse = np.zeros_like(gram)
        inverse[pre_idx] = np.linalg.inv(
            gram[pre_idx] + penalty * np.eye(num_pre_months)
        )
        contrast = ~pre_mask - inverse @ gram @ ~pre_mask
        # Subtract one degree of freedom for the pooled baseline.
        residual_dof = max(num_donors - 1 - np.trace(inverse @ gram), 1e-9)
        return _RidgeModel(
            contrast @ gram @ contrast / residual_dof**2, contrast, inverse
        )

    penalty_scale = max(np.trace(gram[pre_idx]) / num_pre_months, 1.0)
    return min(
        map(fit, _RIDGE_PENALTIES * penalty_scale), key=lambda ridge: ridge.error
    )


def _estimate_effects(
    panel: DataFrame, ridge: _RidgeModel, pre_mask: np.ndarray
) -> DataFrame:
    is_donor = col("is_donor")
    # Leave-one-out corrections: dividing by these excludes a donor from the pool and from the regression.
    pool_correction = 1 - when(is_donor, col("share")).otherwise(0.0)
    leverage_correction = 1 - when(
        is_donor, dot("strays", matrix_vector_product(ridge.inverse_gram, "strays"))
    ).otherwise(0.0)

    gap = dot("strays", array_literal(ridge.contrast)) / leverage_correction
    variance = _masked_sum(
        transform("strays", lambda residual: residual * residual), pre_mask
    ) / int(pre_mask.sum())
    observed = _masked_sum("pickups", ~pre_mask)
    synthetic = greatest(observed - gap * col("scale") / pool_correction, lit(0.0))
    return panel.filter(pool_correction > 0).select(
        "locationid",
        observed.cast("bigint").alias("observed_trips"),
        synthetic.alias("synthetic_trips"),
        (gap * col("scale") / int((~pre_mask).sum())).alias("monthly_gap"),
        (greatest(variance, lit(1.0)) * col("scale") ** 2).alias("variance"),
        lit(int(pre_mask.sum())).alias("earlier_months"),
        lit(int((~pre_mask).sum())).alias("priced_months"),
    )


def _with_p_values(effects: DataFrame) -> DataFrame:
    is_scored = isnotnull("gap_score")
    is_placebo = is_scored & (col("role") == "placebo")
    self_count = (~is_placebo).cast("int")
    # An unpartitioned window is acceptable here because there is only one row per location.
    gap_window = Window.orderBy(F.abs("gap_score").desc())
    extreme_count = count_if(is_placebo).over(gap_window)
    placebo_count = count_if(is_placebo).over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return effects.withColumn(
        "p_value",
        when(is_scored, (extreme_count + self_count) / (placebo_count + self_count)),
    )


def _masked_sum(vector: Column | str, mask: np.ndarray) -> Column:
    return dot(vector, array_literal(mask.astype(float)))


def _vector_sum(df: DataFrame, vector: Column, length: int) -> np.ndarray:
    sums = np.zeros(length)
    for position, value in (
        df.select(posexplode(vector)).groupBy("pos").sum("col").collect()
    ):
        sums[position] = value
    return sums
