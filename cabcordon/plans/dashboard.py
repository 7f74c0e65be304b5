"""Jobs that feed the dashboard.

The first three publish summaries. The others read the summaries published in ``out_dir``, and scan the trips only
to rebuild a summary that is missing or was built with a different configuration.
"""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import dashboard
from cabcordon.plans.stages import publish
from cabcordon.plans.views import open_output
from cabcordon.session import map_concurrently


def monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``monthly_kpis``: trip count, revenue, surcharge revenue, mean distance and mean duration per month."""
    return publish(open_output(spark, data_dir, out_dir, config), "monthly_kpis")


def dashboard_zone_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``dashboard_zone_counts``: trip count and revenue per pickup location."""
    return publish(
        open_output(spark, data_dir, out_dir, config), "dashboard_zone_counts"
    )


def dashboard_leakage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish ``dashboard_leakage``: the monthly count and revenue of trips with surcharge leakage."""
    return publish(open_output(spark, data_dir, out_dir, config), "dashboard_leakage")


def annual_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Compute the annual KPIs for the post-pricing year."""
    (monthly,) = _published(spark, data_dir, out_dir, config, "monthly_kpis")
    return dashboard.compute_annual_kpis(monthly, config.years.after)


def before_after_pricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Compare trips, revenue and duration before and after pricing, without correcting for missing months."""
    (monthly,) = _published(spark, data_dir, out_dir, config, "monthly_kpis")
    return dashboard.compare_annual_kpis(monthly, config.years)


def velocity_pivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Pivot the mean speed in the zone into a weekday-by-hour matrix."""
    return dashboard.pivot_velocity_heatmap(
        *_published(spark, data_dir, out_dir, config, "velocity_heatmap")
    )


def top_revenue_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Return the top ten pickup locations by revenue."""
    return dashboard.get_top_revenue_zones(
        *_published(spark, data_dir, out_dir, config, "dashboard_zone_counts")
    )


def dashboard_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Combine the monthly trip, revenue, surcharge, tipping and leakage series, ordered by month."""
    summaries = _published(
        spark,
        data_dir,
        out_dir,
        config,
        "monthly_kpis",
        "crowding_out",
        "dashboard_leakage",
    )
    return dashboard.build_dashboard_trends(*summaries)


def _published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    config: AuditConfig,
    *names: str
) -> list[DataFrame]:
    """Read the named summaries from the output directory, first publishing any that are missing or stale."""
    views = open_output(spark, data_dir, out_dir, config)

    def read_or_publish(name: str) -> DataFrame:
        return (
            views.datasets.read(name)
            if views.datasets.is_current(name)
            else publish(views, name)
        )

    return map_concurrently(spark, read_or_publish, names)
