"""Jobs that analyse boroughs, routes and the trip network."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import communities, flow_rank, kpis, rings, routes, sketches
from cabcordon.plans.views import open_views


def borough_kpi_cube(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Build a cube of trip counts and revenue by fleet, year and pickup borough, for dashboard filters."""
    views = open_views(spark, data_dir, config)
    return kpis.build_borough_cube(views.clean(), views.lookup)


def route_matrix(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute trip count, revenue and typical travel time per route and year."""
    return routes.build_route_matrix(open_views(spark, data_dir, config).clean())


def route_fare_outliers(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Flag fares above three times their route's median as possible overcharging that the ghost trip rules miss."""
    return routes.find_fare_outliers(open_views(spark, data_dir, config).clean())


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate each fleet's number of distinct routes and route-hour pairs per month and per year."""
    return sketches.estimate_distinct_routes(
        open_views(spark, data_dir, config).clean()
    )


def border_rings(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Infer each location's hop distance to the zone from short trips, to refine the border without map data."""
    views = open_views(spark, data_dir, config)
    return rings.compute_border_rings(views.clean(), views.lookup, views.zone)


def location_flow_rank(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Rank locations by PageRank on the trip network, before and after pricing."""
    return flow_rank.compute_pagerank(
        open_views(spark, data_dir, config).clean(), config.years
    )


def travel_communities(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Detect communities of locations in the trip network, to check whether the zone boundary splits any."""
    views = open_views(spark, data_dir, config)
    return communities.detect_travel_communities(views.clean(), views.lookup)
