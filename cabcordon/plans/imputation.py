"""Jobs that impute a missing month of trips. They raise ``MissingDonorError`` if a donor file is also missing."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.operators import imputation
from cabcordon.plans.views import open_views
from cabcordon.sources.datasets import Datasets
from cabcordon.sources.inputs import open_inputs


def impute_missing_december(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Publish one row of estimated statistics for the imputed period, unless its actual data has landed."""
    inputs = open_inputs(spark, data_dir)
    is_needed = imputation.is_imputation_needed(inputs.landed_files(), config)
    imputed_df = imputation.impute_period(
        inputs.trips("source_file"), config.donor_weights
    )
    return (
        Datasets(spark, out_dir).publish(config.imputed_dataset, imputed_df)
        if is_needed
        else imputed_df.limit(0)
    )


def impute_december_by_location(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Impute the missing period per fleet and pickup location, so that location metrics can cover a full year."""
    inputs = open_inputs(spark, data_dir)
    imputed_df = imputation.impute_by_location(
        inputs.trips("source_file"), config.donor_weights
    )
    return (
        imputed_df
        if imputation.is_imputation_needed(inputs.landed_files(), config)
        else imputed_df.limit(0)
    )


def annual_kpis_with_imputation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute annual trip and revenue totals, imputing the configured period unless its actual data has landed."""
    views = open_views(spark, data_dir, config)
    imputed_df = None
    if imputation.is_imputation_needed(views.inputs.landed_files(), config):
        imputed_df = imputation.impute_period(
            views.inputs.trips("source_file"), config.donor_weights
        )
    return imputation.compute_imputed_annual_totals(
        views.clean(), imputed_df, config.imputed_period
    )


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw statistics for each month's files, which can be used to impute any period."""
    return imputation.compute_period_stats(
        open_inputs(spark, data_dir).trips("source_file")
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Measure imputation error by backtesting against the months that have actual data."""
    return imputation.backtest_imputation(
        period_stats(spark, data_dir), config.imputed_period, config.donor_weights
    )
