"""Views of the trip data that are shared across jobs."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabcordon.config import AuditConfig
from cabcordon.operators import cleaning, leakage, speed, zones
from cabcordon.sources.datasets import Datasets
from cabcordon.sources.inputs import InputSource, open_inputs

_log = logging.getLogger(__name__)


class Views:
    """Lazy views of the inputs for one configuration. ``extra_columns`` lists additional trip columns to include.

    No intermediate results are materialized, so a job reads only the columns it uses, in a single fused scan.
    """

    def __init__(self, inputs: InputSource, config: AuditConfig):
        self.inputs = inputs
        self.config = config

    @cached_property
    def lookup(self) -> DataFrame:
        """Lookup table of all known locations."""
        return self.inputs.zone_lookup()

    @cached_property
    def zone(self) -> DataFrame:
        """Location IDs in the congestion zone."""
        borough = self.config.zone_borough
        excludes = self.config.zone_excludes
        return self._view(
            "congestion_zone",
            lambda: zones.congestion_zone(self.lookup, borough, excludes),
        )

    @cached_property
    def border(self) -> DataFrame:
        """Location IDs outside the congestion zone but in the same borough."""
        return zones.get_border_zones(self.lookup, self.zone, self.config.zone_borough)

    def trips(self, *extra_columns: str) -> DataFrame:
        """Return all trips from both fleets."""
        return self._view("unified_trips", lambda: self.inputs.trips(*extra_columns))

    def metrics(self, *extra_columns: str) -> DataFrame:
        """Return trips from ``config.first_year`` onward, with duration and speed."""
        return cleaning.trip_metrics(self.trips(*extra_columns), self.config.first_year)

    def clean(self, *extra_columns: str) -> DataFrame:
        """Return trips that are not flagged as ghost trips."""
        return self._view(
            "clean_trips",
            lambda: cleaning.clean_trips(
                self.metrics(*extra_columns), self.config.limits
            ),
        )

    def entries(self, *extra_columns: str) -> DataFrame:
        """Return clean trips that entered the zone in the audited years."""
        return zones.filter_zone_entries(
            self.clean(*extra_columns), self.zone, self.config.audit_from_year
        )

    def leaks(self, *extra_columns: str) -> DataFrame:
        """Return zone entries that paid no surcharge."""
        return self._view(
            "leakage_trips", lambda: leakage.leakage_trips(self.entries(*extra_columns))
        )

    def zone_speeds(self) -> DataFrame:
        """Return clean trips picked up in the zone, with weekday, hour and speed."""
        return speed.add_speed_features(
            zones.filter_zone_pickups(self.clean(), self.zone)
        )

    def _view(self, dataset: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Resolve a view that the audit also publishes as ``dataset``."""
        return build_df()


class PublishedViews(Views):
    """Views backed by published datasets. Extra columns are ignored, and a missing dataset raises an error."""

    def __init__(self, inputs: InputSource, datasets: Datasets):
        super().__init__(inputs, datasets.config)
        self.datasets = datasets
        self._published: dict[str, DataFrame] = {}

    def publish(self, dataset: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and read it back. Later views of the dataset reuse the returned DataFrame."""
        self._published[dataset] = self.datasets.publish(dataset, df)
        return self._published[dataset]

    def _view(self, dataset: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return (
            self._published[dataset]
            if dataset in self._published
            else self.datasets.read(dataset)
        )


class OutputViews(PublishedViews):
    """Views that reuse published datasets if they were built with the current settings.

    Missing or stale datasets are recomputed from the nearest up-to-date upstream dataset, falling back to the inputs.
    """

    def _view(self, dataset: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        if self.datasets.is_current(dataset):
            return super()._view(dataset, build_df)
        if self.datasets.is_complete(dataset):
            _log.warning(
                "not using %s, which was made with other settings",
                self.datasets.path(dataset),
            )
        return build_df()


def open_views(spark: SparkSession, data_dir: str, config: AuditConfig) -> Views:
    """Create views over the inputs in ``data_dir``."""
    return Views(open_inputs(spark, data_dir), config)


def open_output(
    spark: SparkSession, data_dir: str, out_dir: str | None, config: AuditConfig
) -> OutputViews:
    """Create views for a job that publishes to ``out_dir`` and reuses the datasets already there."""
    return OutputViews(
        open_inputs(spark, data_dir), Datasets(spark, out_dir, config=config)
    )
