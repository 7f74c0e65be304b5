"""Audit configuration and taxi fleet definitions."""

import calendar
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

PERIOD_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


@dataclass(frozen=True)
class Fleet:
    """File prefix and timestamp column names for a taxi fleet."""

    taxi_type: str
    file_prefix: str
    pickup_column: str
    dropoff_column: str

    def filename(self, period: str) -> str:
        """Return this fleet's trip file name for a YYYY-MM period."""
        return f"{self.file_prefix}_tripdata_{period}.parquet"


YELLOW = Fleet("Yellow", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = Fleet("Green", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
FLEETS = (YELLOW, GREEN)


class GhostLimits(NamedTuple):
    """Thresholds for flagging ghost (implausible) trips."""

    max_mph: float = 65
    min_minutes: float = 1
    max_short_fare: float = 20


class PolicyYears(NamedTuple):
    """The last year without road pricing and the first year with it."""

    before: int = 2024
    after: int = 2025


@dataclass(frozen=True)
class AuditConfig:
    """User-configurable settings for an audit run."""

    # Cleaning: pickups before this year are treated as timestamp errors.
    first_year: int = 2023
    limits: GhostLimits = GhostLimits()

    # Congestion zone: one borough, minus locations whose name contains an excluded keyword.
    zone_borough: str = "Manhattan"
    zone_excludes: tuple[str, ...] = ("Harlem", "Inwood", "Washington Heights")

    # Zone entries are audited from this year on; impact studies compare the two policy years.
    audit_from_year: int = 2024
    years: PolicyYears = PolicyYears()

    # The period to impute until its data arrives, and the weight of each donor period.
    imputed_period: str = "2025-12"
    donor_weights: tuple[tuple[str, float], ...] = (("2023-12", 0.3), ("2024-12", 0.7))

    # A trip file link must contain every keyword in link_all_of and at least one in link_any_of.
    link_all_of: tuple[str, ...] = ("2025", "parquet")
    link_any_of: tuple[str, ...] = ("yellow", "green")

    # The rain analysis reads the daily weather table at weather_cache if set, otherwise the responses for weather_site.
    weather_cache: str | None = None
    weather_site: str = "central"

    def __post_init__(self) -> None:
        if self.years.before >= self.years.after:
            raise ValueError(
                f"the year before pricing must precede the year after it: {self.years}"
            )
        if not self.donor_weights:
            raise ValueError("at least one donor period is needed")
        for period in (
            self.imputed_period,
            *(donor for donor, _ in self.donor_weights),
        ):
            if not re.fullmatch(PERIOD_PATTERN, period):
                raise ValueError(f"{period!r} is not a period written YYYY-MM")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Build a configuration from parsed JSON, using defaults for omitted settings."""
        converters = {
            "limits": lambda value: GhostLimits(**value),
            "years": lambda value: PolicyYears(**value),
            "donor_weights": lambda value: tuple(value.items()),
            "zone_excludes": _words,
            "link_all_of": _words,
            "link_any_of": _words,
        }
        converted = {
            name: convert(settings[name])
            for name, convert in converters.items()
            if name in settings
        }
        return cls(**{**settings, **converted})

    def to_dict(self, names: Iterable[str]) -> dict[str, Any]:
        """Serialize the named settings in the format accepted by ``from_dict``."""
        nested = {"limits": self.limits._asdict(), "years": self.years._asdict()}
        nested["donor_weights"] = dict(self.donor_weights)
        return {name: nested.get(name, getattr(self, name)) for name in names}

    @property
    def donor_files(self) -> list[str]:
        """Names of the source files used for imputation."""
        return [
            fleet.filename(period)
            for period, _ in self.donor_weights
            for fleet in FLEETS
        ]

    @property
    def imputed_dataset(self) -> str:
        """Output dataset name for the imputed period, such as ``imputed_december_2025``."""
        year, month = self.imputed_period.split("-")
        return f"imputed_{calendar.month_name[int(month)].lower()}_{year}"

    @property
    def periods(self) -> list[str]:
        """All YYYY-MM periods from ``first_year`` through ``years.after``, inclusive."""
        years = range(self.first_year, self.years.after + 1)
        return [f"{year}-{month:02d}" for year in years for month in range(1, 13)]


def _words(value: str | list[str]) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(value)


DEFAULTS = AuditConfig()

CLEANING_SETTINGS = ("first_year", "limits")
ZONE_SETTINGS = ("zone_borough", "zone_excludes")
ENTRY_SETTINGS = (*CLEANING_SETTINGS, *ZONE_SETTINGS, "audit_from_year")
LINK_SETTINGS = ("link_all_of", "link_any_of")

# The settings each published dataset depends on. They are stored with the dataset and compared before it is reused.
DATASET_SETTINGS = {
    **dict.fromkeys(("audit_log", "clean_trips"), CLEANING_SETTINGS),
    **dict.fromkeys(
        ("monthly_kpis", "crowding_out", "dashboard_zone_counts"), CLEANING_SETTINGS
    ),
    **dict.fromkeys(
        (
            "leakage_trips",
            "compliance_stats",
            "top_leakage_pickups",
            "dashboard_leakage",
        ),
        ENTRY_SETTINGS,
    ),
    "congestion_zone": ZONE_SETTINGS,
    "q1_yellow_green": (*ZONE_SETTINGS, "years"),
    "border_effect": (*CLEANING_SETTINGS, *ZONE_SETTINGS, "years"),
    "velocity_heatmap": (*CLEANING_SETTINGS, *ZONE_SETTINGS),
    "rain_tax": (*CLEANING_SETTINGS, "weather_cache", "weather_site"),
    "weather_cache": ("weather_site",),
    "pending_downloads": LINK_SETTINGS,
}
