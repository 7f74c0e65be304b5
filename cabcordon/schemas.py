"""Input schemas, and helpers that validate raw columns and conform them to those schemas."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabcordon.config import YELLOW, Fleet


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source_name: str, columns: Sequence[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(columns)}")


class Field(NamedTuple):
    """A column's name and type, plus its raw file names if they differ. A missing optional column is read as null."""

    name: str
    type: str
    raw_names: tuple[str, ...] = ()
    optional: bool = False

    @property
    def raw_name(self) -> str:
        """Default column name in raw files."""
        return self.raw_names[0] if self.raw_names else self.name

    def find(self, columns: Iterable[str]) -> str | None:
        """Return the first case-insensitive match for this field in ``columns``, or ``None``."""
        accepted_names = {name.lower() for name in self.raw_names or (self.name,)}
        return next(
            (column for column in columns if column.lower() in accepted_names), None
        )

    def expression(self, columns: Iterable[str]) -> str:
        """Build the SQL expression that casts and aliases this field from the raw ``columns``."""
        column = self.find(columns)
        source_expr = f"`{column}`" if column else "NULL"
        return f"CAST({source_expr} AS {self.type}) AS {self.name}"


ZONE_LOOKUP = (
    Field("locationid", "bigint"),
    Field("borough", "string"),
    Field("zone_name", "string", ("Zone", "zone_name")),
)
LANDED_FILES = (Field("filename", "string"),)
LISTING_PAGES = (
    Field("page_id", "bigint"),
    Field("fetched_at", "timestamp_ntz"),
    Field("html", "string"),
)
WEATHER_RESPONSES = (
    Field("response_id", "bigint"),
    Field("site", "string"),
    Field("fetched_at", "timestamp_ntz"),
    Field("body", "string"),
)
DAILY_WEATHER = (Field("trip_date", "date"), Field("precipitation", "double"))

# Trip columns that are only read and required when a job requests them.
_EXTRA_TRIP_FIELDS = {
    "source_file": Field("source_file", "string"),
    "issued_at": Field("issued_at", "timestamp_ntz"),
    "vendor_id": Field("vendor_id", "bigint", ("vendor_id", "VendorID")),
    "rate_code": Field("rate_code", "int", ("rate_code", "RatecodeID")),
    "payment_type": Field("payment_type", "int"),
    "extra": Field("extra", "double"),
    "tolls_amount": Field("tolls_amount", "double"),
    "airport_fee": Field("airport_fee", "double", optional=True),
}

# Extra columns that make up the total amount, together with fare, tip and surcharge.
OTHER_CHARGES = ("extra", "tolls_amount", "airport_fee")


def get_trip_fields(
    fleet: Fleet, extra_columns: Iterable[str] = ()
) -> tuple[Field, ...]:
    """Return the fields of a fleet's trip files: the unified trip fields followed by ``extra_columns``."""
    return (
        Field("pickup_time", "timestamp_ntz", (fleet.pickup_column,)),
        Field("dropoff_time", "timestamp_ntz", (fleet.dropoff_column,)),
        Field("pickup_loc", "bigint", ("pulocationid",)),
        Field("dropoff_loc", "bigint", ("dolocationid",)),
        Field("trip_distance", "double"),
        Field("fare", "double", ("fare_amount",)),
        Field("tip_amount", "double"),
        Field("total_amount", "double"),
        Field("congestion_surcharge", "double"),
        *(_EXTRA_TRIP_FIELDS[name] for name in extra_columns),
    )


TRIP_COLUMNS = ("taxi_type", *(field.name for field in get_trip_fields(YELLOW)))


def build_raw_schema(fields: Iterable[Field]) -> str:
    """Build a DDL schema string for a reader, using the fields' raw names."""
    return ", ".join(f"{field.raw_name} {field.type}" for field in fields)


def find_missing_columns(columns: Sequence[str], fields: Iterable[Field]) -> list[str]:
    """Return the raw names of required fields that are missing from ``columns``."""
    return [
        field.raw_name
        for field in fields
        if not field.optional and field.find(columns) is None
    ]


def conform_to_schema(
    raw_df: DataFrame, fields: Sequence[Field], source_name: str
) -> DataFrame:
    """Select, rename and cast fields; raise ``MissingColumnsError`` for the source if a required one is missing."""
    columns = raw_df.columns
    if missing_columns := find_missing_columns(columns, fields):
        raise MissingColumnsError(source_name, missing_columns)
    return raw_df.selectExpr(*(field.expression(columns) for field in fields))
