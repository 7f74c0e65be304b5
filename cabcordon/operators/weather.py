"""Extract daily precipitation from the JSON responses of a weather archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    exists,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from cabcordon.config import DEFAULTS
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize

# Composite key that identifies a response and orders responses by recency.
RESPONSE_KEYS = ["fetched_at", "response_id"]
_RECENCY_TYPE = "struct<fetched_at: timestamp_ntz, response_id: bigint, position: int>"

# The body is wrapped in an envelope before parsing; otherwise Spark would ignore text after its closing brace.
_ENVELOPE_SCHEMA = "answer struct<daily: struct<time: array<string>, precipitation_sum: array<double>>>, closed boolean, broken string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``readings`` (``trip_date``, ``precipitation``) or an error code in ``problem``.

    Validation is all-or-nothing per response: ``daily.time`` must be an array of valid dates, and
    ``daily.precipitation_sum`` an equal-length array of numbers or nulls.
    """
    envelope = concat(lit('{"answer":'), "body", lit(',"closed":true}'))
    dates = col("trip_date")
    amounts = col("precipitation")
    error_code = (
        when(isnull("body"), "no_body")
        .when(isnotnull("json.broken") | isnull("json.closed"), "malformed")
        .when(dates.isNull() | amounts.isNull(), "missing_array")
        .when(size(dates) != size(amounts), "unequal_arrays")
        .when(exists(dates, lambda date: date.isNull()), "bad_date")
    )
    return (
        responses.withColumn(
            "json", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("trip_date", transform("json.answer.daily.time", _parse_iso_date))
        .withColumn("precipitation", col("json.answer.daily.precipitation_sum"))
        .withColumn("problem", error_code)
        .withColumn("readings", when(isnull("problem"), arrays_zip(dates, amounts)))
        .drop("body", "json", "trip_date", "precipitation")
    )


def explode_daily_readings(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one row per reading, with its ``position`` in the response."""
    response_columns = parsed.drop("readings", "problem").columns
    exploded = parsed.select(
        *response_columns, posexplode_outer("readings").alias("position", "reading")
    )
    # Filter after an outer explode, so Spark does not push down a filter that duplicates the JSON parsing.
    return exploded.filter(isnotnull("position")).select(
        *response_columns, "position", "reading.*"
    )


def flatten_daily_weather(responses: DataFrame) -> DataFrame:
    """Parse responses and flatten each valid one into one row per daily reading."""
    return explode_daily_readings(parse_responses(responses))


def get_latest_response(
    responses: DataFrame, site: str = DEFAULTS.weather_site
) -> DataFrame:
    """Return the site's latest valid response, parsed, or an empty DataFrame if there is none."""
    parsed = parse_responses(responses.filter(col("site") == site))
    latest = parsed.orderBy(
        asc_nulls_first("problem"), desc("fetched_at"), desc("response_id")
    ).limit(1)
    return latest.filter(isnull("problem"))


def daily_weather(response: DataFrame) -> DataFrame:
    """Return ``precipitation`` by ``trip_date`` from one parsed response, taking the maximum for duplicate dates."""
    return (
        explode_daily_readings(response)
        .groupBy("trip_date")
        .agg(F.max("precipitation").alias("precipitation"))
    )


def get_unmerged_responses(responses: DataFrame, merged_keys: DataFrame) -> DataFrame:
    """Return the responses that are not in ``merged_keys``, comparing only the ``RESPONSE_KEYS`` columns."""
    new_keys = materialize(
        responses.select(*RESPONSE_KEYS).join(merged_keys, RESPONSE_KEYS, "left_anti"),
        "new-answers",
    )
    # Use a literal lower bound so predicate pushdown can skip older files and row groups.
    min_fetched_at = new_keys.agg(F.min("fetched_at").cast("string")).first()[0]
    recent_responses = responses.filter(
        col("fetched_at") >= lit(min_fetched_at).cast("timestamp_ntz")
    )
    return recent_responses.join(
        broadcast_if_small(new_keys), RESPONSE_KEYS, "left_semi"
    )


def build_initial_cache(weather: DataFrame, site: str) -> DataFrame:
    """Seed a cache from one site's daily weather. ``recency`` is null, so any non-null reading takes precedence."""
    return weather.withColumns(
        {"site": lit(site), "recency": lit(None).cast(_RECENCY_TYPE)}
    )


def upsert_readings(cache: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert the latest non-null ``precipitation`` per ``site`` and ``trip_date`` into the cache.

    ``recency`` tracks each value's source, so an older response never overwrites it, regardless of merge order.
    ``change`` marks each row as inserted, updated or unchanged. A null never overwrites a value.
    """
    recency = when(isnotnull("precipitation"), struct(*RESPONSE_KEYS, "position"))
    latest_readings = readings.groupBy("site", "trip_date").agg(
        max_by("precipitation", recency).alias("reading"),
        F.max(recency).alias("offered"),
    )
    is_newer = coalesce(col("offered") > col("recency"), isnotnull("offered"))
    merged_value = when(is_newer, col("reading")).otherwise(col("precipitation"))
    change_type = (
        when(isnull("is_cached"), "inserted")
        .when(merged_value.eqNullSafe(col("precipitation")), "unchanged")
        .otherwise("updated")
    )
    output_columns = {
        "precipitation": merged_value,
        "change": change_type,
        "recency": greatest("recency", "offered"),
    }
    joined = cache.withColumn("is_cached", lit(True)).join(
        latest_readings, ["site", "trip_date"], "full"
    )
    return joined.withColumns(output_columns).select(
        "site", "trip_date", *output_columns
    )


def _parse_iso_date(text: Column) -> Column:
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
