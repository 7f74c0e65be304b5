"""Read the publisher's zone lookup CSV."""

from pyspark.sql import DataFrame, SparkSession

from cabcordon.schemas import ZONE_LOOKUP, conform_to_schema


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read ``locationid``, ``borough`` and ``zone_name`` from a UTF-8 CSV file with a header.

    Columns are resolved by header name because an explicit schema would bind them by position. Text is preserved
    exactly, including quoted commas, quotes and line breaks, except that empty fields become null.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', encoding="UTF-8"
    )
    return conform_to_schema(raw_df, ZONE_LOOKUP, path)
