"""Extract file names and periods from URLs and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_substr,
    replace,
    substring_index,
    url_decode,
    when,
)

from cabcordon.config import PERIOD_PATTERN


def last_segment(path: Column | str) -> Column:
    """Return the substring after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def extract_file_period(filename: Column | str) -> Column:
    """Return the first YYYY-MM period in a file name, or null if there is none."""
    return regexp_substr(filename, lit(PERIOD_PATTERN))


def source_path_name(in_folder: bool) -> Column:
    """Return the name of each row's source file, or of its parent directory if ``in_folder`` is true."""
    uri = col("_metadata.file_path")
    name = (
        substring_index(substring_index(uri, "/", -2), "/", 1)
        if in_folder
        else last_segment(uri)
    )
    # Escape plus signs, which ``url_decode`` would turn into spaces. Decoding is slow, so skip it when not needed.
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
