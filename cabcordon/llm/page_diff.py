"""Extract the main text of web pages by removing lines shared with the pages at the nearest URLs on the same host.

Pages are parsed map-side twice: first to compute a digest that identifies duplicates, then to extract their lines,
which are shuffled once. The sorted URLs are split into short ranges (runs), and the nearest distinct pages across each
boundary are replicated into each run. This avoids skew, since a host or URL with any number of fetches is spread across
all tasks, and it makes a page's neighbours independent of the run boundaries.
"""

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice, repeat
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    replace,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcordon.llm.main_text import Page, article_digest, extract_page_text
from cabcordon.llm.page_lines import Line, parse_page_lines
from cabcordon.llm.page_order import Fetch, neighbours, select_boundary_candidates
from cabcordon.llm.words import to_strings
from cabcordon.llm.workers import Batches, map_batches, iter_slices, sanitise_text
from cabcordon.workspace import materialize

_PAGES_PER_RUN = 256
_MAX_RUNS = 100_000
_CHARACTERS_PER_BATCH = 1 << 22
# Runs larger than this spill to a temporary file.
_RUN_BYTES_IN_MEMORY = 1 << 25
_MAX_UNPACKED_PAGES = 10
# Captures the host, path and query of a URL. The scheme is optional.
_URL_PATTERN = "(?s)^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\\??([^#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``main_text.ExtractionResult`` fields extracted from each row's ``html``.

    The text has one line per block and is empty for null or empty HTML. Each page is compared with its nearest distinct
    pages, skipping any number of refetches of its URL, duplicates of its article and empty pages. A page with no host,
    or with no neighbour that shares a line, is cleaned using only its markup. Duplicate rows and null ids each get a
    result, and ties between URLs are broken by a hash. Pages are read in full twice, so the input must be
    deterministic. Other columns are ignored, and empty input produces empty output.
    """
    keyed_df = pages.select(
        "page_id",
        "url",
        _url_sort_key().alias("key"),
        sanitise_text("html").alias("html"),
    )
    keys_df = materialize(
        map_batches(keyed_df.select("key", "html"), _extract_sort_keys, "key binary"),
        "page-keys",
    )
    cuts = pages.sparkSession.sparkContext.broadcast(_compute_run_boundaries(keys_df))

    def apply_transform(
        df: DataFrame, transform: Callable[[Batches], Iterator[dict]], columns_ddl: str
    ) -> DataFrame:
        schema = StructType([*keyed_df.schema[:2], *StructType.fromDDL(columns_ddl)])
        arrow_schema = to_arrow_schema(schema)
        return map_batches(
            df,
            lambda batches: _rows_to_batches(transform(batches), arrow_schema),
            schema,
        )

    parsed_df = apply_transform(
        keyed_df,
        partial(_assign_pages_to_runs, cuts),
        "key binary, run int, own boolean, lines string, marks binary",
    )
    runs_df = parsed_df.repartition("run").sortWithinPartitions("run", "key")
    return apply_transform(
        runs_df, _diff_runs, "text string, partner_url string, shared_lines int"
    )


def _url_sort_key() -> Column:
    """Build a sort key from host, path and query, with a row hash to break ties between fetches of the same URL."""
    url = replace(coalesce("url", lit("")), lit("\0"))
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat_ws(
        "\0", lower(host), path, query, F.hex(xxhash64("page_id", "url", "html"))
    ).cast("binary")


def _fetch(key: bytes) -> Fetch:
    return tuple(key.split(b"\0"))


def _parse_pages(batches: Batches) -> Iterator[tuple[dict, list[Line]]]:
    """Yield each row and its parsed lines, appending the article digest to the row's key."""
    for row in _batches_to_rows(batches, "html"):
        lines = parse_page_lines(row.pop("html"))
        row["key"] += b"\0" + article_digest(lines)
        yield row, lines


def _extract_sort_keys(batches: Batches) -> Batches:
    return _rows_to_batches(
        (row for row, _ in _parse_pages(batches)), pa.schema({"key": pa.binary()})
    )


def _compute_run_boundaries(
    keys_df: DataFrame,
) -> tuple[list[bytes], dict[bytes, list[int]]]:
    """Return the start key of each run after the first, and a map from boundary keys to the other runs that need them.

    There are at most ``_MAX_RUNS`` runs, plus one per partition. Only a few keys per run are collected to the driver.
    """
    run_size = max(_PAGES_PER_RUN, keys_df.count() // _MAX_RUNS + 1)
    schema = StructType.fromDDL("start binary, head array<binary>, tail array<binary>")
    arrow_schema = to_arrow_schema(schema)

    def summarise_runs(batches: Batches) -> Batches:
        sorted_keys = chain.from_iterable(to_strings(batch["key"]) for batch in batches)
        fetches = (_fetch(key) for key, _ in groupby(sorted_keys))
        summaries = []
        while run := list(islice(fetches, run_size)):
            head, tail = (
                [b"\0".join(fetch) for fetch in select_boundary_candidates(side)]
                for side in (run, run[::-1])
            )
            summaries.append({"start": b"\0".join(run[0]), "head": head, "tail": tail})
        yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    runs = map_batches(
        keys_df.repartitionByRange("key").sortWithinPartitions("key"),
        summarise_runs,
        schema,
    )
    runs = runs.toArrow().sort_by("start")
    replica_runs = defaultdict(list)
    for boundary, run_ids in (
        ("tail", range(len(runs))),
        ("head", reversed(range(len(runs)))),
    ):
        candidates = []
        for run_id in run_ids:
            for fetch in candidates:
                replica_runs[b"\0".join(fetch)].append(run_id)
            candidates = select_boundary_candidates(
                [*map(_fetch, runs[boundary][run_id].as_py()), *candidates]
            )
    return runs["start"].to_pylist()[1:], dict(replica_runs)


def _assign_pages_to_runs(cuts: Broadcast, batches: Batches) -> Iterator[dict]:
    """Yield each parsed page for its own run, plus a replica for every other run that may need it as a neighbour."""
    start_keys, replica_runs = cuts.value
    replicated_keys = set()
    for row, lines in _parse_pages(batches):
        key = row["key"]
        row["lines"] = "\n".join(line.text for line in lines)
        row["marks"] = np.array([line[1:] for line in lines], np.uint32).tobytes()
        yield {**row, "run": bisect_right(start_keys, key), "own": True}
        if key in replica_runs and key not in replicated_keys:
            replicated_keys.add(key)
            yield from (
                {**row, "run": run_id, "own": False} for run_id in replica_runs[key]
            )


def _diff_runs(batches: Batches) -> Iterator[dict]:
    """Yield the main text of each run's pages, excluding replicas. The input must be sorted by run and key."""
    for _, run_rows in groupby(
        _batches_to_rows(batches, "lines"), key=lambda row: row["run"]
    ):
        with SpooledTemporaryFile(_RUN_BYTES_IN_MEMORY) as spool:
            yield from _extract_run_text(run_rows, spool)


def _extract_run_text(
    run_rows: Iterable[dict], spool: SpooledTemporaryFile
) -> Iterator[dict]:
    """Yield the results for one run. Rows are buffered in ``spool`` because a page's neighbour may be the last row."""
    offsets, own_row_counts = {}, Counter()
    for row in run_rows:
        fetch = _fetch(row["key"])
        if fetch not in offsets:
            offsets[fetch] = spool.tell()
            pickle.dump(row, spool)
        if row["own"]:
            own_row_counts[fetch, row["page_id"], row["url"]] += 1

    @lru_cache(_MAX_UNPACKED_PAGES)
    def load_page(fetch: Fetch) -> Page:
        spool.seek(offsets[fetch])
        return _row_to_page(pickle.load(spool))

    neighbours_by_fetch = neighbours(list(offsets))
    for (fetch, page_id, url), row_count in own_row_counts.items():
        result = extract_page_text(
            load_page(fetch),
            [load_page(neighbour) for neighbour in neighbours_by_fetch[fetch]],
        )
        yield from repeat(
            {"page_id": page_id, "url": url, **result._asdict()}, row_count
        )


def _row_to_page(row: dict) -> Page:
    host, path, *_ = _fetch(row["key"])
    line_metadata = (
        np.frombuffer(row["marks"], np.uint32)
        .reshape(-1, len(Line._fields) - 1)
        .tolist()
    )
    lines = [
        Line(text, *metadata)
        for text, metadata in zip(row["lines"].split("\n"), line_metadata, strict=False)
    ]
    return Page(row["url"], host, path, lines)


def _batches_to_rows(batches: Batches, large_column: str) -> Iterator[dict]:
    for batch in batches:
        for chunk in iter_slices(
            batch, pc.binary_length(batch[large_column]).to_numpy()
        ):
            yield from chunk.to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffered_rows, buffered_chars = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_chars += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if buffered_chars > _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
