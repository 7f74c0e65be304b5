"""Near-duplicate detection using SimHash fingerprints.

Only fingerprints are shuffled, and they are deduplicated first, so a large group of copies costs no more than one
document. The search finds every match within the Hamming distance threshold, with no capping or sampling.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
)
from xxhash import xxh64_intdigest

from cabcordon.llm.components import find_component_roots, find_local_roots
from cabcordon.llm.gray_index import GrayIndex
from cabcordon.llm.tables import RowSet, id_sort_key, locator, lookup, ensure_stored
from cabcordon.llm.words import to_strings
from cabcordon.llm.workers import Batches, make_batch_udf, map_batches
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.workspace import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_size: int = 100_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and the row's ``locator``. Exactly one row per group is marked ``kept``: the one with the
    smallest id, with ties broken by input position. Null, empty and blank texts have fingerprint zero, which is matched
    like any other. Long texts are not truncated, other columns are ignored, and empty input returns an empty DataFrame.

    ``max_cell_size`` limits the number of fingerprints per index tree and does not affect the result.
    """
    if (
        not 0 <= max_distance < 64
        or max_cell_size < 2**max_distance
        or shingle_words < 1
    ):
        raise ValueError(
            "shingles need a word, and a cell must have room for 2 ** max_distance fingerprints"
        )
    source_df = ensure_stored(documents).rows
    fingerprint_udf = make_batch_udf(
        source_df.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    fingerprints_df = source_df.select(
        "doc_id",
        fingerprint_udf(text_bytes).alias("fingerprint"),
        locator(source_df).alias("locator"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")

    distinct_df = materialize(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = find_component_roots(
        _find_spanning_edges(
            _cells(distinct_df, max_distance, max_cell_size), max_distance
        )
    )
    components_df = fingerprints_df.join(
        broadcast_if_small(roots_df), col("fingerprint") == col("node"), "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = components_df.groupBy("root").agg(
        F.min(id_sort_key()).alias("first"), count("*").alias("size")
    )

    representative = coalesce("first", id_sort_key())
    return components_df.join(
        lookup(groups_df.filter(col("size") > 1)), "root", "left"
    ).select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (representative["locator"] == col("locator")).alias("kept"),
        "locator",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``simhash_groups`` marks as ``kept``, with all their original columns."""
    source_df = ensure_stored(documents).rows
    return RowSet(
        simhash_groups(source_df, shingle_words, max_distance).filter(~col("kept"))
    ).drop(source_df, locator(source_df))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes, counting repeats.

    ASCII letters are lower-cased and whitespace is collapsed. A text shorter than ``shingle_words`` forms one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.array(
        [fingerprint(text, shingle_words) for text in to_strings(texts)], np.uint64
    )
    return pa.array(fingerprints.view(np.int64))


def _cells(distinct_df: DataFrame, max_distance: int, max_cell_size: int) -> DataFrame:
    """Bucket fingerprints into cells of bounded size so that any pair within ``max_distance`` shares a cell.

    When the bits are split into ``max_distance + 1`` bands, such a pair must match exactly on at least one band. A cell
    is identified by a bit ``mask`` and the masked value, ``key``. Oversized cells are split in the same way on the bits
    that still vary within them.
    """

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded_df = df.select("fingerprint", explode("finer_masks").alias("mask"))
        return exploded_df.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    band_masks = [
        sum(1 << bit for bit in range(band, 64, max_distance + 1))
        for band in range(max_distance + 1)
    ]
    initial_masks = lit(np.array(band_masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    cells_df = assign_cells(distinct_df.withColumn("finer_masks", initial_masks))
    completed_dfs = []
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        oversized_df = (
            cells_df.groupBy("mask", "key")
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > max_cell_size)
        )
        oversized_df = materialize(
            oversized_df.select("mask", "key", _refine_masks(max_distance + 1)),
            "crowded-cells",
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, cells_df)
        flagged_df = materialize(
            cells_df.join(broadcast_if_small(oversized_df), ["mask", "key"], "left"),
            "cells",
        )
        completed_dfs.append(
            flagged_df.filter(col("finer_masks").isNull()).drop("finer_masks")
        )
        cells_df = assign_cells(flagged_df).distinct()


def _refine_masks(num_bands: int) -> Column:
    """Split the ``varying`` bits into bands and OR each band with ``mask``, returning one mask per band."""
    bit_masks = lit((np.int64(1) << np.arange(64)).tolist()).cast("array<long>")
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(band: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return aggregate(band_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return array(*map(extend_mask, range(num_bands))).alias("finer_masks")


def _find_spanning_edges(cells_df: DataFrame, max_distance: int) -> DataFrame:
    """Return at most one edge per fingerprint per cell, preserving the near-duplicate graph's connected components."""

    def build_edges(complete_cells: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        fingerprints = np.ascontiguousarray(complete_cells[:, 2])
        roots = fingerprints[
            find_local_roots(
                len(fingerprints),
                GrayIndex(fingerprints.view(np.uint64), offsets).near_pairs(
                    max_distance
                ),
            )
        ]
        return pa.record_batch(
            {
                "node": fingerprints[fingerprints != roots],
                "root": roots[fingerprints != roots],
            }
        )

    def find_partition_edges(batches: Batches) -> Batches:
        pending = np.empty((0, 3), np.int64)
        for batch in batches:
            pending = np.concatenate([pending, batch.to_tensor().to_numpy()])
            offsets = np.append(
                0, np.flatnonzero((pending[1:, :2] != pending[:-1, :2]).any(axis=1)) + 1
            )
            yield build_edges(pending[: offsets[-1]], offsets)
            pending = pending[
                offsets[-1] :
            ]  # The last cell may continue in the next batch.
        yield build_edges(pending, np.array([0, len(pending)]))

    columns = ("mask", "key", "fingerprint")
    partitioned_df = (
        cells_df.select(*columns)
        .repartition("mask", "key")
        .sortWithinPartitions(*columns)
    )
    return map_batches(partitioned_df, find_partition_edges, "node long, root long")
