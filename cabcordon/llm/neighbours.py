"""Approximate Euclidean nearest neighbour search over an inverted file (IVF) index, scanned in blocks of dimensions.

Neither queries nor vectors are broadcast or collected. Each inverted list is stored as bounded-size segments, even when
many rows share one vector. A task keeps one bundle (a group of a list's segments) in memory at a time and streams
through the query blocks that probe that list.

Inputs must have ``vec_id`` and ``embedding``. A row is dropped if its id or vector is null, or if the vector is zero,
contains a null or non-finite component, or does not have the most common length. Other columns are ignored. The
result is empty if there are no queries or no candidates.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cabcordon.llm import ragged
from cabcordon.llm.model_files import load_model, save_model
from cabcordon.llm.tables import sample_in_seeded_order
from cabcordon.llm.vector_scan import (
    BLOCK_WIDTH,
    IndexLayout,
    VectorBatch,
    nearest,
    scan_segment,
    squared_distances,
)
from cabcordon.llm.workers import Batches, make_batch_udf, map_batches
from cabcordon.workspace import materialize

_SEGMENT_SCHEMA = "list int, segment int, ids binary, originals binary, blocks binary"
_QUERY_TYPE = "struct<query_id long, tag long, embedding array<double>, radius double>"
_PROBE_SCHEMA = f"list int, bundle int, lane int, queries array<{_QUERY_TYPE}>"
_SHUFFLE_KEYS = ("list", "bundle", "lane")
_RESULT_SCHEMA = "query_id long, tag long, vec_id long, score double"
_VALUES_PER_QUERY_BLOCK = 1 << 14
# Each query is shuffled once per bundle it probes, and the index once per lane (a shard of the queries).
_SEGMENTS_PER_BUNDLE = 32
_QUERIES_PER_LANE = 250_000


class _Lists(NamedTuple):
    """The index layout and per-list row and segment counts."""

    layout: IndexLayout
    rows: np.ndarray
    segments: np.ndarray


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index of all valid vectors, with its segments in shared storage and the size of each inverted list."""

    layout: IndexLayout
    segments: DataFrame
    list_rows: np.ndarray
    list_segments: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``. Segments are queried in place."""
        metadata = load_model(spark, _Lists, f"{path}/lists.npz")
        return cls(
            metadata.layout,
            spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments"),
            metadata.rows,
            metadata.segments,
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory. ``lists.npz`` is written last and serves as the completion marker."""
        self.segments.write.parquet(f"{path}/segments")
        metadata = _Lists(self.layout, self.list_rows, self.list_segments)
        save_model(self.segments.sparkSession, metadata, f"{path}/lists.npz")

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        significance: float = 2.1,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact distance, with ties broken by the smaller id. Rows with the query's own id are excluded,
        and queries are deduplicated. The nearest list is scanned first, and its ``k``-th distance is the initial search
        radius for the rest. Extra lists are probed until there are enough candidate rows. See
        ``vector_scan.scan_segment`` for ``significance``.
        """
        valid_df = _filter_valid_vectors(queries).filter(
            size("embedding") == len(self.layout.centre)
        )
        embedding_hash = xxhash64("embedding").alias("tag")
        queries_df = valid_df.select(
            col("vec_id").alias("query_id"),
            embedding_hash,
            col("embedding").cast("array<double>"),
        )
        queries_df = materialize(queries_df.distinct(), "queries")
        lanes = max(1, math.ceil(queries_df.count() / _QUERIES_PER_LANE))

        first_pass_df = self._probe(
            queries_df.withColumn("radius", lit(math.inf)), lanes, None, k, significance
        )
        first_pass_df = materialize(_select_top_k(first_pass_df, k), "nearest-list")
        radii_df = first_pass_df.filter(col("rank") == k).select(
            "query_id", "tag", col("score").alias("radius")
        )
        with_radius_df = queries_df.join(radii_df, ["query_id", "tag"], "left").fillna(
            {"radius": math.inf}
        )
        second_pass_df = self._probe(
            with_radius_df, lanes, probes or self.layout.probes, k, significance
        )
        return _select_top_k(
            second_pass_df.unionByName(first_pass_df.drop("rank")), k
        ).select("query_id", "rank", "vec_id", "score")

    def exact(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the exact nearest neighbours by probing every list with approximate pruning disabled."""
        return self.search(queries, k, len(self.list_rows), math.inf)

    def _probe(
        self,
        queries_df: DataFrame,
        lanes: int,
        probes: int | None,
        k: int,
        significance: float,
    ) -> DataFrame:
        """Scan each query's nearest list if ``probes`` is None; otherwise scan its remaining probed lists."""
        list_bundles = -(-self.list_segments // _SEGMENTS_PER_BUNDLE)
        route = partial(
            _route_queries, self.layout, self.list_rows, list_bundles, lanes, probes, k
        )
        bundle = (col("segment") / _SEGMENTS_PER_BUNDLE).cast("int").alias("bundle")
        bundled_df = self.segments.select(
            "*", bundle, explode(sequence(lit(0), lit(lanes - 1))).alias("lane")
        )
        colocated_df = bundled_df.unionByName(
            map_batches(queries_df, route, _PROBE_SCHEMA), allowMissingColumns=True
        ).repartition(*_SHUFFLE_KEYS)
        segments_first_df = colocated_df.sortWithinPartitions(
            *_SHUFFLE_KEYS, asc_nulls_last("segment")
        )
        return map_batches(
            segments_first_df,
            partial(_scan_bundles, self.layout, k, significance),
            _RESULT_SCHEMA,
        )


def build_index(
    vectors: DataFrame,
    sample_values: int = 3_000_000,
    target_recall: float = 0.98,
    segment_values: int = 1 << 16,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over all valid vectors.

    The inverted lists and probe count are fitted on a sample of distinct vectors with at most ``sample_values``
    components in total. Each segment holds about ``segment_values`` components.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts_df = valid_df.groupBy(size("embedding").alias("length")).count()
    dimensions, row_count = length_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_df = valid_df.filter(size("embedding") == dimensions)

    sample_rows = max(1, sample_values // dimensions)
    sample_df = sample_in_seeded_order(
        valid_df.select("embedding"),
        ["embedding"],
        sample_rows / max(row_count, 1),
        seed,
    )
    sample = _to_matrix(
        sample_df.limit(sample_rows).toArrow()["embedding"].combine_chunks(), dimensions
    )
    layout = IndexLayout.fit(
        sample if len(sample) else np.zeros((1, dimensions)),
        row_count,
        target_recall,
        seed,
    )

    assign_list_udf = make_batch_udf(
        vectors.sparkSession, partial(_assign_lists, layout), "int"
    )
    row_id = monotonically_increasing_id().alias("serial")
    assigned_df = materialize(
        valid_df.select("*", assign_list_udf("embedding").alias("list"), row_id),
        "listed-vectors",
    )
    list_counts = assigned_df.groupBy("list").count().toArrow()
    list_rows = np.zeros(len(layout.centroids), np.int64)
    list_rows[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    list_segments = -(-list_rows * dimensions // segment_values)

    segment_count = from_json(lit(str(list_segments.tolist())), "array<int>")[
        col("list")
    ]
    segmented_df = assigned_df.withColumn(
        "segment", pmod(F.hash("serial"), segment_count)
    )

    def pack_segment(rows: pa.Table) -> pa.Table:
        return _pack(layout, rows)

    segments_df = materialize(
        segmented_df.groupBy("list", "segment").applyInArrow(
            pack_segment, _SEGMENT_SCHEMA
        ),
        "segments",
    )
    return VectorIndex(layout, segments_df, list_rows, list_segments)


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the search results, or 1 if ``exact_df`` is empty."""
    hits_df = results_df.select("query_id", "vec_id", lit(1.0).alias("hit")).distinct()
    hit_rate = (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so checking the maximum catches both.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = ~exists("embedding", lambda component: component.isNull())
    is_finite_nonzero = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & has_no_nulls & is_finite_nonzero
    )
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", "tag").orderBy("score", "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions).astype(np.float64)


def _assign_lists(layout: IndexLayout, embeddings: pa.ListArray) -> pa.Array:
    return pa.array(
        nearest(_to_matrix(embeddings, len(layout.centre)), layout.centroids),
        pa.int32(),
    )


def _pack(layout: IndexLayout, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    originals = _to_matrix(rows["embedding"].combine_chunks(), len(layout.centre))
    dtype = (
        np.float32
        if pa.types.is_float32(rows["embedding"].type.value_type)
        else np.float64
    )
    arrays = (
        rows["vec_id"].to_numpy(),
        originals.astype(dtype),
        layout.rotated(originals),
    )
    packed = {
        name: [array.tobytes()]
        for name, array in zip(("ids", "originals", "blocks"), arrays, strict=True)
    }
    return pa.table(
        {"list": rows["list"][:1], "segment": rows["segment"][:1], **packed}
    )


def _route_queries(
    layout: IndexLayout,
    list_rows: np.ndarray,
    list_bundles: np.ndarray,
    lanes: int,
    probes: int | None,
    k: int,
    batches: Batches,
) -> Batches:
    """Emit one row per query block and probed bundle, containing the queries that probe the bundle's list."""
    block_rows = max(1, _VALUES_PER_QUERY_BLOCK // len(layout.centre))
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch[start : start + block_rows]
            distances = squared_distances(
                _to_matrix(block["embedding"], len(layout.centre)), layout.centroids
            )
            order = distances.argsort(axis=1, kind="stable")
            ranks = order.argsort(axis=1)
            if probes is None:
                probe_mask = ranks == 0
            else:
                last_required_rank = (list_rows[order].cumsum(axis=1) <= k).sum(
                    axis=1, keepdims=True
                )
                probe_mask = (ranks > 0) & (
                    ranks < np.maximum(probes, last_required_rank + 1)
                )
            lane = crc32(block["query_id"].to_numpy().tobytes()) % lanes
            for list_id in np.flatnonzero(probe_mask.any(axis=0)):
                query_indices = np.flatnonzero(probe_mask[:, list_id])
                for bundles in np.array_split(
                    np.arange(list_bundles[list_id]), list_bundles[list_id] // 64 + 1
                ):
                    replicated = block.to_struct_array().take(
                        np.tile(query_indices, len(bundles))
                    )
                    yield pa.record_batch(
                        {
                            "list": np.full(len(bundles), list_id, np.int32),
                            "bundle": bundles.astype(np.int32),
                            "lane": np.full(len(bundles), lane, np.int32),
                            "queries": ragged.to_lists(
                                replicated,
                                len(query_indices) * np.arange(len(bundles) + 1),
                            ),
                        }
                    )


def _scan_bundles(
    layout: IndexLayout, k: int, significance: float, batches: Batches
) -> Batches:
    """Search each bundle. Input must be sorted so a bundle's segments directly precede the queries that probe it."""
    dimensions = len(layout.centre)
    rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
    for _, group in groupby(
        rows, key=lambda row: [row[name].as_py() for name in _SHUFFLE_KEYS]
    ):
        segments, bundle = [], None
        for row in group:
            if row["segment"].is_valid:
                segments.append(_unpack_segment(row, dimensions))
                continue
            bundle = bundle or _merge_segments_by_id(segments)
            query_batch = pa.RecordBatch.from_struct_array(row["queries"].values)
            query_vectors = _to_matrix(query_batch["embedding"], dimensions)
            queries = VectorBatch(
                query_batch["query_id"].to_numpy(),
                query_vectors,
                layout.rotated(query_vectors),
            )
            matches = scan_segment(
                queries, query_batch["radius"].to_numpy(), bundle, k, significance
            )
            query_keys = {
                name: query_batch[name].take(matches.queries)
                for name in ("query_id", "tag")
            }
            yield pa.record_batch(
                {
                    **query_keys,
                    "vec_id": bundle.ids[matches.candidates],
                    "score": matches.distances,
                }
            )


def _unpack_segment(segment: pa.StructScalar, dimensions: int) -> VectorBatch:
    ids = np.frombuffer(segment["ids"].as_py(), np.int64)
    vector_bytes = segment["originals"].as_py()
    originals = np.frombuffer(
        vector_bytes, f"f{len(vector_bytes) // len(ids) // dimensions}"
    ).reshape(-1, dimensions)
    blocks = np.frombuffer(segment["blocks"].as_py(), np.float32).reshape(
        -1, len(ids), BLOCK_WIDTH
    )
    return VectorBatch(ids, originals, blocks)


def _merge_segments_by_id(segments: list[VectorBatch]) -> VectorBatch:
    ids, originals, blocks = zip(*segments, strict=True)
    order = np.argsort(ids := np.concatenate(ids), kind="stable")
    return VectorBatch(
        ids[order],
        np.concatenate(originals)[order],
        np.concatenate(blocks, axis=1).take(order, axis=1),
    )
