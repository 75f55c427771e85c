"""Exact Hamming-distance search over 64-bit fingerprints with vantage-point trees.

Each node splits fingerprints by their distance from a vantage point. By the triangle inequality, a
fingerprint can have a neighbor on the other side only if it lies within the search radius of the
boundary. The top levels of a tree partition the fingerprints into shards: each fingerprint is
indexed in one shard and replicated as a query to shards that its search radius overlaps. The lower
levels are built inside the task that processes the shard.

Distances between unrelated fingerprints cluster around 32, so a radius of 4 overlaps most
boundaries. The bits are therefore divided among several trees. Two close fingerprints differ by at
most `max_distance // trees` in the bits of at least one tree, so each tree can prune with that
smaller radius without the search missing any pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dockstats.llm.components import EDGE_SCHEMA, as_links, reduce_to_spanning_stars
from dockstats.llm.sharing import share

# Fingerprints sampled per shard to fit the top-level splits. Past MAX_SHARDS, shards grow in size
# rather than number, which bounds the sample and the trees broadcast to tasks.
SAMPLE_PER_SHARD = 128
MAX_SHARDS = 8192

_ALL_BITS = np.uint64(2**64 - 1)
_LEAF_PAIRS = 1 << 16
_CHUNK = 1 << 20


@dataclass(frozen=True)
class _Metric:
    """A bit mask for Hamming distance and the search radius within those bits."""

    bits: np.uint64
    radius: int


@dataclass(frozen=True)
class _Split:
    metric: _Metric
    vantage: np.uint64
    boundary: int

    def beyond(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's signed distance from the boundary; <= 0 is the inner side."""
        distance = np.bitwise_count((fingerprints ^ self.vantage) & self.metric.bits)
        return distance.astype(np.int8) - self.boundary

    def reach(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (inner, outer) masks of the fingerprints that may have a neighbor on each side."""
        return margins <= self.metric.radius, margins > -self.metric.radius


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    trees: int = 3,
    shard_size: int = 65_536,
) -> DataFrame:
    """Find all pairs (`node`, `other`) of distinct fingerprints at most `max_distance` bits apart.

    `fingerprints` must be a materialized table of distinct, non-null `fingerprint` longs. With
    `spanning`, tasks return only enough edges to preserve connectivity, so a dense cluster produces
    about one edge per member. `trees` and `shard_size` affect performance, not which pairs match.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    full_metric = _Metric(_ALL_BITS, max_distance)
    tree_metrics = [
        _Metric(
            np.uint64(sum(1 << bit for bit in range(tree, 64, trees))),
            max_distance // trees,
        )
        for tree in range(trees)
    ]
    sample = _sample_fingerprints(fingerprints, shard_size)
    tree_splits = [
        dict(_build_top_splits(sample, metric, full_metric)) for metric in tree_metrics
    ]
    splits_bc = share(spark, tree_splits)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _concat_in_chunks(
            batch[0].to_numpy().view(np.uint64) for batch in batches
        ):
            for tree, splits in enumerate(splits_bc.value):
                for shard, is_replica, routed in _route_to_shards(
                    splits, chunk, chunk[:0]
                ):
                    row = {"tree": tree, "shard": shard, "visiting": is_replica}
                    yield pa.RecordBatch.from_pylist(
                        [row | {"prints": routed.tobytes()}]
                    )

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (tree, _, is_replica), group in groupby(
            rows, itemgetter("tree", "shard", "visiting")
        ):
            chunks = _concat_in_chunks(
                np.frombuffer(record["prints"], np.uint64) for record in group
            )
            if not is_replica:
                points = np.concatenate(list(chunks))
                chunks = [points]
            for queries in chunks:
                yield from _search_shard(
                    points, queries, tree_metrics[tree], full_metric
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = iter_pairs(batches)
        return map(as_links, reduce_to_spanning_stars(edges) if spanning else edges)

    # Shards are cheap to shuffle but expensive to search, so set the partition count explicitly.
    pairs = (
        fingerprints.mapInArrow(
            assign_shards, "tree long, shard string, visiting boolean, prints binary"
        )
        .repartition(sum(len(splits) + 1 for splits in tree_splits), "tree", "shard")
        .sortWithinPartitions("tree", "shard", "visiting")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )
    return pairs if spanning else pairs.distinct()


def _sample_fingerprints(fingerprints: DataFrame, shard_size: int) -> np.ndarray:
    """Return a deterministic sample for fitting top-level splits; empty if one shard is enough."""
    count = fingerprints.count()
    num_shards = min(math.ceil(count / shard_size), MAX_SHARDS)
    if num_shards <= 1:
        return np.empty(0, np.uint64)
    sample_size = num_shards * SAMPLE_PER_SHARD
    bucket = pmod(xxhash64("fingerprint"), lit(count))
    sample = (
        fingerprints.filter(bucket < sample_size)
        .orderBy(bucket, "fingerprint")
        .limit(sample_size)
    )
    return sample.toArrow()[0].to_numpy().view(np.uint64)


def _choose_split(
    fingerprints: np.ndarray, tree_metric: _Metric, full_metric: _Metric
) -> _Split:
    """Choose the most balanced of a few candidate splits, with both sides non-empty.

    Falls back to `full_metric` when the fingerprints barely differ in the bits of `tree_metric`.
    """
    sample = fingerprints[:: max(1, len(fingerprints) // 1024)]
    for metric in (tree_metric, full_metric):
        vantage_points = sample[:: math.ceil(len(sample) / 4)]
        distances = np.bitwise_count((sample ^ vantage_points[:, None]) & metric.bits)
        inner_counts = np.cumsum(
            [np.bincount(row, minlength=65) for row in distances], axis=1
        )
        smaller_side = np.minimum(inner_counts, len(sample) - inner_counts)
        if 8 * smaller_side.max() >= len(sample):
            break
    vantage_idx, boundary = np.unravel_index(smaller_side.argmax(), smaller_side.shape)
    return _Split(metric, vantage_points[vantage_idx], int(boundary))


def _build_top_splits(
    sample: np.ndarray, tree_metric: _Metric, full_metric: _Metric, path: str = ""
) -> Iterator[tuple[str, _Split]]:
    """Yield (path, split) for the top levels of a tree. Every shard contains part of the sample."""
    if len(sample) > 1.5 * SAMPLE_PER_SHARD:
        split = _choose_split(sample, tree_metric, full_metric)
        yield path, split
        is_outer = split.beyond(sample) > 0
        yield from _build_top_splits(
            sample[~is_outer], tree_metric, full_metric, f"{path}i"
        )
        yield from _build_top_splits(
            sample[is_outer], tree_metric, full_metric, f"{path}o"
        )


def _route_to_shards(
    splits: dict[str, _Split], points: np.ndarray, replicas: np.ndarray, path: str = ""
) -> Iterator[tuple[str, bool, np.ndarray]]:
    """Route fingerprints to shards, replicating only inner to outer so each pair is found once."""
    if path not in splits:
        groups = ((path, False, points), (path, True, replicas))
        yield from (group for group in groups if len(group[2]))
    elif len(points) or len(replicas):
        split = splits[path]
        margins = split.beyond(points)
        new_replicas = points[(margins <= 0) & split.reach(margins)[1]]
        inner, outer = (replicas[mask] for mask in split.reach(split.beyond(replicas)))
        yield from _route_to_shards(splits, points[margins <= 0], inner, f"{path}i")
        yield from _route_to_shards(
            splits, points[margins > 0], np.append(outer, new_replicas), f"{path}o"
        )


def _search_shard(
    points: np.ndarray, queries: np.ndarray, tree_metric: _Metric, full_metric: _Metric
) -> Iterator[np.ndarray]:
    """Traverse a shard's tree with all queries at once and yield close pairs from the leaves."""
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > 8 and len(points) * len(queries) > _LEAF_PAIRS:
            split = _choose_split(points, tree_metric, full_metric)
            is_outer = split.beyond(points) > 0
            inner, outer = split.reach(split.beyond(queries))
            stack += [
                (points[~is_outer], queries[inner]),
                (points[is_outer], queries[outer]),
            ]
            continue
        distance = np.bitwise_count(points[:, None] ^ queries)
        if len(
            matches := np.flatnonzero((distance <= full_metric.radius) & (distance > 0))
        ):
            point_idx, query_idx = np.divmod(matches, len(queries))
            yield np.sort(
                np.array([points[point_idx], queries[query_idx]]).view(np.int64), axis=0
            )[::-1]


def _concat_in_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        if (count := count + len(array)) >= _CHUNK:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
