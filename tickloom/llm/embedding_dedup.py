"""Near-duplicate embedding detection using multiprobe cross-polytope LSH and exact cosine verification.

Identical vectors are first deduplicated into one weighted node. Bucketing uses ids only, and vectors are joined
back only for buckets with multiple members. Oversized buckets are split into tiles, and each tile pair is compared
independently. A vector pair is counted only in its first shared bucket, so tasks can return neighbour counts and
spanning edges instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom import scratch
from tickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    iter_batch_slices,
)
from tickloom.llm.cross_polytope import CrossPolytopeHash
from tickloom.llm.links import find_component_roots, batch_edges
from tickloom.llm.vectors import all_finite, to_matrix, normalize_rows
from tickloom.operators.graph import connected_components

_COMPONENTS_PER_BATCH = 8192


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    lsh: CrossPolytopeHash = CrossPolytopeHash(),
    tile_size: int = 768,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the smallest id in the component) and a `kept` flag.

    Two rows are linked if their `embedding`s have the same length and a double-precision cosine similarity of at
    least `min_cosine`. If `within` is given, that column must also be equal and non-null. There are no false
    positives. The default LSH settings give over 99.9% recall at a similarity of 0.93, and higher recall for closer
    pairs; lower thresholds need more tables.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked. Rows with a null
    id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    df = embeddings.select(
        "vec_id", "embedding", (col(within) if within else lit(0)).alias("scope")
    )
    is_valid = (
        col("scope").isNotNull()
        & all_finite("embedding")
        & exists("embedding", lambda value: value != 0)
    )
    # Combine two 64-bit hashes so that collisions between distinct vectors are negligible at any corpus size.
    hashes = [
        xxhash64(lit(seed), "scope", "embedding").cast("string") for seed in (0, 1)
    ]
    df = df.filter(col("vec_id").isNotNull()).withColumn(
        "digest", when(is_valid, concat_ws(" ", *hashes))
    )

    members = scratch.materialize(
        df.groupBy("vec_id").agg(F.min("digest").alias("digest")), "members"
    )
    exact_groups = (
        members.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    def assign_components() -> DataFrame:
        stored_groups = scratch.materialize(exact_groups, "classes")
        vectors = df.withColumnRenamed("vec_id", "node").join(
            stored_groups, ["node", "digest"]
        )
        vectors = vectors.dropDuplicates(["node", "digest"])
        nodes = vectors.select(
            col("node").cast("long"),
            "copies",
            "embedding",
            _bucket_keys(lsh).alias("keys"),
        )
        edges = _verify_candidates(
            _build_tile_pairs(scratch.materialize(nodes, "nodes"), tile_size),
            min_cosine,
        )
        edges = scratch.materialize(edges, "findings")
        neighbour_counts = edges.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        with_counts = stored_groups.join(neighbour_counts, "node", "left")
        return with_counts.join(
            connected_components(edges, "node", "root"), "node", "left"
        ).select(
            "digest",
            (col("copies") - 1 + coalesce("neighbours", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )

    valid_df = members.dropna().join(
        scratch.materialize_and_clean_up(df.sparkSession, "groups", assign_components),
        "digest",
    )
    invalid_df = members.filter(col("digest").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    groups = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def _bucket_keys(lsh: CrossPolytopeHash) -> Column:
    """Return each row's sorted LSH bucket keys, namespaced by scope and vector length."""
    buckets_per_vector = lsh.tables * lsh.probes

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(sizes), buckets_per_vector), np.int64)
        for size in np.unique(sizes):
            indices = np.flatnonzero(sizes == size)
            for batch in iter_batch_slices(
                sizes[indices].clip(64), _COMPONENTS_PER_BATCH
            ):
                buckets[indices[batch]] = lsh.buckets(
                    normalize_rows(to_matrix(vectors.take(indices[batch])))
                )
        return pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets_per_vector
        ).cast(pa.list_(pa.int64()))

    keys = transform(
        compute_buckets("embedding"),
        lambda bucket: xxhash64("scope", F.size("embedding"), bucket),
    )
    return sort_array(keys)


def _build_tile_pairs(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile pair in a bucket, including self-pairs, with its `members` and their vectors."""
    entries = nodes.select("node", explode("keys").alias("key"))
    bucket_sizes = entries.groupBy("key").count().filter(col("count") > 1)
    tile_counts = bucket_sizes.select(
        "key", ceil(col("count") / tile_size).cast("int").alias("tiles")
    )
    tiles = (
        scratch.join_summary(entries, tile_counts, "key")
        .groupBy("key", "tiles", pmod(F.hash("node"), "tiles").alias("tile"))
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    # Similar vectors collide in most of their buckets. Deduplicate single-tile buckets with identical members,
    # since only the first produces new pairs.
    oversized_key = when(col("tiles") > 1, col("key")).alias("crowded_key")
    tiles = tiles.groupBy("nodes", "tiles", "tile", oversized_key).agg(
        F.min("key").alias("key")
    )

    tiled = tiles.select("key", "tiles", "tile", explode("nodes").alias("node")).join(
        nodes, "node"
    )
    earlier_keys = F.slice(
        "keys", 1, array_position("keys", col("key")).cast("int") - 1
    ).alias("earlier")
    member = struct("tile", "node", "copies", "embedding", earlier_keys).alias("member")
    paired = tiled.select(
        "key",
        "tile",
        member,
        explode(sequence(lit(0), col("tiles") - 1)).alias("partner"),
    )
    pair_columns = {
        "first_tile": least("tile", "partner"),
        "second_tile": greatest("tile", "partner"),
    }
    grouped = (
        paired.withColumns(pair_columns)
        .repartition("key", *pair_columns)
        .groupBy("key", *pair_columns)
    )
    return grouped.agg(collect_list("member").alias("members")).drop("key")


def _verify_candidates(tile_pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs, returning `node`, its local `root` (<= `node`) and a partial `neighbours` count."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = (
            edges for batch in batches for edges in _find_new_edges(batch, min_cosine)
        )
        for edges in batch_edges(edge_arrays):
            endpoints = edges[:2]
            neighbour_weights = edges[2:]
            nodes, roots = find_component_roots(endpoints)
            neighbour_counts = np.bincount(
                np.searchsorted(nodes, endpoints.ravel()), neighbour_weights.ravel()
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": roots,
                    "neighbours": neighbour_counts.astype(np.int64),
                }
            )

    return tile_pairs.mapInArrow(verify, "node long, root long, neighbours long")


def _find_new_edges(batch: pa.RecordBatch, min_cosine: float) -> Iterator[np.ndarray]:
    """Yield the edges of each tile pair, skipping those already covered by an earlier bucket.

    Each array has four rows: the two endpoints, then the duplicate count of each one's opposite endpoint.
    """
    members = batch["members"].flatten()
    tiles, nodes, copies = (
        members.field(name).to_numpy() for name in ("tile", "node", "copies")
    )
    vectors = members.field("embedding")
    earlier_keys = members.field("earlier")
    bounds = pairwise(
        sizes_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    )
    for (start, stop), first, second in zip(
        bounds, batch["first_tile"].to_pylist(), batch["second_tile"].to_pylist()
    ):
        left, right = (
            np.flatnonzero(tiles[start:stop] == tile) for tile in (first, second)
        )
        unit_vectors = normalize_rows(to_matrix(vectors[start:stop]))
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if first == second:
            is_similar &= left[:, None] < right
        if is_similar.any():
            multi_hot = _multi_hot_encode_keys(earlier_keys[start:stop])
            rows, columns = np.nonzero(
                is_similar & (multi_hot[left] @ multi_hot[right].T == 0)
            )
            endpoints = start + np.array([left[rows], right[columns]])
            yield np.vstack([nodes[endpoints], copies[endpoints[::-1]]])


def _multi_hot_encode_keys(keys: pa.Array) -> np.ndarray:
    """Multi-hot encode key lists so that two rows have a nonzero dot product if and only if they share a key."""
    _, codes, counts = np.unique(
        keys.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_indices = sizes_to_row_indices(keys.value_lengths().to_numpy())
    shared_mask = is_shared[codes]
    multi_hot = np.zeros((len(keys), is_shared.sum()), np.float32)
    multi_hot[
        row_indices[shared_mask], (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    ] = 1
    return multi_hot
