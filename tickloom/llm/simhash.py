"""Near-duplicate detection with SimHash, using an exact search over single-bit wildcard variants of segments.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs by at most
one bit. Each observed segment value is indexed by its single-bit wildcard variants, and an equi-join on the variants
finds values that differ by one bit. Fingerprints in the same bucket or in neighbouring buckets are then compared.

Fingerprints are deduplicated first. Variants are generated per segment value rather than per fingerprint, because
segment values have bounded cardinality. Skewed buckets are hash-partitioned into tiles that are compared separately.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
)

from tickloom import scratch
from tickloom.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    sizes_to_row_indices,
    concat_ranges,
)
from tickloom.llm.links import find_component_roots, batch_edges
from tickloom.llm.words import Words, split_batches, text_or_empty
from tickloom.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 1024

_HASH_SEED = 42
# A bucket key packs the segment index above its value. With at least two segments, a value fits in this many bits.
_VALUE_BITS = 32


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Shingles are ASCII-lowercased word n-grams joined by spaces; a shorter text forms a single shingle. A bit is set
    if it is set in more than half of the shingles' XXH64 hashes. Null texts and texts without words return zero.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(_majority_bits(*_hash_shingles(texts, shingle_words)))

    return simhash(text_or_empty(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the minimum `doc_id`
    in each connected component. Every input row, including duplicates, produces one output row. Null and empty
    texts have fingerprint zero and are matched like any other. Rows with a null id still connect other rows, but
    `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return fingerprint_groups(
        scratch.materialize(fingerprints, "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each of the `near_duplicate_groups`, with its columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified individually, so one
    is kept per distinct text.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_near_duplicate = bool_and(col("doc_id") != col("component_id")).eqNullSafe(True)
    id_flags = groups.groupBy("doc_id").agg(
        is_near_duplicate.alias("outranked"), (count("*") > 1).alias("repeated")
    )
    flagged_ids = scratch.materialize(
        id_flags.filter("outranked OR repeated").drop("repeated"), "duplicates"
    )
    same_id = docs["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    unique_docs = docs.join(flagged_ids, same_id, "left_anti")

    # Only rows that share an id are deduplicated by text. Usually there are none, which avoids a second scan.
    repeated_ids = flagged_ids.filter(~col("outranked"))
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    spark = fingerprints.sparkSession

    def assign_component_ids() -> DataFrame:
        nodes = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
            "classes",
        )
        components = connected_components(
            _build_edges(nodes, max_distance, tile_size), "node", "root"
        )
        node_roots = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        node_roots = scratch.materialize(
            node_roots.withColumn("root", coalesce("root", "fingerprint")), "rooted"
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("least").alias("component_id")
        )
        return scratch.join_summary(node_roots, component_ids, "root").select(
            "fingerprint", "component_id"
        )

    groups = fingerprints.join(
        scratch.materialize_and_clean_up(spark, "groups", assign_component_ids),
        "fingerprint",
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count of each text."""
    words = Words.split(pc.ascii_lower(texts))
    space_prefixed, sizes = from_binary(pc.binary_replace_slice(words.flat, 0, 0, " "))
    buffer = space_prefixed.tobytes()
    word_starts = sizes_to_offsets(sizes)
    widths = np.minimum(words.sizes, shingle_words)
    counts = words.sizes - widths + (widths > 0)
    first_words = concat_ranges(sizes_to_offsets(words.sizes)[:-1], counts)
    starts = word_starts.take(first_words) + 1
    stops = word_starts.take(first_words + np.repeat(widths, counts))
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(buffer[start:stop], _HASH_SEED)
        for start, stop in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote over each text's hashes, using one histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = sizes_to_row_indices(counts) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_edges(nodes: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Build (`node`, `root`) edges with the same connectivity as all fingerprint pairs within `max_distance`."""
    num_segments = max(2, max_distance // 2 + 1)
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    bucket_keys = [
        shiftrightunsigned("fingerprint", low).bitwiseAND(2 ** (high - low) - 1)
        + (segment << _VALUE_BITS)
        for segment, (low, high) in enumerate(pairwise(bounds))
    ]
    entries = nodes.select("fingerprint", explode(array(*bucket_keys)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).cast("int").alias("tiles"),
        bit_and("fingerprint").alias("common"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    buckets = scratch.materialize(buckets, "buckets")

    skewed_buckets = scratch.materialize(
        buckets.filter(col("tiles") > 1).select("bucket", "tiles"), "crowded"
    )
    tile = pmod(F.hash("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    tiles = (
        entries.join(skewed_buckets, "bucket", "left")
        .groupBy("bucket", tile)
        .agg(collect_list("fingerprint"))
    )
    tiles = scratch.materialize(tiles.toDF("bucket", "tile", "members"), "tiles")

    pairs = _find_candidate_bucket_pairs(
        buckets, max(high - low for low, high in pairwise(bounds)), max_distance
    )
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            f"{side}_tile", explode(sequence(lit(0), col(f"{side}_tiles") - 1))
        )
    pairs = pairs.filter(
        (col("one") != col("other")) | (col("one_tile") <= col("other_tile"))
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            tiles.toDF(side, f"{side}_tile", f"{side}_members"), [side, f"{side}_tile"]
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batch_edges(_find_close_pairs(batches, max_distance)):
            yield pa.record_batch(
                list(find_component_roots(edges)), names=["node", "root"]
            )

    return pairs.select("one_members", "other_members").mapInArrow(
        verify_candidates, "node long, root long"
    )


def _find_candidate_bucket_pairs(
    buckets: DataFrame, max_segment_bits: int, max_distance: int
) -> DataFrame:
    """Return candidate bucket pairs (`one`, `other`) with their tile counts: self-pairs and pairs one bit apart.

    A pair is pruned if the bits that are constant within both buckets already differ by more than `max_distance`.
    """
    wildcards = explode(
        array(*[lit(1 << bit).cast("long") for bit in range(max_segment_bits)])
    )
    variants = buckets.withColumn("wildcard", wildcards)
    variants = variants.withColumn("variant", col("bucket").bitwiseOR(col("wildcard")))
    has_bit = col("bucket") == col("variant")
    bit_unset = variants.filter(~has_bit).drop("bucket").alias("a")
    bit_set = variants.filter(has_bit).alias("b")
    constant_mask = bitwise_not(col("a.varying").bitwiseOR(col("b.varying")))
    min_distance = bit_count(
        col("a.common").bitwiseXOR(col("b.common")).bitwiseAND(constant_mask)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the variants.
    neighbours = bit_unset.join(bit_set.hint("merge"), ["variant", "wildcard"]).filter(
        min_distance <= max_distance
    )
    neighbours = neighbours.select(
        col("variant") - col("wildcard"), "a.tiles", "variant", "b.tiles"
    )
    self_pairs = buckets.filter(col("varying") != 0).select(
        "bucket", "tiles", "bucket", "tiles"
    )
    columns = ["one", "one_tiles", "other", "other_tiles"]
    return neighbours.toDF(*columns).union(self_pairs.toDF(*columns))


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        sides = [
            np.split(side.flatten().to_numpy(), np.cumsum(side.value_lengths())[:-1])
            for side in batch.columns
        ]
        for left, right in zip(*sides):
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            yield np.array([left[rows], right[columns]])
