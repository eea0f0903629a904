"""Exact top-k maximum inner product search over quantized vectors, using one M-tree per block.

The inner product is not a metric, so each block's vectors get an extra coordinate that equalizes their norms, and
queries are padded with zero. The nearest neighbours then have exactly the highest inner products (Bachrach et al.).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, sequence

from tickloom.llm.arrays import concat_ranges, find_run_starts
from tickloom.llm.mtree import MTree
from tickloom.llm.vectors import all_finite, to_matrix
from tickloom.session import get_shuffle_partitions

_QUERIES_PER_BATCH = 128
# Below this limit, every partial sum of an integer dot product is exact in double precision.
_EXACT_DOUBLE_LIMIT = 2.0**52
# Components are clipped to this magnitude to keep their squares finite. It is far beyond the float32 range.
_MAX_COMPONENT = 1e100
_LONG_RANGE = (-(2**63), 2**63 - 1)


def top_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    count: int = 5,
    scale: float = 256,
    exclude_self: bool = True,
    block_size: int = 8192,
    page_size: int = 32,
) -> DataFrame:
    """Return up to `count` top matches per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to `floor(scale * x)`, and the score
    is the inner product of the quantized vectors; ties go to the smaller id. With `exclude_self`, a query skips the
    row with its own id. Both inputs are split into blocks of about `block_size` rows, and each pair of query and
    embedding blocks is searched within one task.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Scores are clamped to the signed
    64-bit range. Other columns are ignored.
    """
    queries, embeddings = _filter_valid_vectors(queries), _filter_valid_vectors(
        embeddings
    )
    num_query_blocks, num_row_blocks = (
        max(1, ceil(df.count() / block_size)) for df in (queries, embeddings)
    )

    def search(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(
            query_rows, candidates, count, scale, exclude_self, page_size
        )

    # Block pairs are compute-heavy for their size, so set the partition count to stop Spark from coalescing them.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    block_keys = ["query_block", "row_block"]
    query_rows = _replicate_across_blocks(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    ).repartition(num_partitions, *block_keys)
    candidates = _replicate_across_blocks(
        embeddings, "row_block", num_row_blocks, "query_block", num_query_blocks
    ).repartition(num_partitions, *block_keys)
    block_pairs = query_rows.groupBy(*block_keys).cogroup(
        candidates.groupBy(*block_keys)
    )
    hits = block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    renamed = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    return renamed.filter(col("id").isNotNull() & all_finite("vector"))


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it for every block of the other input."""
    return vectors.select(
        "*",
        pmod(F.hash("id"), lit(num_blocks)).alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


def _search_block(
    query_rows: pa.Table,
    candidates: pa.Table,
    count: int,
    scale: float,
    exclude_self: bool,
    page_size: int,
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(query_rows) and len(candidates):
        dim = max(
            table["vector"].combine_chunks().value_lengths().to_numpy().max()
            for table in (query_rows, candidates)
        )
        query_ids, queries = _quantize_rows(query_rows, scale, dim + 1)
        row_ids, points = _quantize_rows(candidates, scale, dim + 1)
        squared_norms = np.einsum("ij,ij->i", points, points)
        points[:, -1] = np.sqrt(squared_norms.max() - squared_norms)
        tree = MTree(points, page_size)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            neighbours = tree.nearest(batch, count + exclude_self)
            needs_rescore = (
                np.linalg.norm(batch, axis=1)[neighbours.queries]
                * np.sqrt(squared_norms)[neighbours.points]
                >= _EXACT_DOUBLE_LIMIT
            )
            scores = np.where(needs_rescore, 0, neighbours.dots).astype(np.int64)
            scores[needs_rescore] = [
                _exact_score(batch[q], points[p])
                for q, p in zip(
                    neighbours.queries[needs_rescore], neighbours.points[needs_rescore]
                )
            ]
            batch_hits = np.array(
                [
                    query_ids[start + neighbours.queries],
                    row_ids[neighbours.points],
                    scores,
                ]
            )
            hits.append(
                _top_k_per_query(
                    (
                        batch_hits[:, batch_hits[0] != batch_hits[1]]
                        if exclude_self
                        else batch_hits
                    ),
                    count,
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _quantize_rows(
    rows: pa.Table, scale: float, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by id and return the ids with their quantized vectors, as integers stored in doubles."""
    limit = _MAX_COMPONENT
    ids = rows["id"].to_numpy()
    vectors = to_matrix(rows["vector"].combine_chunks(), dim).clip(-limit, limit)
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[find_run_starts(ids[order])]
    return ids[order], np.floor(scale * vectors[order])


def _exact_score(query: np.ndarray, point: np.ndarray) -> int:
    min_score, max_score = _LONG_RANGE
    return max(
        min_score, min(max_score, sum(int(a) * int(b) for a, b in zip(query, point)))
    )


def _top_k_per_query(hits: np.ndarray, count: int) -> np.ndarray:
    """Return the top `count` hits per query. Each column of `hits` is a (query id, row id, score) triple."""
    query_ids, row_ids, scores = hits
    order = np.lexsort([row_ids, ~scores, query_ids])
    ranks = concat_ranges(
        0, np.diff(find_run_starts(query_ids[order]), append=len(order))
    )
    return hits[:, order[ranks < count]]
