"""Tests for minimax sharding, which minimizes the size of the largest shard."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.sharding import (
    Boundary,
    assign_shards,
    find_minimax_cuts,
    write_shards,
)


def compute_optimal_max_shard_size(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(stop, num_parts):
        if num_parts == 1:
            return prefix_sums[stop]
        return min(
            max(solve(cut, num_parts - 1), prefix_sums[stop] - prefix_sums[cut])
            for cut in range(stop + 1)
        )

    return solve(len(sizes), num_shards)


def run_cut_search(sizes, num_shards):
    boundaries = [
        Boundary(i, i, total) for i, total in enumerate([0, *accumulate(sizes)])
    ]
    fetched_indices = []

    def fetch_boundaries(indices):
        fetched_indices.extend(indices)
        return [boundaries[i] for i in indices]

    cuts = find_minimax_cuts(fetch_boundaries, boundaries[-1], num_shards)
    return [
        end.size - start.size for start, end in pairwise([boundaries[0], *cuts])
    ], len(fetched_indices)


@given(
    st.integers(0, 250), st.integers(1, 5), st.sampled_from([0.1, 1, 3]), st.integers()
)
@settings(deadline=None, max_examples=60)
def test_cuts_minimize_max_shard_size(num_groups, num_shards, sigma, seed):
    rng = random.Random(seed)
    sizes = [1 + int(rng.lognormvariate(2, sigma)) for _ in range(num_groups)]
    shard_sizes, _ = run_cut_search(sizes, num_shards)
    assert (sum(shard_sizes), max(shard_sizes)) == (
        sum(sizes),
        compute_optimal_max_shard_size(sizes, num_shards),
    )


def test_cut_search_fetches_few_boundaries_and_balances_skewed_input():
    rng = random.Random(1)
    sizes = [rng.randint(1, 5000) for _ in range(300_000)]
    sizes[0] = sum(sizes) // 2
    shard_sizes, num_fetched = run_cut_search(sizes, 16)
    assert num_fetched < 6000
    assert shard_sizes[0] == sizes[0]
    assert max(shard_sizes[1:]) - min(shard_sizes[1:]) < 50_000


def test_shard_manifest_preserves_order_and_colocates_duplicates(spark, sample_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in jobs.read_corpus_table(spark, sample_dir, "documents").collect()
    }
    groups = defaultdict(list)
    for doc_id in sorted(texts):
        groups[texts[doc_id]].append(doc_id)
    manifest = jobs.shard_manifest(spark, sample_dir).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in manifest] == [
        doc_id for members in groups.values() for doc_id in members
    ]
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(groups)
    shard_sizes, row_counts = Counter(), Counter()
    for row in manifest:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.slot) == (
            len(text) + 1,
            zlib.crc32(text),
            row_counts[row.shard],
        )
        shard_sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        [(len(text) + 1) * len(ids) for text, ids in groups.items()], 16
    )


def test_edge_case_rows_round_trip_through_shards(spark, many_blocks, tmp_path):
    rng = random.Random(2)
    rows = [
        *((i, generate_text(rng, 2000) if i % 3 else "copy") for i in range(60)),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "size", "row", "slot", "digest", "shard"
    )
    manifest = assign_shards(docs, 4)
    write_shards(docs, manifest, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assignments = manifest.collect()
    assert Counter((row.doc_id, row.shard) for row in written) == Counter(
        (row.doc_id, row.shard) for row in assignments
    )
    assert len({(row.shard, row.slot) for row in assignments}) == len(rows)
    assert [row.text_crc32 for row in assignments if row.size == 1] == [0, 0]


def test_fewer_groups_than_shards_leaves_trailing_shards_empty(spark):
    assert assign_shards(table(spark, [], DOCUMENT_SCHEMA), 4).collect() == []
    manifest = assign_shards(
        table(spark, [(1, "a"), (2, "bb"), (3, "a")], DOCUMENT_SCHEMA), 4
    )
    assert sorted(map(tuple, manifest.select("doc_id", "shard", "slot").collect())) == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 1),
    ]
