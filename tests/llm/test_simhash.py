"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in reference_components(fingerprints, 4).items()
    ]
    assert sorted(
        map(tuple, jobs.simhash_groups(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 5), (1, 1024), (7, 1024)])
def test_groups_by_hamming_distance_regardless_of_bit_positions(
    spark, distance, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**63, 2**64 - 1]
    for _ in range(300):
        values += [
            base := rng.getrandbits(64),
            flip_bits(base, distance + rng.randint(0, 1)),
        ]
    values += [flip_bits(base, rng.randint(0, distance + 2)) for _ in range(200)]
    for _ in range(12):
        values.append(flip_bits(values[-1], distance))
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    signed_rows = [
        (i, (value + 2**63) % 2**64 - 2**63) for i, value in fingerprints.items()
    ]
    groups = fingerprint_groups(
        table(spark, signed_rows, "doc_id long, fingerprint long"), distance, tile_size
    )
    assert {
        row.doc_id: row.component_id for row in groups.collect()
    } == reference_components(fingerprints, distance)


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = make_edge_case_documents(first_id=1)
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "fingerprint", "component_id", "node"
    )
    actual = Counter(
        (i, value % 2**64, component_id)
        for i, value, component_id in near_duplicate_groups(docs).collect()
    )
    assert actual == Counter(
        (i, reference_simhash(text), i if reference_simhash(text) else 1)
        for i, text in rows
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(random.Random(1), 3000)
    other_text = generate_text(random.Random(2), 3000)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (5, f"{text} more"),
        (9, other_text),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (11, None), (12, "")], DOCUMENT_SCHEMA), "component_id"
    )
    docs = docs.select("component_id", "text", "doc_id")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter([3, 9, None, 11])


def test_deduplicating_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_deduplication_avoids_shuffling_documents_with_unique_ids(spark, capsys):
    deduped = drop_near_duplicates(
        table(
            spark, [(1, "a b"), (2, "A  b"), (3, "c d"), (None, "e f")], DOCUMENT_SCHEMA
        )
    )
    assert {row.doc_id for row in deduped.collect()} == {1, 3, None}
    deduped.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
