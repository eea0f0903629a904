"""Tests for document chunking and sequence packing."""

import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(packed, capacity):
    """Return the sequence count, asserting that each starts at offset 0 with no gaps, overlaps or overflow."""
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_chunks_use_best_fit_and_fall_back_to_next_best_on_conflict(spark):
    lengths = {"a": 60, "b": 70, "c": 80, "first": 25, "second": 25, "last": 20}
    packed = pack_pieces(
        table(spark, lengths.items(), "name string, length long"), 100
    ).collect()
    sequence_ids = {row.name: row.sequence_id for row in packed}
    assert [sequence_ids[name] for name in ("second", "first", "last")] == [
        sequence_ids[name] for name in "abc"
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: 1 + int(rng.lognormvariate(6.3, 1)) % 2048,
        lambda rng: rng.choice([3, 3, 700]),
        lambda rng: 1,
    ],
    ids=["varied", "two lengths", "tiny"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, many_blocks, draw):
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(5000)]
    chunks = with_conflicting_columns(
        table(spark, enumerate(lengths), "id long, length long"),
        "size",
        "row",
        "offset",
        "sequence",
    )
    packed = pack_pieces(chunks).collect()
    assert sorted((row.id, row.length) for row in packed) == list(enumerate(lengths))
    assert count_valid_sequences(packed, 2048) <= 1.005 * best_fit_decreasing(
        lengths, 2048
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(2)
    rows = [
        *((i, generate_text(rng, rng.randint(8, 60))) for i in range(20)),
        *make_edge_case_documents(),
    ]
    rows += [(100 + num_words, " the" * num_words) for num_words in (62, 63, 64, 127)]
    packed = pack_pieces(
        tokenize_and_chunk(
            with_conflicting_columns(
                table(spark, rows, DOCUMENT_SCHEMA), "ids", "length"
            ),
            64,
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()
    assert count_valid_sequences(chunks, 64) == len(sequences)

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, stop - 64)
            expected[doc_id, chunk_index, start, *ids[start:stop]] += 1
    stored_ids = [
        sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
        for row in chunks
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, *ids)
            for row, ids in zip(chunks, stored_ids)
        )
        == expected
    )


def test_empty_corpus_returns_no_chunks(spark):
    assert (
        pack_pieces(tokenize_and_chunk(table(spark, [], DOCUMENT_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(table(spark, [(length,)], "length long"), 10)
