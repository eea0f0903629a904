"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_edge_case_documents, table, with_conflicting_columns
from tickloom.llm.mixing import mix_sources, poisson_quantile

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, prob)
        for mean in (0.01, 1.0, 7.5, 256.0)
        for prob in (0.0, 0.2, 0.5, 0.995, 1 - 1e-9)
    ]
    df = table(spark, [*cases, (0.0, 0.999)], "mean double, chance double")
    actual = df.withColumn(
        "count", poisson_quantile(col("mean"), col("chance"))
    ).collect()
    for mean, prob, count in actual:
        pmf = (
            math.exp(k * math.log(mean or 1e-300) - mean - math.lgamma(k + 1))
            for k in range(1000)
        )
        assert count == sum(cdf <= prob for cdf in accumulate(pmf))


def test_mix_matches_target_byte_shares_and_shuffles_deterministically(spark):
    sources = (
        ["hot"] * 6000 + ["long"] * 500 + ["tiny"] + ["unwanted"] * 100 + [None] * 300
    )
    docs = table(
        spark,
        [(i, "x" * (39 if s == "long" else 9), s) for i, s in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    weights = {"hot": 1, "long": 4, "tiny": 3, "unwanted": 0, "absent": 5}
    mixed = mix_sources(docs, weights, other_weight=2, scale=2).collect()

    bytes_by_source = Counter()
    for row in mixed:
        bytes_by_source[row.source] += len(row.text) + 1
    target_bytes = 2 * (10 * len(sources) + 30 * 500)
    shares = {source: size / target_bytes for source, size in bytes_by_source.items()}
    assert shares == pytest.approx(
        {"hot": 0.1, "long": 0.4, "tiny": 0.3, None: 0.2}, rel=0.08
    )
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert {row.source for row in mixed[:100]} == set(shares)
    assert (
        mix_sources(docs.repartition(5), weights, other_weight=2, scale=2).collect()
        == mixed
    )
    assert (
        mix_sources(docs, weights, other_weight=2, scale=2, seed=1).take(20)
        != mixed[:20]
    )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, "web") for row in make_edge_case_documents()]
    conflicting_cols = ["row", "identity", "part", "pos", "size", "weight"]
    mixed = mix_sources(
        with_conflicting_columns(
            table(spark, rows, SOURCE_DOCUMENT_SCHEMA), "copy", *conflicting_cols
        ),
        scale=12,
    )
    assert mixed.columns == [
        "doc_id",
        "text",
        "source",
        *conflicting_cols,
        "rate",
        "copy",
        "shuffle_key",
    ]
    assert {row[:-2] for row in mixed.collect()} == {
        (*row, *["clash"] * len(conflicting_cols), 12) for row in rows
    }


def test_mix_handles_empty_input_and_zero_weights_and_rejects_negative_weights(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA)).collect() == []
    assert (
        mix_sources(
            table(spark, [(1, "a", "web")], SOURCE_DOCUMENT_SCHEMA), other_weight=0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA), {"web": -1})
