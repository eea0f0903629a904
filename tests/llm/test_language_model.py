"""Tests for the attention model, the unigram baseline and corpus scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm.attention import Adam, AttentionModel, ModelShape
from tickloom.llm.language_model import score_documents

SMALL_SHAPE = ModelShape(width=4, window=6, stride=4)
TOKEN_COUNTS = np.array([50, 0, 7, 3, 20, 1, 0, 2, 9, 5])


@pytest.fixture
def model():
    attention_model = AttentionModel(TOKEN_COUNTS, SMALL_SHAPE, seed=1)
    attention_model.weights = np.random.default_rng(2).normal(
        0, 0.7, len(attention_model.weights)
    )
    return attention_model


def get_token_log_probs(model, ids):
    windows, _ = model.windows(np.array(ids), np.array([len(ids)]))
    return model.log_probabilities(windows).ravel()[: len(ids)]


@pytest.mark.parametrize("context", [[], [4], [0, 2, 1, 8, 8, 3, 0]])
def test_next_token_probabilities_sum_to_one(model, context):
    probs = [
        math.exp(get_token_log_probs(model, [*context, token_id])[-1])
        for token_id in range(len(TOKEN_COUNTS))
    ]
    assert sum(probs) == pytest.approx(1)


def test_attention_is_causal_and_context_spans_windows(model):
    ids = [0, 2, 3, 4, 8, 0, 7, 5, 0, 4]
    before = get_token_log_probs(model, ids)
    after = get_token_log_probs(model, [*ids[:2], 8, *ids[3:]])
    assert before[:2] == pytest.approx(after[:2])
    assert before[SMALL_SHAPE.stride] != pytest.approx(after[SMALL_SHAPE.stride])


def test_tokens_are_scored_once_and_documents_are_independent(model):
    lengths = np.array([1, 4, 5, 17, 8])
    ids = np.random.default_rng(3).integers(0, len(TOKEN_COUNTS), lengths.sum())
    windows, doc_indices = model.windows(ids, lengths)
    assert (
        np.bincount(
            doc_indices, (model.log_probabilities(windows) < 0).sum(axis=1)
        ).tolist()
        == lengths.tolist()
    )
    expected = [
        get_token_log_probs(model, doc).sum() / math.log(10)
        for doc in np.split(ids, lengths.cumsum()[:-1])
    ]
    assert model.score(ids, lengths) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    lengths = np.array([9, 3, 6])
    windows, _ = model.windows(
        np.random.default_rng(4).integers(0, len(TOKEN_COUNTS), lengths.sum()), lengths
    )
    gradient = model.gradient(windows)
    initial_weights = model.weights

    def loss(delta):
        model.weights = initial_weights + delta
        return -model.log_probabilities(windows).sum() / lengths.sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(len(initial_weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_learns_dependencies_beyond_previous_token():
    # Each document repeats three random tokens, so only the token three positions back is predictive.
    rng = np.random.default_rng(5)
    ids = np.tile(rng.integers(0, 6, (600, 3)), 10).ravel()
    lengths = np.full(600, 30)
    attention_model = AttentionModel(
        np.bincount(ids, minlength=7), ModelShape(), seed=0
    )
    windows = attention_model.windows(ids[:15_000], lengths[:500])[0]
    optimizer = Adam(attention_model.weights)
    for _ in range(300):
        optimizer.step(attention_model.gradient(rng.choice(windows, 32)), 0.05)
    assert attention_model.score(
        ids[15_000:], lengths[500:]
    ).mean() / 30 > 0.3 * math.log10(1 / 6)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize("frequent_bytes", [2000, 10**7])
def test_corpus_scores_match_reference_counts_and_favor_in_distribution_text(
    spark, frequent_bytes
):
    rng = random.Random(6)
    typical_text = generate_text(rng, 300)
    scrambled = "".join(rng.sample(typical_text, len(typical_text)))
    rows = [
        (0, typical_text),
        (5, scrambled),
        *((i, generate_text(rng, 200)) for i in range(6, 150)),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "row", "ids", "score", "held_out", "word"
    )
    scored = score_documents(
        docs, col("doc_id") % 5 == 0, frequent_bytes=frequent_bytes
    ).collect()

    train_counts = Counter(
        token for i, text in rows if i is None or i % 5 for token in tokens(text)
    )
    total, texts = train_counts.total(), dict(rows)
    assert Counter(row.doc_id for row in scored) == Counter(i for i, _ in rows)
    for row in scored:
        counts = [train_counts[token] for token in tokens(texts[row.doc_id])]
        assert row.held_out == (row.doc_id is not None and row.doc_id % 5 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(train_counts) + 1)) for n in counts)
        )
        assert -math.inf < row.score < 0
    score_per_subword = {row.doc_id: row.score / row.n_subwords for row in scored}
    assert score_per_subword[0] > -1.5 > -3 > score_per_subword[5]


def test_empty_training_set_gives_uniform_token_distribution(spark, tokenizer):
    (row,) = score_documents(
        table(spark, [(1, "a b")], DOCUMENT_SCHEMA), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(tokenizer.get_vocab_size() + 1))


def test_empty_corpus_returns_no_scores(spark):
    assert (
        score_documents(table(spark, [], DOCUMENT_SCHEMA), lit(False)).collect() == []
    )
