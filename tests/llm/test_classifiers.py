"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm import jobs
from tickloom.llm.classifiers import (
    SampleLimits,
    classify,
    filter_by_prediction,
    sample_labelled_texts,
)
from tickloom.llm.quality import FtrlSettings, HashedNgrams, fit_quality_model
from tickloom.llm.string_kernel import Landmarks, SentenceTokenizer, SubsequenceKernel
from tickloom.llm.toxicity import fit_toxicity_model

LABEL_SCHEMA = "doc_id long, mark int"
INSULTS = ["idiot", "moron", "stupid", "worthless"]
FIT_FUNCTIONS = [fit_quality_model, fit_toxicity_model]


def make_sentence_with_word(rng, word):
    words = generate_text(rng, 8).replace(".", "").split()
    words.insert(rng.randrange(9), word)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    texts = [
        make_sentence_with_word(rng, rng.choice(INSULTS) if i % 4 == 0 else "the")
        for i in range(400)
    ]
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(400)], LABEL_SCHEMA)
    return fit_toxicity_model(
        table(spark, enumerate(texts), DOCUMENT_SCHEMA), labels, "mark"
    )


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.85)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, sample_dir, job, label, least
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored = (
        job(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = (
        scored.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2
    assert min(recall for _, recall in recalls) >= least


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu*pid",
        "idi1ot",
        "idiiot",
        "stuxpid",
        "worthhlesss",
        "morzon",
    ],
)
def test_detects_obfuscated_insults(insult_model, disguise):
    (score,) = insult_model.probabilities(
        pa.array([make_sentence_with_word(random.Random(2), disguise)])
    )
    assert score >= 0.5


def test_detects_insult_at_end_of_long_text_without_false_positives(insult_model):
    rng = random.Random(3)
    long_text = generate_text(rng, 50_000)
    clean_texts = [
        long_text,
        "the station is near a modern world",
        "ka " * 5000,
        *(generate_text(rng, 40) for _ in range(200)),
    ]
    scores = insult_model.probabilities(
        pa.array([f"{long_text} you moron", *clean_texts])
    )
    assert scores[0] >= 0.5 > scores[1:].max()


def test_kernel_matches_gap_weighted_common_subsequence_count():
    kernel = SubsequenceKernel()
    words = ["idiot", "idiiot", "a", "banana", "ananas", "größe"]

    def raw_kernel(left, right):
        vectors = [Counter(), Counter()]
        for vector, word in zip(vectors, (f"#{left}#", f"#{right}#")):
            for i, j, k in combinations(range(len(word)), 3):
                if k - i - 2 <= kernel.most_skipped:
                    vector[word[i] + word[j] + word[k]] += kernel.decay ** (k - i - 2)
        return sum(
            weight * vectors[1][subsequence]
            for subsequence, weight in vectors[0].items()
        )

    expected = np.array(
        [
            [
                raw_kernel(a, b) / math.sqrt(raw_kernel(a, a) * raw_kernel(b, b))
                for b in words
            ]
            for a in words
        ]
    )
    landmarks = Landmarks(
        pa.array([word.encode("utf-16-le") for word in words]), kernel
    )
    (actual,) = landmarks.similarities(landmarks.words)
    assert actual == pytest.approx(expected**kernel.degree)
    features = actual @ landmarks.whitening()
    assert features @ features.T == pytest.approx(actual)


def test_sentences_split_on_periods_newlines_and_document_boundaries():
    tokenized = SentenceTokenizer().read(
        pa.array(["One two. Th-ree\nfour x", "", "y z five five", "123"])
    )
    vocab = [word.decode("utf-16-le") for word in tokenized.words.to_pylist()]
    sentences = [
        {vocab[word_id] for word_id in tokenized.word[tokenized.sentence == i]}
        for i in range(len(tokenized.text))
    ]
    assert sentences == [{"one", "two"}, {"three"}, {"four", "x"}, {"yz", "five"}]
    assert tokenized.text.tolist() == [0, 0, 0, 2]


def test_ngram_features_are_l2_normalized_and_independent_of_batch():
    vectorizer = HashedNgrams(longest=3)
    rows, buckets, values = vectorizer.of(pa.array(["a b", "b b c d!", "", "d!"]))
    _, single_buckets, single_values = vectorizer.of(pa.array(["b b c d!"]))
    assert (buckets[rows == 1].tolist(), values[rows == 1].tolist()) == (
        single_buckets.tolist(),
        single_values.tolist(),
    )
    assert np.bincount(rows, values**2) == pytest.approx([1, 1, 0, 1])


def test_single_ftrl_update_matches_manual_calculation():
    # With an initial prediction of 0.5, the gradients are -0.5 and -0.05. The second is below the L1 threshold.
    optimizer = FtrlSettings(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = optimizer.fit([(np.array([0, 2]), np.array([1, 0.1]))], np.array([1]), 3)
    assert weights == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0])


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = table(
        spark,
        [(i, f"{i:03}" * (10 if i % 2 else 1)) for i in range(100)],
        DOCUMENT_SCHEMA,
    )
    labels = table(spark, [(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    samples = [
        sample_labelled_texts(df, labels, "mark", SampleLimits(20, 100))
        for df in (docs, docs.repartition(7))
    ]
    assert Counter(samples[0][1].tolist()) == {False: 20, True: 3}
    assert samples[0][0] == samples[1][0]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_training_and_scoring_handle_edge_case_rows(spark, fit):
    rows = make_edge_case_documents(first_id=1)
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "predicted",
        "label",
        "draw",
        "mark",
    )
    labels = table(
        spark,
        [
            *((i, i % 2) for i in range(12)),
            (0, 1),
            (0, 1),
            (3, None),
            (None, 1),
            (4, 7),
        ],
        LABEL_SCHEMA,
    )
    model = fit(docs, with_conflicting_columns(labels, "text", "label"), "mark")
    scored = classify(docs, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(i for i, _ in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    filtered = filter_by_prediction(docs, model, 0).collect()
    assert Counter(row.doc_id for row in filtered) == Counter(
        row.doc_id for row in scored if not row.predicted
    )
    assert all(row.score == "clash" for row in filtered)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality_model, 0.5), (fit_toxicity_model, 0)]
)
def test_model_trained_without_labels_accepts_all_documents(spark, fit, score):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    model = fit(empty_df, table(spark, [], LABEL_SCHEMA), "mark")
    assert classify(empty_df, model).collect() == []
    assert model.probabilities(pa.array(["", "some words"])).tolist() == [score, score]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize("mark", [0, 1])
def test_single_class_model_predicts_its_training_label(spark, fit, mark):
    model = fit(
        table(spark, [(1, "some words")], DOCUMENT_SCHEMA),
        table(spark, [(1, mark)], LABEL_SCHEMA),
        "mark",
    )
    assert (model.probabilities(pa.array(["some words"]))[0] >= 0.5) == mark
    assert 0 <= model.probabilities(pa.array([""]))[0] <= 1
