"""Tests for the toxicity classifier's FTRL update rule and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    get_physical_plan,
    with_conflicting_columns,
    generate_words,
)
from tripyard.llm import queries
from tripyard.llm.ftrl import FtrlOptimizer
from tripyard.llm.ragged import Ragged
from tripyard.llm.toxicity import ToxicityModel, TrainingSettings

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up insults: a unigram, plus a bigram and a skip-gram that are non-toxic when reordered.
TOXIC_PHRASES = ("grobnik", "flim flam", "snark {} blat")
NON_TOXIC_PHRASES = ("flam flim", "blat {} snark", "flim {} blat", "snark flam")


def generate_labelled_corpus(num_documents):
    rng = random.Random(0)
    for doc_id in range(num_documents):
        toxic = int(doc_id % 5 == 0)
        words = generate_words(doc_id, 30)
        words.insert(
            rng.randrange(30),
            rng.choice(TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES).format(words[0]),
        )
        yield (doc_id, " ".join(words)), (doc_id, toxic)


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(1)
    optimizer = FtrlOptimizer(alpha=0.5, beta=2.0, l1=1.5, l2=0.3, epochs=1)
    examples = [rng.sample(range(12), 3) for _ in range(100)]
    labels = [int(0 in example) for example in examples]
    prior_logit = math.log((sum(labels) + 0.1) / (100.9 - sum(labels)))
    z = [0.0] * 13
    n = [0.0] * 13

    def compute_weight(i):
        l1, l2 = (0, 0) if i == 12 else (1.5, 0.3)
        thresholded_z = 0 if abs(z[i]) <= l1 else z[i] - math.copysign(l1, z[i])
        return -thresholded_z / ((2.0 + math.sqrt(n[i])) / 0.5 + l2)

    for example, label in zip(examples, labels):
        current_weights = {i: compute_weight(i) for i in [*example, 12]}
        gradient = (
            1 / (1 + math.exp(-prior_logit - sum(current_weights.values()))) - label
        )
        for i, weight in current_weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2

    features = Ragged.from_lengths(np.concatenate(examples), [3] * 100)
    weights, bias = optimizer.fit(features, np.array(labels), 12)
    assert [*weights, bias - prior_logit] == pytest.approx(
        list(map(compute_weight, range(13)))
    )
    assert (weights == 0).any()


def test_sparse_model_classifies_held_out_documents(frame):
    rows, labels = zip(*generate_labelled_corpus(1500))
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
        (9000, 0),
        (9100, 0),
        (77_777, 1),
    ]
    documents_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *rows, *EDGE_CASE_ROWS), "score", "toxic", "draw"
    )
    train_labels_df = frame(LABEL_SCHEMA, *labels[:1000], *edge_case_labels)
    settings = TrainingSettings(shard_bytes=80_000)
    model = ToxicityModel.train(documents_df, train_labels_df, settings)
    assert 3 <= len(model.weights) < 300

    scored_df = model.score(documents_df)
    assert (
        scored_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(scored_df)
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        np.mean([(scores[doc_id] >= 0.3) == toxic for doc_id, toxic in labels[1000:]])
        > 0.99
    )
    assert all(0 <= scores[doc_id] < 0.3 for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        scores[9000] == scores[9001] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert (
        model.remove_toxic(documents_df, 0.3).count()
        == scored_df.where("score < 0.3").count()
    )

    retrained_model = ToxicityModel.train(
        documents_df.repartition(5), train_labels_df.repartition(3), settings
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_training_respects_max_examples_and_max_features(frame):
    rows = [row for row, _ in generate_labelled_corpus(200)]
    labels_df = frame(LABEL_SCHEMA, *((doc_id, 1) for doc_id, _ in rows))
    settings = TrainingSettings(
        learner=FtrlOptimizer(alpha=1e-9, l1=0), max_examples=20, max_features=5
    )
    model = ToxicityModel.train(frame(DOCUMENT_SCHEMA, *rows), labels_df, settings)
    assert len(model.weights) == 5 and model.bias == pytest.approx(math.log(20.1 / 0.9))


def test_model_without_labels_predicts_non_toxic_prior(frame):
    documents_df = frame(DOCUMENT_SCHEMA, (1, "grobnik"))
    model = ToxicityModel.train(documents_df, frame(LABEL_SCHEMA))
    assert model.score(documents_df).first().score == pytest.approx(0.1)
    assert model.score(frame(DOCUMENT_SCHEMA)).collect() == []


def test_held_out_accuracy_on_a_dataset(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.toxicity(spark, data_dir).join(labels_df, "doc_id", "left").toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.3)
    held_out_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.toxic.notna()]
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > max(
        0.9, 1 - held_out_pdf.toxic.mean()
    )
