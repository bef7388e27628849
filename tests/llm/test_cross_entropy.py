"""Test cross-entropy difference scores against dictionary-based reference n-gram models."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.settings import session_settings
from tripyard.llm import queries
from tripyard.llm.cross_entropy import NgramSettings, cross_entropy_difference

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, good boolean"


def brute_force_scores(rows, settings):
    tokenized = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (row[1] or "").encode().lower())
        for row in rows
    ]
    target_word_counts = Counter(
        word for words, row in zip(tokenized, rows) if row[2] for word in words
    )
    vocabulary = {
        word for word, n in target_word_counts.items() if n >= settings.min_count
    }

    def extract_ngrams(words):
        tokens = (
            ["$"] * 2 + [word if word in vocabulary else "?" for word in words] + ["$"]
        )
        return [
            [(tuple(tokens[i - k : i]), tokens[i]) for k in range(settings.order)]
            for i in range(2, len(tokens))
        ]

    def count_ngrams(document):
        ngrams = [ngram for token_ngrams in document for ngram in token_ngrams]
        return Counter(ngrams) + Counter((context,) for context, _ in ngrams)

    documents = list(map(extract_ngrams, tokenized))
    per_doc_counts = list(map(count_ngrams, documents))
    target_counts = sum(
        (counts for counts, row in zip(per_doc_counts, rows) if row[2]), Counter()
    )
    background_counts = sum(per_doc_counts, Counter())

    def compute_loss(document, counts, scale):
        bits = 0.0
        for token_ngrams in document:
            probability = 1 / (len(vocabulary) + 2)
            weight = len(vocabulary) + 2
            for context, token in token_ngrams:
                numerator = scale * counts[context, token] + weight * probability
                probability = numerator / (scale * counts[context,] + weight)
                weight = settings.prior_weight
            bits -= math.log2(probability)
        return bits / len(document)

    scale = target_counts[(),] / background_counts[(),]
    for row, document, counts in zip(rows, documents, per_doc_counts):
        target_loss = compute_loss(
            document, target_counts - counts if row[2] else target_counts, 1
        )
        yield len(document), target_loss, compute_loss(
            document, background_counts - counts, scale
        )


@pytest.mark.parametrize(
    ("order", "broadcast_words"), [(1, 0), (2, 40), (2, 1 << 20), (3, 40)]
)
def test_losses_match_brute_force(spark, frame, monkeypatch, order, broadcast_words):
    monkeypatch.setattr("tripyard.llm.vocabulary.WORDS_PER_BUCKET", 16)
    edge_cases = EDGE_CASE_ROWS if order == 2 else EDGE_CASE_ROWS[:-1]
    unlabelled_rows = [*edge_cases, *((i, generate_text(i)) for i in range(40))]
    rows = [(*row, (True, False, None)[i % 3]) for i, row in enumerate(unlabelled_rows)]
    settings = NgramSettings(
        order=order, prior_weight=5, broadcast_words=broadcast_words
    )
    docs_df = with_conflicting_columns(
        frame(LABELLED_DOCUMENT_SCHEMA, *rows), "score", "is_target", "block"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = cross_entropy_difference(docs_df, F.col("good"), settings).collect()

    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    losses = sorted(
        (row.n_tokens, row.target_loss, row.background_loss) for row in actual
    )
    assert np.allclose(losses, sorted(brute_force_scores(rows, settings)), rtol=1e-9)
    assert all(row.score == row.background_loss - row.target_loss for row in actual)


def test_scores_separate_non_target_documents_by_word_order(frame):
    rng = random.Random(0)
    vocabulary = sorted(set(generate_words(0, 40)))

    def make_text(is_fluent: bool) -> str:
        start = rng.randrange(len(vocabulary))
        words = (vocabulary * 3)[start : start + 50]
        return " ".join(words if is_fluent else rng.sample(words, len(words)))

    rows = [(i, make_text(i < 100), i < 50) for i in range(200)]
    scored_df = cross_entropy_difference(
        frame(LABELLED_DOCUMENT_SCHEMA, *rows), F.col("good")
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert min(scores[50:100]) > 0 > max(scores[100:])


def test_handles_no_targets_and_empty_input(frame):
    non_target_df = frame(
        LABELLED_DOCUMENT_SCHEMA, (1, "some words", None), (2, None, False)
    )
    scored_df = cross_entropy_difference(non_target_df, F.col("good"))
    assert [row.score for row in scored_df.collect()] == [0, 0]
    assert (
        cross_entropy_difference(
            frame(LABELLED_DOCUMENT_SCHEMA), F.col("good")
        ).collect()
        == []
    )


def test_high_quality_documents_tend_to_score_higher(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.lm_scores(spark, data_dir).join(labels_df, "doc_id", "left").toPandas()
    )
    good_scores, poor_scores = (
        scored_pdf.score[scored_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (
        len(scored_pdf)
        == queries.read_corpus_table(spark, data_dir, "documents").count()
    )
    assert (good_scores[:, None] > poor_scores).mean() > 0.6
