"""Test source mixing by Poisson resampling: exact quantiles and target source proportions."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    with_conflicting_columns,
)
from tripyard.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates

SOURCE_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
SOURCE_SIZES = {"web": 6000, "books": 1000, None: 500, "rare": 2, "unlisted": 100}


@pytest.fixture
def corpus(frame):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return frame(
        SOURCE_DOCUMENT_SCHEMA,
        *((doc_id, "nine byte", source) for doc_id, source in enumerate(sources)),
    )


def test_poisson_quantiles_invert_cdf():
    probabilities = np.linspace(0.0005, 0.9995, 1000)
    for mean in (0.0, 0.01, 1.0, 7.5, 900.0):
        pmf = (
            (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
                if mean
                else float(k == 0)
            )
            for k in range(2000)
        )
        actual = poisson_quantiles(pa.array([mean] * 1000), pa.array(probabilities))
        assert (
            actual.to_pylist()
            == np.searchsorted(list(accumulate(pmf)), probabilities).tolist()
        )


def test_mix_matches_weights_and_shuffles_deterministically(corpus):
    weights = {"web": 2.0, "books": 5.0, None: 1.0, "rare": 2.0, "absent": 9.0}
    rates_df = compute_sampling_rates(corpus, weights, epochs=2.0)
    mixed_rows = mix_sources(corpus, rates_df).collect()
    expected = {
        source: 2 * 7602 * weights[source] / 10 for source in list(SOURCE_SIZES)[:4]
    }
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.08
    )

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert bag((row.doc_id, row.copy) for row in mixed_rows) == bag(
        (doc_id, copy)
        for doc_id, count in copy_counts.items()
        for copy in range(1, count + 1)
    )
    book_copy_counts = [copy_counts[doc_id] for doc_id in range(6000, 7000)]
    assert np.var(book_copy_counts) == pytest.approx(
        np.mean(book_copy_counts), rel=0.15
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], np.arange(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.03
    )

    assert mix_sources(corpus.repartition(7), rates_df).collect() == mixed_rows
    assert mix_sources(corpus, rates_df, seed=1).collect() != mixed_rows


def test_temperature_flattens_source_distribution(corpus):
    total = sum(map(math.sqrt, SOURCE_SIZES.values()))
    shares = dict(compute_sampling_rates(corpus).select("source", "share").collect())
    assert shares == pytest.approx(
        {source: math.sqrt(n) / total for source, n in SOURCE_SIZES.items()}
    )


def test_edge_case_rows_are_replicated_unchanged(frame):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        frame(SOURCE_DOCUMENT_SCHEMA, *rows), "copy", "_copy", "_n", "rate", "weight"
    )
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, epochs=12.0), copy_column=None
    )
    assert mixed_df.columns == docs_df.columns
    copy_counts = bag(mixed_df)
    assert set(copy_counts) == set(bag(docs_df))
    assert all(copy_counts[row] % count == 0 for row, count in bag(docs_df).items())


def test_handles_empty_input_and_non_positive_weights(frame, corpus):
    assert (
        mix_sources(
            frame(SOURCE_DOCUMENT_SCHEMA),
            compute_sampling_rates(frame(SOURCE_DOCUMENT_SCHEMA)),
        ).collect()
        == []
    )
    assert (
        mix_sources(corpus, compute_sampling_rates(corpus, {"web": 0.0})).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(corpus, {"web": -1.0})
