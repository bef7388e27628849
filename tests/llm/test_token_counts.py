"""Tests for token counting, using SentencePiece as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    get_physical_plan,
    with_conflicting_columns,
)
from tripyard.llm import queries
from tripyard.llm.__main__ import main
from tripyard.llm.token_counts import (
    MAX_VECTORIZED_LENGTH,
    PieceCounter,
    with_token_counts,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_count(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_file):
    return PieceCounter.from_file(model_file)


@settings(database=None, derandomize=True, deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("the ▁.=-*\nan", max_size=80), max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_counts_repeated_patterns_below_and_above_max_vectorized_length(
    counter, library_count
):
    lengths = (
        *range(1, 40),
        *range(MAX_VECTORIZED_LENGTH - 3, MAX_VECTORIZED_LENGTH + 4),
        50_001,
    )
    texts = [
        (pattern * length)[:length]
        for pattern in (" ", "a", "=", "there", "-*")
        for length in lengths
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_counts_tokens_for_each_edge_case_row_without_shuffle(
    frame, model_file, library_count
):
    documents_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS), "n_tokens"
    )
    counts_df = with_token_counts(documents_df, model_file)
    assert (
        counts_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(counts_df)
    )
    assert bag(counts_df.select("doc_id", "n_tokens", "size")) == bag(
        (doc_id, library_count(text), "mine") for doc_id, text in EDGE_CASE_ROWS
    )
    assert with_token_counts(frame(DOCUMENT_SCHEMA), model_file).collect() == []


def test_cli_writes_token_counts_for_dataset(spark, data_dir, library_count, tmp_path):
    main(["token_counts", data_dir, f"{tmp_path}/counts"], spark)
    documents = queries.read_corpus_table(spark, data_dir, "documents").collect()
    assert bag(spark.read.parquet(f"{tmp_path}/counts")) == bag(
        (
            row.doc_id,
            len(row.text.encode()),
            count := library_count(row.text),
            count > 4096,
        )
        for row in documents
    )
