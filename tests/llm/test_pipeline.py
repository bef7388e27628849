"""End-to-end pipeline tests on a synthetic corpus with known data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    generate_text,
    with_conflicting_columns,
)
from tripyard.llm.runtime import stored

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_dataset(frame, tmp_path):
    def write(documents_df, labels, benchmark_rows) -> str:
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        frame("doc_id long, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame("item_id long, text string", *benchmark_rows).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, frame, write_dataset):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    # "grobnik" is a made-up insult.
    toxic = [(doc_id, f"{generate_text(doc_id)} grobnik") for doc_id in range(200, 260)]
    duplicates = [
        (300, generate_text(1)),
        (301, generate_text(2) + " again"),
        (9100, generate_text(903)),
        (9100, generate_text(903)),
    ]
    contaminated = [
        (400, f"{generate_text(400)} {generate_text(777, 10)} {generate_text(401)}")
    ]
    clean += [row for row in EDGE_CASE_ROWS if row not in duplicates]
    labels = [(row[0], int(row in toxic)) for row in (*clean[:150], *toxic[:40])]
    rows = [
        (*row, None, ("web", "web", "books", None)[i % 4], None)
        for i, row in enumerate((*clean, *toxic, *duplicates, *contaminated))
    ]
    input_df = with_conflicting_columns(
        frame(CORPUS_SCHEMA, *rows), "score", "copy", "matches", "component_id", "start"
    )
    dataset_dir = write_dataset(
        input_df, labels, [(1, generate_text(777, 30)), (None, None)]
    )

    results = [spark.read.parquet(f"{dataset_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], dataset_dir), name))
    *filtered_dfs, mixed_df, tokens_df = results[1:]

    assert all(df.dtypes == input_df.dtypes for df in results[:-1])
    expected = ([*clean, *duplicates, *contaminated], [*clean, *contaminated], clean)
    assert [bag(df.select("doc_id", "text")) for df in filtered_dfs] == list(
        map(bag, expected)
    )
    ordered_rows = mixed_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert {row[:2] for row in ordered_rows} <= set(clean)
    assert max(Counter(row.doc_id for row in ordered_rows).values()) > 1
    assert [row.doc_id for row in tokens_df.orderBy("start").collect()] == [
        r.doc_id for r in ordered_rows
    ]


def test_empty_input_returns_no_rows(spark, frame, write_dataset):
    assert (
        corpus_pipeline.run(
            spark, write_dataset(frame(CORPUS_SCHEMA), [], [])
        ).collect()
        == []
    )
