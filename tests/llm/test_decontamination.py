"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tripyard.llm import queries, sql
from tripyard.llm.decontamination import remove_contaminated, with_benchmark_matches

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_matches(rows, items, window):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + window], set()).add(
                item_id and str(item_id)
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), frozenset(matched_item_ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 800])
def test_overlaps_match_brute_force_for_any_block_size(frame, block_bytes):
    rng = random.Random(0)

    def make_text(size: int) -> str:
        return "".join(rng.choice(["a ", "B, ", "b\n"]) for _ in range(size))

    items = [
        (item_id, make_text(size))
        for item_id, size in enumerate((7, 9, 10, 11, 25, 40), start=1)
    ]
    items += [
        items[3],
        (3, generate_text(904)),
        (None, generate_text(901)),
        (20, None),
        (21, "?!"),
        (22, "École"),
    ]
    items += [
        (23, "ÉCOLE"),
        (24, "b " * 300),
        (25, " ".join(generate_words(905, 160_000)[-12:])),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (500, "b " * 5000),
        *((i, make_text(i)) for i in range(90)),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *rows), "matches", "N_HIT", "_findings"
    )
    actual = with_benchmark_matches(
        docs_df, frame(BENCHMARK_SCHEMA, *items), 10, block_bytes
    ).collect()
    assert {row["_findings"] for row in actual} == {"mine"}
    assert bag(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(match.item_id for match in row.matches),
        )
        for row in actual
    ) == bag(brute_force_matches(rows, items, 10))


def test_finds_maximal_matches_and_offsets_without_shuffle(frame):
    item_words = [f"w{i}" for i in range(100_000)]
    text = " ".join(
        ["x", "y", *item_words[5:90_000], "z", *item_words[20:31], "z", *item_words[:9]]
    )
    benchmark_df = frame(BENCHMARK_SCHEMA, (4, " ".join(item_words)))
    matches_df = with_benchmark_matches(frame(DOCUMENT_SCHEMA, (1, text)), benchmark_df)
    assert matches_df.first().matches == [(2, 89_995, "4", 5), (89_998, 11, "4", 20)]
    assert "Exchange" not in get_physical_plan(matches_df)


def test_matches_do_not_cross_document_boundaries(frame):
    item_words = generate_words(1, 10)
    rows = [
        (1, " ".join(item_words[:5])),
        (2, " ".join(item_words[5:])),
        (3, None),
        (4, ", ".join(item_words)),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *rows).coalesce(1), "matches"
    )
    clean_df = remove_contaminated(
        docs_df, frame(BENCHMARK_SCHEMA, (1, " ".join(item_words)))
    )
    assert clean_df.columns == docs_df.columns and bag(
        clean_df.select("doc_id", "text")
    ) == bag(rows[:3])


def test_handles_empty_documents_or_benchmark(frame):
    assert (
        remove_contaminated(
            frame(DOCUMENT_SCHEMA), frame(BENCHMARK_SCHEMA, (1, "word"))
        ).collect()
        == []
    )
    assert (
        remove_contaminated(
            frame(DOCUMENT_SCHEMA, (1, "word")), frame(BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_overlaps_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.decontamination(spark, data_dir), sql.BENCHMARK_OVERLAPS, data_dir
    )
