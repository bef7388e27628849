"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tripyard.llm import queries, sql
from tripyard.llm.components import connected_components
from tripyard.llm.jaccard_join import (
    count_similar_documents,
    remove_near_duplicates,
    find_similarity_components,
)
from tripyard.llm.shingles import SimilaritySettings

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def brute_force_similar_pairs(rows, width, threshold):
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold."""
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in ((text or "").encode().lower().split() for _, text in rows)
    ]
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    return shingle_sets, [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if n
        and Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        >= Fraction(threshold)
    ]


def brute_force_components(rows, width, threshold):
    shingle_sets, edges = brute_force_similar_pairs(rows, width, threshold)
    labels = list(range(len(rows)))
    for a, b in edges:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def generate_near_duplicates(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate texts by making small edits to earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(i, size) + generate_words(99, 20)
        for i, size in enumerate((5, 30, 80, 80, 200))
    ]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = generate_words(
                rng.getrandbits(30), rng.randint(0, 1)
            )
        texts.append(variant)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, threshold, cell_sets", [(3, "0.9", 256), (5, "0.8", 4), (1, "0.95", 8)]
)
def test_components_match_brute_force_for_any_cell_size(
    frame, width, threshold, cell_sets
):
    rows = [*generate_near_duplicates(width, 300), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *rows), "component_id", "set_id", "root"
    )
    settings = SimilaritySettings(width, float(threshold), counter_bits=14)
    actual_df = find_similarity_components(docs_df, settings, cell_sets).select(
        *RESULT_COLUMNS
    )
    assert bag(actual_df) == bag(brute_force_components(rows, width, threshold))


def test_counts_each_similar_pair_once(frame):
    rows = [*generate_near_duplicates(0, 200), *EDGE_CASE_ROWS]
    degrees = Counter(
        node for edge in brute_force_similar_pairs(rows, 3, "0.8")[1] for node in edge
    )
    actual_df = count_similar_documents(
        frame(DOCUMENT_SCHEMA, *rows),
        SimilaritySettings(3, 0.8, counter_bits=14),
        cell_sets=16,
    )
    assert bag(actual_df.drop("text_key")) == bag(
        (row[0], degrees[i]) for i, row in enumerate(rows)
    )


def test_similarity_threshold_is_inclusive(frame):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 90)),
        (3, make_text("b", 100)),
        (4, make_text("b", 89)),
    ]
    actual_df = find_similarity_components(
        frame(DOCUMENT_SCHEMA, *rows), SimilaritySettings(3, 0.9, counter_bits=8)
    )
    assert bag(actual_df.select("doc_id", "component_id")) == bag(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_component_with_skewed_input(frame):
    near_duplicates = [
        (10_000 + i, f"{generate_text(1, 100)} copy{i // 2}") for i in range(3000)
    ]
    duplicates = [
        (7, generate_text(2)),
        (7, generate_text(2)),
        (None, generate_text(2).encode().upper().decode()),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS, *near_duplicates, *duplicates),
        "_is_first",
    )
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    unique_rows = [row for row in EDGE_CASE_ROWS if row != (9100, generate_text(903))]
    assert bag(deduped_df.select("doc_id", "text")) == bag(
        [*unique_rows, near_duplicates[0], duplicates[0]]
    )


def test_handles_empty_input(frame):
    assert remove_near_duplicates(frame(DOCUMENT_SCHEMA)).collect() == []


def test_connected_components_handles_long_chains_and_star_graphs(frame):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 520)),
        (7, 7),
        (2000, 2000),
    ]
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(501, 520), 999], 500),
    }
    assert bag(connected_components(frame("a long, b long", *edges))) == bag(
        expected.items()
    )


def test_components_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, data_dir), sql.TRIGRAM_COMPONENTS, data_dir
    )
