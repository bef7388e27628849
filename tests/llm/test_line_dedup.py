"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    generate_text,
    with_conflicting_columns,
)
from tripyard.llm.line_dedup import remove_duplicate_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return (
        left == right
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_duplicate(line: str, other: str) -> bool:
        return is_within_edit_distance(
            line, other, max_edits if min(len(line), len(other)) >= min_chars else 0
        )

    seen_lines = []
    for doc_id, text in sorted(rows):
        output_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                output_lines.append(line)
            if line.strip():
                seen_lines.append(line)
        yield doc_id, "\n".join(output_lines)


@pytest.mark.parametrize(("edits", "min_chars"), [(0, 5), (1, 5), (2, 3)])
def test_matches_brute_force_on_randomly_edited_lines(frame, edits, min_chars):
    rng = random.Random(edits)
    base_lines = ["".join(rng.choices("ab😀é ", k=size)) for size in range(3, 43)]

    def apply_random_edits(line: str) -> str:
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    rows = [
        (i, "\n".join(map(apply_random_edits, rng.choices(base_lines, k=5))))
        for i in range(50)
    ]
    rows += [(i, f"Top\n\n \t    \nNo{i}") for i in (50, 51)]
    deduped_df = remove_duplicate_lines(frame(DOCUMENT_SCHEMA, *rows), edits, min_chars)
    actual = bag(deduped_df.select("doc_id", "text"))
    assert actual == bag(brute_force_line_dedup(rows, edits, min_chars))
    assert (51, "\n \t    " + "\nNo51" * (min_chars > 4)) in actual


def test_handles_edge_cases_long_lines_and_many_near_duplicates(frame):
    long_line = generate_text(905, 160_000)
    footer = "a footer that differs in one sign: "
    repeated_footers = "\n".join(footer + chr(0x4E00 + i % 2000) for i in range(20_000))
    expected_text_by_row = {
        (9100, generate_text(903)): "",
        (9300, long_line[:500_000] + long_line[500_001:] + "\nshort"): "short",
        (9400, repeated_footers): footer + chr(0x4E00),
    }
    rows = [*EDGE_CASE_ROWS, *list(expected_text_by_row)[1:]]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *rows), "removed_lines", "line", "lines", "numbers"
    )
    deduped_df = remove_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = deduped_df.select("doc_id", "text", "line", "removed_lines").collect()
    assert bag(row[:3] for row in actual) == bag(
        (r[0], expected_text_by_row.get(r, r[1]), "mine") for r in rows
    )
    removed_lines = {row.doc_id: row.removed_lines for row in actual}
    assert (removed_lines[-5], removed_lines[9300], removed_lines[9400]) == (
        [],
        [0],
        list(range(1, 20_000)),
    )


def test_handles_empty_input(frame):
    assert remove_duplicate_lines(frame(DOCUMENT_SCHEMA)).collect() == []
