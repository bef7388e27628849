"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

A variant of a line has `max_edits` gaps, each of which deletes either one character or none. Two
lines are within `max_edits` edits if and only if they share a variant. The variant's join key
includes its gap positions, so all lines with the same key are within that edit distance, and each
is compared only with the earliest one. This avoids pairwise comparisons within a group.

A line has two variants per character, far too many to shuffle for a whole corpus. The join
therefore runs coarse to fine, first deleting whole blocks instead of characters: halves, then
progressively smaller blocks. Equal variants remain equal when the blocks containing their gaps are
deleted, so these passes have no false negatives. They only prune the candidate positions for the
character-level pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    document_sort_key,
    text_or_empty,
    join_results,
    join_texts,
)
from tripyard.llm.runtime import stored
from tripyard.operators.joins import join_aggregate

# Number of sub-blocks that each candidate block is split into per pass.
FANOUT = 32

# Spark's edit distance takes quadratic time. Longer lines are verified by comparing their variants
# character by character, which proves the same bound.
_MAX_EDIT_DISTANCE_CHARS = 2000

_LINE_KEY = ["line_hash", "line_check"]


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from `text` and record their line numbers in `removed_lines`.

    See `find_duplicate_lines` for the matching rules. Every row is returned. Null text stays null,
    and text with all lines removed becomes empty. Duplicate rows are treated as one document, so
    they keep the same lines. Empty input gives empty output. An existing `removed_lines` column is
    overwritten, and all other columns pass through.
    """
    line_numbers = F.sort_array(F.collect_list("line_number")).alias("numbers")
    removals = (
        find_duplicate_lines(documents, max_edits, min_chars)
        .groupBy(*DOCUMENT_KEY)
        .agg(line_numbers)
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removal["numbers"]
            )
            return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                _apply_to_lines(join_remaining_lines)
            ),
            "removed_lines": F.coalesce(removal["numbers"], F.array()),
        }

    return join_results(
        documents, stored(removals, "repeated_lines"), build_output_columns
    )


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return the document key and 0-based `line_number` of each duplicate line.

    A line is a duplicate if it is within `max_edits` character insertions, deletions or
    substitutions of an earlier line. Lines are ordered by `doc_id` (nulls last), then text hash,
    then line number. Lines shorter than `min_chars` must match exactly, because one edit turns
    "Step 1" into "Step 2". Long lines are compared in full. Blank lines (empty or ASCII whitespace
    only) are treated as formatting and always kept.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts = documents.select(
        *document_key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    exploded = texts.select(
        *DOCUMENT_KEY, F.posexplode("lines").alias("line_number", "line")
    )
    lines = _with_line_keys(exploded.filter(F.col("line").rlike(r"\S")))
    plans = _generate_gap_plans(
        lines.withColumn("is_long", F.length("line") >= min_chars), max_edits
    )

    # Using one more block than there are gaps leaves at least one block intact. Blocks of two or
    # more characters can hold all gaps, so every line has the plan flagged `once`.
    width = F.greatest(F.ceil(F.col("length") / (max_edits + 1)), F.lit(2))
    is_first_plan = (
        sum(map(F.col, _gap_plan_columns(max_edits)), F.lit(0)) == 0
    ).alias("once")
    signatures = _refine_gap_plans(plans, width, max_edits).select(
        "key", "place", *_LINE_KEY, "is_long", is_first_plan
    )
    signatures = stored(signatures.filter("is_long OR once"), "line_parts")

    duplicates = _find_exact_duplicates(
        signatures.filter("once").select("place", *_LINE_KEY)
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(
                _find_candidate_lines(signatures.filter("is_long"), documents),
                max_edits,
            )
        )
    return duplicates.select("place.*").drop("lacks_id").distinct()


def _with_line_keys(lines: DataFrame) -> DataFrame:
    """Return each line with its corpus position (`place`) and a 128-bit hash."""
    hashes = (F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_KEY)
    return lines.select(
        document_sort_key("line_number").alias("place"), "line", *hashes
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    line_stats = lines.groupBy(*_LINE_KEY).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    occurrences = join_aggregate(lines, line_stats.filter("n > 1"), _LINE_KEY)
    return occurrences.filter(F.col("place") > F.col("first")).select("place")


def _find_candidate_lines(signatures: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the first occurrence of each line that shares a signature with a different line."""
    first_occurrences = (
        _filter_shared_keys(signatures)
        .groupBy(*_LINE_KEY)
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    positions = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("line_number").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda i: F.struct(i.alias("line_number"), lines[i].alias("line")),
        )

    texts = join_texts(stored(positions, "suspect_places"), documents).dropDuplicates(
        DOCUMENT_KEY
    )
    return stored(
        _with_line_keys(
            texts.select(*DOCUMENT_KEY, F.inline(_apply_to_lines(select_lines)))
        ),
        "suspect_lines",
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines within `max_edits` of an earlier line."""
    variants = _generate_variants(candidates, max_edits)
    variant_plan = F.struct("place", "width", *_gap_plan_columns(max_edits))
    earliest = variants.groupBy("key").agg(F.min(variant_plan).alias("first"))
    originals = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("original")
    )
    pairs = (
        join_aggregate(variants, earliest, ["key"])
        .select(
            "place",
            F.col("first.place").alias("earlier"),
            variant_plan.alias("own"),
            "first",
        )
        .filter(F.col("place") > F.col("earlier"))
        .dropDuplicates(["place", "earlier"])
        .join(candidates, "place")
        .join(originals, "earlier")
    )
    is_near_duplicate = F.when(
        F.length("line") <= _MAX_EDIT_DISTANCE_CHARS,
        F.levenshtein("line", "original", max_edits) >= 0,
    ).otherwise(
        _segments_outside_gaps("line", max_edits, "own.")
        == _segments_outside_gaps("original", max_edits, "first.")
    )
    return pairs.filter(is_near_duplicate).select("place")


def _generate_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate the variants that may match by refining gap plans down to single characters."""
    max_length = (candidates.agg(F.max(F.length("line"))).first()[0] or 0) + max_edits
    width = 1
    while width * FANOUT < max_length:
        width *= FANOUT

    plans = _generate_gap_plans(candidates, max_edits)
    while True:
        variants = stored(
            _refine_gap_plans(plans, F.lit(width), max_edits).drop("line"),
            "line_variants",
        )
        if width == 1:
            return variants
        plans = _filter_shared_keys(variants).drop("place").join(candidates, _LINE_KEY)
        width = width // FANOUT


def _generate_gap_plans(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate the initial gap plans, treating each line as a single block.

    Gap `g` lies in the block of `width` characters starting at `start_g`, and `added_g` is 1 if it
    deletes no character. Positions range over the variant's `length` and count each gap as one
    character, so they align across lines of different lengths.
    """
    plans = lines.withColumn("length", F.length("line"))
    for gap in range(max_edits):
        plans = plans.withColumn(f"added_{gap}", F.explode(F.lit([0, 1]))).withColumns(
            {
                f"start_{gap}": F.lit(0),
                "length": F.col("length") + F.col(f"added_{gap}"),
            }
        )
    return plans.withColumn("width", F.col("length"))


def _gap_plan_columns(max_edits: int) -> list[str]:
    return [f"{name}_{gap}" for gap in range(max_edits) for name in ("start", "added")]


def _refine_gap_plans(plans: DataFrame, width: Column, max_edits: int) -> DataFrame:
    """Refine each plan into blocks of `width` and hash the text outside its gaps into `key`."""
    width, min_start = width.cast("int"), F.lit(0)
    for gap in range(max_edits):
        start = F.col(name := f"start_{gap}")
        block_starts = F.sequence(
            start, F.least(start + F.col("width"), "length") - 1, width
        )
        plans = plans.withColumn(name, F.explode(block_starts)).filter(
            start >= min_start
        )
        # Gaps are ordered, and two gaps cannot occupy the same character.
        min_start = start + (width == 1).cast("int")
    start_columns = (f"start_{gap}" for gap in range(max_edits))
    key = F.xxhash64(
        "length", *start_columns, _segments_outside_gaps("line", max_edits)
    )
    return plans.withColumn("width", width).withColumn("key", key)


def _segments_outside_gaps(
    line_column: str, max_edits: int, prefix: str = ""
) -> Column:
    """Return the line segments outside a plan's gap blocks. Plan columns start with `prefix`."""
    segments, prev_end, shift = [], F.lit(0), F.lit(0)
    for gap in range(max_edits):
        start = F.col(f"{prefix}start_{gap}")
        segments.append(F.substr(line_column, prev_end - shift + 1, start - prev_end))
        prev_end = start + F.col(f"{prefix}width")
        shift = shift + F.col(f"{prefix}added_{gap}")
    return F.array(*segments, F.substr(line_column, prev_end - shift + 1))


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` is shared by more than one distinct line."""
    key_stats = df.groupBy("key").agg(
        (F.min("line_hash") < F.max("line_hash")).alias("is_shared")
    )
    return join_aggregate(
        df, key_stats.filter("is_shared").select("key"), ["key"], "left_semi"
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the lines of `text`, splitting once even if `func` uses them repeatedly."""
    return F.transform(F.array(F.split(text_or_empty(), "\n")), func)[0]
