"""URL filtering with manual rules and a path template tree learned from labelled URLs.

Each host has a tree with one level per path segment. At every level:

- digits and long hexadecimal ids are normalised to `{n}` and `{id}`, and rare segments to `*`;
- sibling branches with similar label distributions are merged, along with their subtrees;
- a node's purity is its fraction of bad labels, smoothed towards the purity of its parent.

The tree is built using only aggregations and joins, so no single task processes a whole large host.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import unique_column_name
from tripyard.llm.runtime import stored
from tripyard.operators.joins import broadcast_if_small, join_aggregate

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging and rejecting URL templates.

    A segment with fewer than `min_urls` URLs becomes a wildcard. Branches with at least
    `min_labels` labels are merged into three groups by bad-label rate: more than `z` standard
    errors above `reject_at`, more than `z` below it, and in between. The parent's purity is
    weighted as `smoothing` pseudo-counts; root nodes use `prior` as their parent purity. Paths are
    truncated to `max_depth` segments.
    """

    reject_at: float = 0.8
    min_urls: int = 5
    min_labels: int = 5
    z: float = 1.96
    smoothing: float = 2.0
    prior: float = 0.1
    max_depth: int = 6


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if `url` is null or lacks `://`."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def find_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Block rules win ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` to rows with a `url`.

    Labels come from `is_bad` where it is not null, falling back to the matching rule. A rule's
    verdict always takes precedence. Any other URL is blocked if its template has at least one bad
    label and a purity of at least `reject_at`.

    Null and malformed URLs get an empty host and path, and long URLs are matched in full. Every
    row is counted and returned, including duplicates; empty input gives empty output. Existing
    columns with the output names are overwritten, and all others pass through.
    """
    parsed_col = unique_column_name(pages, "_url")
    node_col = unique_column_name(pages, "_node")
    host, path, rule = (F.col(parsed_col)[name] for name in ("host", "path", "rule"))
    parts = (
        part.alias(name)
        for part, name in zip(split_url(F.col("url")), ("host", "path"))
    )
    urls = pages.withColumn(parsed_col, F.struct(*parts))
    with_rule = F.col(parsed_col).withField(
        "rule", find_matching_rule(host, path, rules)
    )
    urls = urls.withColumn(
        parsed_col,
        with_rule.withField("shape", _path_pattern(path, settings.max_depth)),
    )

    pattern = F.col(parsed_col)["shape"]
    label = F.coalesce(*([] if is_bad is None else [is_bad]), rule["verdict"] == BLOCK)
    pattern_counts = urls.groupBy(host.alias("host"), pattern.alias("shape")).agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    nodes = broadcast_if_small(_build_template_trees(pattern_counts, settings)).select(
        F.struct("*").alias(node_col)
    )

    leaf = F.col(node_col)
    is_rejected = (leaf["purity"] >= settings.reject_at) & (leaf["evidence"] > 0)
    output_columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(is_rejected, BLOCK).otherwise(ALLOW)
        ),
        "template": leaf["template"],
        "purity": leaf["purity"],
    }
    joined = urls.join(
        nodes, (host == leaf["host"]) & (pattern == leaf["shape"]), "left"
    )
    return joined.withColumns(output_columns).drop(parsed_col, node_col)


def _path_pattern(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing hexadecimal ids and numbers with placeholders."""
    without_ids = F.regexp_replace(path, r"(?<=/)[0-9a-fA-F-]{16,}+(?![^/.])", "{id}")
    return F.slice(
        F.split(F.regexp_replace(without_ids, "[0-9]+", "{n}"), "/"), 2, max_depth
    )


def _build_template_trees(
    pattern_counts: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Build each host's tree level by level, assigning every path pattern to its deepest node."""
    pattern_counts = stored(pattern_counts, "url_shapes")
    roots = pattern_counts.groupBy("host").agg(
        *_node(F.lit(""), F.lit(settings.prior), settings)
    )
    assignments = stored(join_aggregate(pattern_counts, roots, ["host"]), "url_roots")
    for depth in range(pattern_counts.agg(F.max(F.size("shape"))).first()[0] or 0):
        assignments = stored(
            _assign_child_nodes(assignments, depth, settings), "url_templates"
        )
    return assignments


def _assign_child_nodes(
    assignments: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Reassign patterns with more than `depth` segments to a child of their current node."""
    parent_keys = ["host", "template"]
    node_fields = ("template", "purity", "evidence")
    with_segment = assignments.withColumn("segment", F.get("shape", depth))
    branches = (
        with_segment.filter(F.col("segment").isNotNull())
        .groupBy(*parent_keys, "segment")
        .agg(
            F.max("purity").alias("purity"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumn("kind", _sibling_merge_key(settings))
    )
    first_segment = F.min("segment")
    sibling_count = F.count("*") - 1
    child_name = (
        F.when(F.col("kind") == "*", "*")
        .when(sibling_count == 0, first_segment)
        .otherwise(F.format_string("{%s +%d}", first_segment, sibling_count))
    )
    child_aggs = _node(
        F.concat_ws("/", "template", child_name), F.max("purity"), settings
    )
    children = branches.groupBy(*parent_keys, "kind").agg(
        F.struct(*child_aggs).alias("child")
    )
    edges = join_aggregate(
        branches.select(*parent_keys, "segment", "kind"),
        children,
        [*parent_keys, "kind"],
    )
    joined = join_aggregate(
        with_segment, edges.drop("kind"), [*parent_keys, "segment"], "left"
    )
    updates = {field: F.coalesce(F.col("child")[field], field) for field in node_fields}
    return joined.withColumns(updates).drop("segment", "child")


def _sibling_merge_key(settings: TreeSettings) -> Column:
    """Return the merge key for siblings. Frequent segments with too few labels stay separate."""
    expected = F.col("labelled") * settings.reject_at
    margin = settings.z * F.sqrt(expected * (1 - settings.reject_at))
    return (
        F.when(F.col("urls") < settings.min_urls, "*")
        .when(F.col("labelled") < settings.min_labels, F.concat(F.lit("/"), "segment"))
        .when(F.col("bad") > expected + margin, "above")
        .when(F.col("bad") < expected - margin, "below")
        .otherwise("between")
    )


def _node(
    template: Column, parent_purity: Column, settings: TreeSettings
) -> list[Column]:
    """Return the aggregate expressions for a tree node. `evidence` is its bad-label count."""
    smoothed_bad_count = F.sum("bad") + settings.smoothing * parent_purity
    purity = F.try_divide(smoothed_bad_count, F.sum("labelled") + settings.smoothing)
    return [
        template.alias("template"),
        F.coalesce(purity, parent_purity).alias("purity"),
        F.sum("bad").alias("evidence"),
    ]
