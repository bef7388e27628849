"""Tests for URL rules and the template tree on synthetic sites with known spam sections."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    bag,
    get_physical_plan,
    with_conflicting_columns,
    generate_words,
)
from tripyard.llm import queries
from tripyard.llm.url_templates import ALLOW, BLOCK, Rule, TreeSettings, classify_urls

LABELLED_URL_SCHEMA = "url string, spam boolean"


def test_url_parsing_and_rule_matching(frame):
    deep_path = "/x" * 50_000
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/en/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        ("x://com/fr/", "com", "/fr/", "com/fr/", ALLOW),
        ("://a.com/de/b://c.org/", "a.com", "/de/b://c.org/", "com/de/", BLOCK),
        ("http://bare.org?a=/", "bare.org", "", None, ALLOW),
        ("http://u@É.org:80/\n", "u@É.org:80", "/\n", None, ALLOW),
        ("http://deep.net" + deep_path, "deep.net", deep_path, None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        frame("url string", *(case[:1] for case in cases)), "HOST", "_url", "bad"
    )
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, settings=TreeSettings(max_depth=2)
    )
    assert bag(classified_df.select("url", "host", "path", "rule", "verdict")) == bag(
        cases
    )
    assert classified_df.select("_url", "bad").distinct().collect() == [
        ("mine", "mine")
    ]
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_templates_propagate_labels_to_unlabelled_urls(frame):
    names = sorted(set(generate_words(1, 200)))[:40]
    labelled_paths = [
        *(
            (f"/{section}/{n}", True)
            for section in ("tag", "search")
            for n in range(30)
        ),
        *((f"/news/{n}", n == 0) for n in range(30)),
        *((f"/{name}/ads", True) for name in names),
        *((f"/{name}/about", False) for name in names),
    ]
    expected = {
        "a.test/tag/777": ("/{search +1}/{n}", BLOCK),
        "a.test/tag/778": ("/{search +1}/{n}", ALLOW),
        "a.test/news/777": ("/news/{n}", ALLOW),
        "a.test/newcomer/ads": ("/*/ads", BLOCK),
        "a.test/newcomer/about": ("/*/about", ALLOW),
        "b.test/tag/777": ("/*/*", ALLOW),
        **{
            f"c.test/{n:x}bcdef0123456789abc.html": ("/{id}.html", ALLOW)
            for n in range(16)
        },
    }
    rows = [(f"http://a.test{path}", spam) for path, spam in labelled_paths]
    rows += [(f"http://{url}", None) for url in expected]
    classified_df = classify_urls(
        frame(LABELLED_URL_SCHEMA, *rows),
        [Rule(ALLOW, "a.test", "/tag/778")],
        F.col("spam"),
    )
    rows_by_url = {
        row.host + row.path: row
        for row in classified_df.where("spam IS NULL").collect()
    }
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected

    purity = 0.1
    for spam_count, total_count in ((101, 171), (60, 61), (60, 61)):
        purity = (spam_count + 2 * purity) / (total_count + 2)
    assert rows_by_url["a.test/tag/777"].purity == pytest.approx(purity)


def test_single_spam_label_does_not_block_and_block_rule_wins_ties(frame):
    pages_df = frame(
        LABELLED_URL_SCHEMA, ("x://a/1", True), ("x://a/2", None), ("x://b/tie", None)
    )
    rules = [Rule(ALLOW, "b", "/tie"), Rule(BLOCK, "b", "/tie")]
    classified_df = classify_urls(pages_df, rules, F.col("spam")).orderBy("url")
    assert [row.verdict for row in classified_df.collect()] == [ALLOW, ALLOW, BLOCK]


def test_empty_input_returns_no_rows(frame):
    assert classify_urls(frame("url string")).collect() == []


def test_classifies_every_page_in_dataset(spark, data_dir):
    classified_rows = queries.url_filter(spark, data_dir).collect()
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert (
        len(classified_rows)
        == queries.read_corpus_table(spark, data_dir, "pages").count()
    )
    assert {(row.rule, row.verdict) for row in classified_rows if row.rule} == set(
        verdicts.items()
    )
