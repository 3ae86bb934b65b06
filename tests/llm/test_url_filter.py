"""Tests for URL parsing, rule precedence and template tree learning on synthetic sites."""

import re

import pytest
from pyspark.sql.functions import col, lit

from musterbook.llm import queries
from musterbook.llm.url_filter import TreeSettings, filter_urls, looks_like_junk
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import read_column, add_conflicting_columns
from tests.support import sort_rows, physical_plan, rows_of

LABELLED_SCHEMA = "page_id long, url string, bad boolean"


def make_slug(number: int) -> str:
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    deep_path = "/a" * 5000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://Example.COM/en/A?b#c": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "://a.www.example.com/en/#?": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "://net/es/\nhttp://com/": ("net", "/es/\nhttp://com/", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        f"http://deep.org{deep_path}": ("deep.org", deep_path, None, "allow"),
    }
    rows = [(index or None, url, None) for index, url in enumerate(cases)] * 2
    pages_df = add_conflicting_columns(
        create_small_df(spark, rows, LABELLED_SCHEMA),
        "host",
        "path",
        "verdict",
        "shape",
    )
    verdicts_df = filter_urls(
        pages_df, col("bad"), queries.URL_RULES, TreeSettings(levels=2)
    )
    expected = sort_rows((page_id, *cases[url]) for page_id, url, _ in rows)
    assert (
        rows_of(verdicts_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )


def test_tree_generalises_merges_and_blocks_templates(spark):
    rows = []
    for number in range(60):
        for lang in ("de", "en", "fr"):
            rows.append((f"shop.org/{lang}/tag/{make_slug(number)}", number > 2))
            rows.append((f"shop.org/{lang}/news/{number}.html", number < 3))
        rows.append((f"shop.org/help/tag/{make_slug(number)}", False))
        rows.append((f"shop.org/new/{number:032x}", None))
        rows.append((f"other.org/en/tag/{make_slug(number)}", number % 2 == 0))
    rows += [("tiny.org/tag/1", True), ("tiny.org/tag/2", True)]
    expected = {
        "shop.org/fr/tag/unseen": ("/{de..fr}/tag/*", "block"),
        "shop.org/de/news/777.html": ("/{de..fr}/news/{n}.html", "allow"),
        "shop.org/help/tag/unseen": ("/help/tag/*", "allow"),
        f"shop.org/new/{'f' * 32}": ("/new/{id}", "allow"),
        "other.org/en/tag/unseen": ("/en/tag/*", "allow"),
        "tiny.org/tag/3": ("/tag/{n}", "allow"),
    }
    pages = [(0, f"http://{url}", is_bad) for url, is_bad in rows]
    pages += [(1, f"http://{url}", None) for url in expected]
    verdicts_df = filter_urls(
        create_small_df(spark, pages, LABELLED_SCHEMA), col("bad")
    ).filter("page_id = 1")
    rows_by_url = {row.host + row.path: row for row in verdicts_df.collect()}
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected
    assert rows_by_url["tiny.org/tag/3"].purity == pytest.approx(
        (2 + 4 * 3 / 4) / (2 + 4)
    )


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(create_small_df(spark, [], LABELLED_SCHEMA), lit(None)).isEmpty()


def test_junk_detection_uses_only_visible_text(spark):
    expected = {
        "<script>{{[(1+2)]}}</script><p>Plain words &amp; more of them.</p>": False,
        "<p>win$$$ now!!! 777</p>": True,
        "<br>": None,
        None: None,
    }
    pages_df = create_small_df(spark, [(html,) for html in expected], "html string")
    assert (
        dict(pages_df.select("html", looks_like_junk(col("html"))).collect())
        == expected
    )


def test_query_classifies_every_page_without_python_udfs(spark, small_data):
    verdicts_df = queries.url_verdicts(spark, small_data)
    page_ids, verdicts = zip(*rows_of(verdicts_df.select("page_id", "verdict")))
    assert list(page_ids) == sorted(read_column(small_data, "pages", "page_id"))
    assert set(verdicts) == {"allow", "block"}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", physical_plan(verdicts_df)
    )
