"""Tests for the URL filter. All URLs and pages are synthetic."""

from itertools import pairwise
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support.builders import frame
from tests.support.comparison import assert_same_rows
from tremorlake.llm.corpus import SCHEMAS, read_corpus
from tremorlake.llm.url_filter import apply_url_rules, create_rules_df
from tremorlake.llm.urls import resolve_url


def make_pages_df(spark, rows):
    return with_conflicting_columns(frame(spark, SCHEMAS["pages"], rows).coalesce(2))


def canonical_link_html(url: str) -> str:
    return f'<head><LINK href="{url}"\nREL=canonical></head>'


def test_rules_match_reference_sql_on_stored_pages_and_edge_case_urls(spark, data_dir):
    edge_case_urls = [
        None,
        "",
        "example.net/en/",
        "x://NET",
        "http://net/",
        "http://internet/",
    ]
    edge_case_urls += ["://a.org/fr/", "https://b.example.com/de"]
    edge_case_urls += [
        "http://É.Example.NET/en/?a#b",
        "http://a.net?/",
        "http://a.com/?u=http://b.net/\n/",
    ]
    edge_case_urls += [
        "http://a.net:80/",
        "http://" + "a." * 50_000 + "net/",
        "http://example.net/EN/",
    ]
    rows = [(-1 - i, url, None) for i, url in enumerate(edge_case_urls)]
    pages_df = read_corpus(spark, data_dir, "pages").union(
        frame(spark, SCHEMAS["pages"], rows)
    )
    # No rule matches the host "net" without a path, but it is an alias of "net/".
    expected = [
        (
            *row,
            (
                "block"
                if row[-1] in ("net/", "example.com/de/") or row[1] == "net"
                else "allow"
            ),
        )
        for row in run_reference_sql("longest_url_rules", pages=pages_df.toArrow())
    ]
    result_df = apply_url_rules(pages_df, create_rules_df(spark))
    assert_same_rows(result_df.drop("alias_group", "alias_rule"), expected)


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    meta_refresh = "<meta content=\"0; URL='/moved?a=1&amp;b=2'\" http-equiv='Refresh'>"
    ignored_links = f"<!-- {canonical_link_html('http://bad.net/')} --><script>{canonical_link_html('//bad.net')}</script>"
    cases = [
        (
            "http://a.com/1",
            " " * 500_000 + canonical_link_html("https://bad.net/x"),
            "block",
            "net/",
        ),
        ("http://a.com/2", meta_refresh, "block", "net/"),
        ("https://A.com:443/1?utm_source=x#top", None, "block", "net/"),
        ("http://a.com/3", ignored_links, "allow", None),
        ("http://a.com/4", canonical_link_html("//good.org/fr/"), "allow", "org/fr/"),
        ("http://worse.net/", canonical_link_html("http://a.com/4"), "block", None),
        (
            "http://good.org/fr/",
            canonical_link_html("http://worse.net/"),
            "allow",
            None,
        ),
        (
            "http://a.com/5",
            canonical_link_html("5") + canonical_link_html("mailto:x"),
            "allow",
            None,
        ),
        (None, canonical_link_html("http://bad.net/x"), "allow", None),
    ]
    hops = ["http://a.com/moved?b=2&a=1", *(f"http://t.co/{n}" for n in range(200))]
    hops.append("http://z.net/")
    redirects = [
        *pairwise(hops),
        (hops[50], hops[3]),
        (None, hops[3]),
        ("http://a.com/3", None),
    ]
    rows = [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    result_df = apply_url_rules(
        make_pages_df(spark, [*rows, rows[1], (None, "http://a.com/1", "")]),
        create_rules_df(spark),
        frame(spark, "source string, target string", redirects),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict", "alias_rule"),
        [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
        + [(None, "block", "net/")],
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("block", "a.com", "/"), ("allow", "com", "/xy"), (None, "a.com", "/xyz")]
    rules = create_rules_df(
        spark, [*rules, ("block", None, "/xyz"), ("block", "www.a.com", None)]
    )
    result = apply_url_rules(
        make_pages_df(spark, [(1, "http://www.a.com/xyz", None)]), rules
    ).first()
    assert (result.rule, result.verdict) == ("com/xy", "allow")
    assert apply_url_rules(make_pages_df(spark, []), rules.limit(0)).collect() == []


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.com/b/c/d?q"
    references = [
        "g",
        "./g/",
        "/g",
        "//h.org/g",
        "?y",
        "../g?x=../y",
        "../../../g",
        "..",
        ".",
    ]
    references_df = frame(spark, "reference string", zip(references))
    resolved_df = references_df.select(resolve_url(col("reference"), lit(base_url)))
    assert_same_rows(
        resolved_df, [(urljoin(base_url, reference),) for reference in references]
    )
