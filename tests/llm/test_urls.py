"""Tests for URL rules and learned path templates. All URLs are synthetic."""

import pyarrow as pa
import pytest

from aftertaste.llm.jobs import URL_RULES
from aftertaste.llm.urls import evaluate_urls
from tests.llm.support import make_df

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "is_bad": pa.bool_()}
)

EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://internet/x": ("internet", "/x", None, "allow"),
    "HTTP://É.Example.NET/en/A?x=/#y": (
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://example.com/de/\n1": ("example.com", "/de/\n1", "example.com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://a.org?to=http://b.net/": ("a.org", "", None, "allow"),
    "://a.org/fr/#/x": ("a.org", "/fr/", "org/fr/", "allow"),
    "http://deep.test" + "/a" * 5000: ("deep.test", "/a" * 5000, None, "allow"),
}


@pytest.fixture(scope="module")
def judged(spark):
    pages = [(url, None) for url in EXPECTED_BY_URL]
    for i in range(12):
        for region in ("north", "south", "east"):
            for section, is_bad in (("ads", True), ("promo", True), ("news", False)):
                pages.append((f"http://shop.test/{region}/{section}/{i}", is_bad))
        pages += [(f"http://spam.org/{lang}/{i}", True) for lang in ("fr", "en")]
        pages += [(f"http://other.test/north/ads/{i}", False)] * 4
    pages += [("http://shop.test/west/ads/77", None), ("http://once.test/a", True)]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS shape", "3 AS node")
    rows = evaluate_urls(
        pages_df.union(pages_df.filter("page_id = 0")), URL_RULES
    ).collect()
    assert len(rows) == len(pages) + 1
    return {pages[row.page_id][0]: row for row in rows}


def test_longest_matching_rule_takes_precedence(judged):
    assert {url: tuple(judged[url][1:5]) for url in EXPECTED_BY_URL} == EXPECTED_BY_URL


def test_similar_branches_merge_and_generalize_to_unlabelled_paths(judged):
    unlabelled_row = judged["http://shop.test/west/ads/77"]
    assert (unlabelled_row.template, unlabelled_row.verdict) == (
        "/*/{ads|promo}/**",
        "block",
    )
    news_row = judged["http://shop.test/north/news/3"]
    assert (news_row.template, news_row.verdict) == ("/*/news/**", "allow")


def test_bad_share_is_smoothed_towards_parent(judged):
    expected_share = 97 / (181 + 1)
    for bad_count, labelled_count in ((72, 108), (72, 108), (72, 72)):
        expected_share = (bad_count + 10 * expected_share) / (labelled_count + 10)
    assert judged["http://shop.test/east/promo/0"].bad_share == pytest.approx(
        expected_share
    )
    assert judged["http://once.test/a"].verdict == "allow"


def test_templates_are_scoped_to_host_and_overridden_by_rules(judged):
    assert judged["http://other.test/north/ads/1"].verdict == "allow"
    assert judged["http://spam.org/en/1"].verdict == "block"
    assert judged["http://spam.org/fr/1"].verdict == "allow"
