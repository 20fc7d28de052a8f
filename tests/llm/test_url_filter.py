import re
from itertools import product

import pytest

from buscadence.llm import queries, queries_sql
from buscadence.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_same_rows

# All URLs and rules are synthetic.
HOSTS = [
    "org",
    "example.org",
    "A.b.EXAMPLE.org",
    "badexample.org",
    "example.org:80",
    "x.org.",
    "É.com",
    "",
    ".com",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/x",
    "/ES/x",
    "/en/1",
    "/en/19?q=/es/",
    "/en/2",
    "?/de/",
    "#/de/",
    "/de/\n",
    "/fr/://org/",
]
URLS = [
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    *(f"http://www.site{number}.net/p{number % 7}/x" for number in range(400)),
    "http://a.tie/bc",
    "http://both.net/",
    "http://" + "a." * 20_000 + "com/de/" + "x" * 100_000,
    "example.org/es/",
    "",
    None,
    None,
]
RULES = [
    *queries.URL_RULES,
    *queries.URL_RULES,
    *(("block", f"SITE{number}.net", f"/p{number % 5}") for number in range(300)),
    ("allow", "a.tie", "/"),
    ("block", "tie", "/bc"),
    ("allow", "both.net", None),
    ("block", "both.net", ""),
    ("block", None, "/"),
    (None, "net", "/"),
]


def judged(url):
    host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    valid_rules = [
        (verdict, domain.lower(), prefix or "")
        for verdict, domain, prefix in RULES
        if verdict and domain
    ]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in valid_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_linear_scan_despite_prefix_collisions(spark, prefix_bytes):
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in URLS], "url string, host int, verdict int"
    )
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    rows = apply_url_rules(
        corpus.with_conflicting_columns(pages), rules, prefix_bytes=prefix_bytes
    ).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows],
        map(judged, URLS),
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert apply_url_rules(pages, rules.limit(0), default="block").select(
        "rule", "verdict"
    ).collect() == [(None, "block")]
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_filter(spark, data_dir), queries_sql.URL_FILTER, data_dir
    )
