import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from barhouse.llm import url_filter
from barhouse.llm.queries import SITE_RULES
from tests.llm.corpus import EDGE_CASE_PAGES, count_rows_by, ascii_lower, table
from tests.support import make_df, settings

SITES = [
    *SITE_RULES,
    ("allow", "Tie.net", None),
    ("block", "tie.net", ""),
    ("block", "example.net", "/A.b"),
    ("block", None, "/"),
]
PATTERNS = [
    *[("block", "^spam^")] * 2,
    ("allow", "^spam^*/fr/"),
    ("block", "ample.c"),
    ("block", "?id=*&x"),
    ("block", None),
]

# All hosts are synthetic test data.
HOSTS = (
    "org example.org WWW.Example.ORG notexample.org example.org:80 example.org.evil.net example.com"
    " spam-farm.example.net spammer.net x.tie.net tie.network u@example.org É.example.org"
).split()
PATHS = "/ /es /es/ /ES/ /en/1 /en/10?q /en/2 /fr/x#/de/ /de/ ?/es/ #/ /A.bc /Axb /p?ID=1&x".split()
URLS = [
    f"https://{host}{path}" for host, path in itertools.product(HOSTS, ["", *PATHS])
]
URLS += ["/go?to=http://example.org/es/", "a://b://example.org/es/", "://\n.org/\n"]


def build_rules_df():
    site_rules_df = url_filter.compile_site_rules(
        make_df(SITES, "verdict string, host string, path string")
    )
    return site_rules_df.union(
        url_filter.compile_pattern_rules(
            make_df(PATTERNS, "verdict string, pattern string")
        )
    )


def brute_force_verdict(url):
    schemeless_url = (url or "").partition("://")[2]
    host, path, query = re.match(r"([^/?#]*)([^?#]*)([^#]*)", schemeless_url).groups()
    host = ascii_lower(host)
    site_matches = [
        (len(rule_name := site.lower() + (path_prefix or "")), verdict, rule_name)
        for verdict, site, path_prefix in SITES
        if site
        and f".{host}".endswith(f".{site.lower()}")
        and path.startswith(path_prefix or "")
    ]
    wildcard_regexes = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
    pattern_matches = [
        (len(pattern), verdict, pattern)
        for verdict, pattern in PATTERNS
        if pattern
        and re.search(
            "".join(wildcard_regexes.get(c, re.escape(c)) for c in pattern),
            ascii_lower(host + path + query),
        )
    ]
    _, verdict, rule_name = max(
        site_matches or pattern_matches, default=(0, "allow", None)
    )
    return (
        url,
        host,
        path,
        rule_name if site_matches else None,
        None if site_matches else rule_name,
        verdict,
    )


def test_indexed_classification_matches_brute_force(either_size):
    pages = [*enumerate(URLS), *EDGE_CASE_PAGES]
    classified_df = url_filter.classify_urls(table("pages", pages), build_rules_df())
    expected = Counter(brute_force_verdict(page[1]) for page in pages)
    assert (
        count_rows_by(
            classified_df, "url", "host", "path", "rule", "pattern", "verdict"
        )
        == expected
    )
    assert len({row[3:5] for row in expected}) == 12


def test_small_index_is_inlined_as_literal_without_shuffle(spark, capsys):
    pages_df = spark.range(9).select(
        F.concat(F.lit("https://example.org/en/"), "id").alias("url")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = url_filter.classify_urls(pages_df, build_rules_df())
        classified_df.explain()
    assert not re.search("Exchange|Join|from_json", capsys.readouterr().out)
    assert count_rows_by(classified_df, "verdict") == {("allow",): 8, ("block",): 1}


def test_indexes_rules_by_rarest_complete_token():
    urls_df = make_df(
        [(f"https://example.org/{n}",) for n in ("en", "en", "es")], "url string"
    )
    token_by_rule = dict(
        url_filter.build_rule_index(urls_df, build_rules_df())
        .select("decision.name", "token")
        .collect()
    )
    assert token_by_rule["example.org/es/"] == "es"
    assert token_by_rule["example.org/en/1"] == "en"
    assert token_by_rule["ample.c"] == ""


def test_uses_default_verdict_without_rules():
    classified_df = url_filter.classify_urls(
        table("pages", EDGE_CASE_PAGES), build_rules_df().limit(0), "block"
    )
    assert count_rows_by(classified_df, "rule", "verdict") == {
        (None, "block"): len(EDGE_CASE_PAGES)
    }
