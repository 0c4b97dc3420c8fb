"""URL filtering with an inverted index that keys each rule on its rarest literal token.

Each rule compiles to a regular expression and the complete tokens (alphanumeric runs) that any
matching URL must contain. It is indexed by the token that occurs in the fewest URLs. A URL's tokens
then look up a few candidate rules, and only those are evaluated, regardless of the rule count.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barhouse.llm.tables import pack_rows, materialize, unpack_rows, workspace
from barhouse.llm.text import ascii_lower, null_to_empty
from barhouse.operators.sizing import fits_broadcast
from barhouse.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

MAX_RULES_IN_PLAN = 50_000

# Patterns for adult, gambling, spam and login pages, in the syntax of `compile_pattern_rules`.
UNWANTED_PATTERNS = (
    "^porn^",
    "^xxx^",
    "^escorts^",
    "^casino^",
    "^online^poker^",
    "^payday^loans^",
    "^viagra^",
    "^spam^",
    "^warez^",
    "/wp-admin/",
    "/wp-login.php",
    "/login?*redirect",
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"

# Appended to every URL's tokens. Used as the index key for rules with no complete token.
_CATCH_ALL_TOKEN = ""


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile ``verdict, host, path`` rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Hosts are
    ASCII case-insensitive and paths are case-sensitive. A null or empty path matches every path.
    A null host matches nothing.
    """
    host = ascii_lower(F.col("host"))
    path = null_to_empty("path")
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )
    glob_pattern = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _compile_rules(
        rules, F.concat(host, path), regex, glob_pattern, is_site=True
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile ``verdict, pattern`` rules, which match anywhere in the host, path and query.

    ``*`` matches any text. ``^`` matches the start, the end, or one character that is not an ASCII
    letter or digit. Matching is ASCII case-insensitive. A null pattern matches nothing.
    """
    pattern = F.col("pattern")
    regex = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(F.lit("(?is)"), F.replace(regex, F.lit(r"\^"), F.lit(_SEPARATOR)))
    glob_pattern = F.concat(F.lit("*"), pattern, F.lit("*"))
    return _compile_rules(rules, pattern, regex, glob_pattern, is_site=False)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, glob_pattern: Column, is_site: bool
) -> DataFrame:
    """Build the ``decision``, ``regex`` and ``tokens`` columns for each rule.

    ``glob_pattern`` is the rule's literal text, with ``*`` wherever a URL may have arbitrary text.
    """
    tokens = F.regexp_extract_all(ascii_lower(glob_pattern), F.lit(_TOKEN_PATTERN), 0)
    # Fields are ordered by precedence, so the max struct among the matching rules applies.
    decision = F.struct(
        F.lit(is_site).alias("is_site"),
        F.length(name).alias("length"),
        "verdict",
        name.alias("name"),
    )
    return rules.filter(name.isNotNull() & F.col("verdict").isNotNull()).select(
        decision.alias("decision"),
        regex.alias("regex"),
        F.array_append(tokens, _CATCH_ALL_TOKEN).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and matched rule for each ``url``.

    ``rules`` is a union of :func:`compile_site_rules` and :func:`compile_pattern_rules` output.
    Site rules (reported in ``rule``) take precedence over pattern rules (reported in ``pattern``),
    and ``default`` applies if nothing matches. Within a rule type the longest rule wins, and ties
    prefer block over allow.

    The host spans from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is lowercased.
    A URL that is null or lacks ``://`` has an empty host and path. Duplicates get the same verdict.

    An index of up to ``MAX_RULES_IN_PLAN`` rules that is small enough to broadcast is inlined in
    the query plan, so pages are not shuffled. A larger index is joined, with identical results.
    """
    df = pack_rows(pages, url=null_to_empty("url"))
    with workspace(pages.sparkSession) as retain:
        index = materialize(build_rule_index(df.select("url"), rules))
        if fits_broadcast(index) and (rule_count := index.count()) <= MAX_RULES_IN_PLAN:
            df = df.withColumn(
                "decision", _match_rules_inline(index, slots=rule_count + 1)
            )
        else:
            df = df.join(
                retain(_match_rules_by_join(df.select("url"), index)), "url", "left"
            )
    is_site = F.col("decision.is_site")
    name = F.col("decision.name")
    host, path, _ = _parse_url()
    return unpack_rows(
        df,
        host=host,
        path=path,
        rule=F.when(is_site, name),
        pattern=F.when(~is_site, name),
        verdict=F.coalesce("decision.verdict", F.lit(default)),
    )


def _parse_url() -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract("url", _URL_PARTS, group) for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def _tokenize_url() -> Column:
    tokens = F.regexp_extract_all(ascii_lower(F.col("url")), F.lit("[a-z0-9]+"), 0)
    return F.array_append(F.array_distinct(tokens), _CATCH_ALL_TOKEN)


def _matches_rule(decision: Column, regex: Column) -> Column:
    host, path, query = _parse_url()
    match_text = F.concat(host, path, F.when(decision["is_site"], "").otherwise(query))
    return F.regexp_like(match_text, regex)


def build_rule_index(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct rule, keyed by its ``token`` that occurs in the fewest ``urls``."""
    postings = materialize(
        rules.select("decision", "regex", F.explode("tokens").alias("token"))
    )
    rule_tokens = postings.select("token")
    url_tokens = urls.select(F.explode(_tokenize_url()).alias("token"))
    if fits_broadcast(rule_tokens):
        url_tokens = url_tokens.join(F.broadcast(rule_tokens), "token", "left_semi")
    token_counts = materialize(
        url_tokens.groupBy("token").count().join(rule_tokens.distinct(), "token")
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        postings.join(token_counts, "token", "left")
        .groupBy("decision", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _match_rules_inline(index: DataFrame, slots: int) -> Column:
    """Return the highest-precedence matching decision, inlining the index as a literal hash table.

    A map literal is avoided because Spark looks up map keys with a linear scan.
    """

    def hash_to_slot(token: Column) -> Column:
        return F.pmod(F.hash(token), F.lit(slots))

    rules_by_slot: list[list[dict]] = [[] for _ in range(slots)]
    for slot, rule in index.select(
        hash_to_slot(F.col("token")), F.struct("*")
    ).collect():
        rules_by_slot[slot].append(rule.asDict(recursive=True))
    hash_table = F.from_json(
        F.lit(json.dumps(rules_by_slot)), ArrayType(ArrayType(index.schema))
    )

    def lookup_rules(token: Column) -> Column:
        return F.filter(
            F.get(hash_table, hash_to_slot(token)), lambda rule: rule["token"] == token
        )

    candidates = F.flatten(F.transform(_tokenize_url(), lookup_rules))
    matches = F.filter(
        candidates, lambda rule: _matches_rule(rule["decision"], rule["regex"])
    )
    return F.array_max(matches["decision"])


def _match_rules_by_join(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Return the highest-precedence decision for each distinct URL that matches a rule."""
    return (
        salted_join(
            urls.withColumn("token", F.explode(_tokenize_url())), index, ["token"]
        )
        .filter(_matches_rule(F.col("decision"), F.col("regex")))
        .groupBy("url")
        .agg(F.max("decision").alias("decision"))
    )
