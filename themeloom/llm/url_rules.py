"""Classify URLs against a large rule set without evaluating every rule on every URL.

A rule is a regular expression plus the tokens (runs of a-z and 0-9) that every matching URL must
contain. Each rule is stored in an inverted index under its rarest token. A URL's tokens are used
to look up a few candidate rules, and only those are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    zeroifnull,
)

from themeloom.llm.frames import beside, unpack_row
from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ["verdict", "rule", "priority", "regex", "tokens"]
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
TOKEN = "[a-z0-9]+"
# Sentinel token added to every URL; rules without a literal token are indexed under it.
ANY_TOKEN = ""
REGEX_METACHARACTERS = r"[\\.\[\]{}()*+?^$|]"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, REGEX_METACHARACTERS, r"\\$0")


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit(pattern), 0))


def parse_host_and_path(url: Column | str) -> Column:
    """Parse a URL into a (host, path) struct; both are empty if it is null or has no `://`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. The
    path continues from there up to `?` or `#`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, group) for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (verdict, host, path) into rules matching a path prefix on a host and its subdomains.

    Rules are named like `example.com/en/`, and longer names take priority. A null path is treated
    as empty.
    """
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    name = concat(host, path)
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    delimited = concat(lit("."), host, lit("/"), path)
    tokens = _extract_tokens(delimited, f"(?<=[^a-z0-9]){TOKEN}(?=[^a-z0-9])")
    return sites.select("verdict", name, length(name), regex, tokens).toDF(
        *RULE_COLUMNS
    )


def compile_wildcard_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Compile (verdict, pattern) into case-insensitive rules matching anywhere in host and path.

    `*` matches any text, and `^` matches the start, the end or one character that is not an ASCII
    letter or digit. Each rule is named after its pattern. By default, site rules take priority.
    """
    regex = replace(_escape_regex(col("pattern")), lit(r"\*"), lit(".*"))
    regex = replace(regex, lit(r"\^"), lit(r"(?:[^a-z0-9]|\A|\z)"))
    tokens = _extract_tokens(col("pattern"), f"(?<=[^a-z0-9*]){TOKEN}(?=[^a-z0-9*])")
    regex = concat(lit("(?is)"), regex)
    return patterns.select("verdict", "pattern", lit(priority), regex, tokens).toDF(
        *RULE_COLUMNS
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build an inverted index (token, n_urls, rules), keying each rule by its least frequent token.

    Rules that require a token found in no URL cannot match and are dropped.
    """
    token_counts = materialize(
        url_tokens.groupBy("token").agg(count("*").alias("n_urls"))
    )
    rule = struct("priority", "verdict", "rule", "regex").alias("rule")
    valid_rules = rules.where(col("regex").isNotNull() & col("verdict").isNotNull())
    rule_tokens = valid_rules.select(
        rule, explode(array_append("tokens", ANY_TOKEN)).alias("token")
    )
    frequency_key = struct(zeroifnull("n_urls").alias("n_urls"), "token")
    keyed_rules = (
        lookup_join(rule_tokens, token_counts, ["token"])
        .groupBy("rule")
        .agg(F.min(frequency_key).alias("rarest"))
    )
    rules_by_token = keyed_rules.where(col("rarest.n_urls") > 0).groupBy(
        "rarest.token", "rarest.n_urls"
    )
    return rules_by_token.agg(collect_list("rule").alias("rules"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    output_col: str = "judgement",
) -> DataFrame:
    """Classify each row's `url`, adding the struct `output_col` (host, path, rule, verdict).

    `rules` is any union of `compile_site_rules` and `compile_wildcard_rules` results. The matching
    rule with the highest priority applies; ties prefer `block` over `allow`, then the name that
    sorts last. If none matches, the rule is null and the verdict is `default`. A null or malformed
    URL has an empty host and path. Rules are deduplicated, and those with a null verdict, host or
    pattern are ignored.

    Duplicate rows are preserved, and empty input gives empty output. An existing `output_col`
    column is replaced; all other columns pass through.
    """
    url_counts = materialize(
        pages.groupBy(parse_host_and_path("url").alias("place")).count()
    )
    host_path = concat("place.host", "place.path")
    tokens = array_append(_extract_tokens(host_path, TOKEN), ANY_TOKEN)
    url_tokens = url_counts.withColumn("token", explode(tokens))

    candidates = lookup_join(
        url_tokens,
        materialize(build_rule_index(rules, url_tokens)),
        ["token"],
        "n_urls",
    )
    matching_rules = F.filter(
        "rules", lambda rule: regexp_like(host_path, rule["regex"])
    )
    best_matches = materialize(
        candidates.select("place", "count", explode(matching_rules).alias("rule"))
        .groupBy("place", "count")
        .agg(F.max("rule").alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    classification = struct("place.host", "place.path", "winner.rule", verdict)
    return unpack_row(
        beside(pages, parse_host_and_path("url"), best_matches, "count"),
        output_col,
        classification,
    )
