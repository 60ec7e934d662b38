"""Tests for URL filtering rules. All URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.made_up import collect_output_by_id, create_df, with_conflicting_columns
from tests.support import Tables, assert_matches_sql, assert_rows_equal
from themeloom.llm import jobs, jobs_sql
from themeloom.llm.url_rules import (
    classify_urls,
    build_rule_index,
    compile_site_rules,
    compile_wildcard_rules,
)

SITE_RULE_SCHEMA = "verdict string, host string, path string"
PATTERN_RULE_SCHEMA = "verdict string, pattern string"
PAGE_SCHEMA = "page_id long, url string"


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample.dir), sample, jobs_sql.URL_VERDICTS
    )


def test_edge_case_urls_match_reference_sql(spark, tmp_path, any_model_size):
    hosts = [
        "com",
        "xcom",
        "WWW.Example.COM",
        "awww.example.com",
        "É.net",
        "a.net:80",
        "",
    ]
    hosts += ["a\n.com", "example.com.org", "spam.example.org", "spammer.example.org"]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/x?/fr/",
        "?/en/",
        "#a",
        "/a.com/en/",
        "/Casino",
    ]
    urls = [f"https://{host}{suffix}" for host in hosts for suffix in suffixes]
    urls += [None, "", "example.com/en/", "a://b://example.com/en/"]
    urls.append("h://a.net/fr/" + "x/" * 50_000)
    pages = pa.table(
        {"page_id": [*range(len(urls)), None, 3, 3], "url": urls + [urls[3]] * 3}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    tables = Tables(tmp_path)
    assert_matches_sql(
        jobs.url_verdicts(spark, tables.dir), tables, jobs_sql.URL_VERDICTS
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    sites = [
        ("block", "a.example.com", "/en/"),
        ("block", "com", "/ad"),
        ("block", "no.com", None),
    ]
    rules = compile_site_rules(create_df(spark, sites, SITE_RULE_SCHEMA))
    rules = rules.union(
        compile_wildcard_rules(
            create_df(spark, [("block", "*track*")], PATTERN_RULE_SCHEMA)
        )
    )
    url_tokens = ["com"] * 5 + ["example", "en"] * 4 + ["a"] * 2 + [""] * 9
    index = build_rule_index(rules, create_df(spark, zip(url_tokens), "token string"))
    expected = [("a", ["a.example.com/en/"]), ("com", ["com/ad"]), ("", ["*track*"])]
    assert_rows_equal(index.select("token", "rules.rule"), expected)


def test_prefixes_wildcards_special_characters_and_ties(spark):
    sites = [
        ("allow", "a.org", "/ad"),
        ("block", "a.org", "/ad"),
        ("block", "a.org", "/ad"),
    ]
    sites += [
        ("block", "b.org", "/c++(x)/"),
        ("block", "c.org", None),
        (None, "d.org", "/"),
    ]
    sites += [("block", None, "/")]
    patterns = create_df(
        spark, [("block", "/img/*.gif^"), ("block", None)], PATTERN_RULE_SCHEMA
    )
    rules = compile_site_rules(create_df(spark, sites, SITE_RULE_SCHEMA)).union(
        compile_wildcard_rules(patterns)
    )
    expected = {
        "h://a.org/advert": ("a.org/ad", "block"),
        "h://b.org/c++(x)/y": ("b.org/c++(x)/", "block"),
        "h://x.c.org": ("c.org", "block"),
        "h://c.org.uk/": (None, "review"),
        "h://d.org/IMG/a/b.gif": ("/img/*.gif^", "block"),
        "h://d.org/img/b.gift": (None, "review"),
    }
    pages = with_conflicting_columns(
        create_df(spark, enumerate(expected), PAGE_SCHEMA), "judgement", "host", "rule"
    )
    actual = collect_output_by_id(
        classify_urls(pages, rules, default="review"), "judgement"
    )
    assert [row[2:] for row in actual] == list(expected.values())


def test_empty_tables(spark):
    empty_rules = compile_site_rules(create_df(spark, [], SITE_RULE_SCHEMA))
    result_df = classify_urls(
        create_df(spark, [(1, "h://a/b")], PAGE_SCHEMA), empty_rules
    )
    assert_rows_equal(
        result_df.select(col("judgement.*")), [("a", "/b", None, "allow")]
    )
    assert_rows_equal(classify_urls(create_df(spark, [], PAGE_SCHEMA), empty_rules), [])
