import random
import re

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from skillatlas.llm import queries, queries_sql
from skillatlas.llm.ranges import compute_key_ranges
from skillatlas.llm.url_filter import apply_url_rules, create_rules_df
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force_reference(spark, no_broadcast):
    # Generate hosts and paths from a small set of segments to get nested rules and near matches.
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(
            rng.choices(["/", "/x", "/xy", "/😀", "/!"], k=rng.randint(0, 3))
        )

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(2_000)] + [
        "http://hot.a/x"
    ] * 1_000
    verdicts_df = apply_url_rules(
        create_local_df(spark, list(enumerate(urls)), PAGES_SCHEMA),
        create_rules_df(spark, rules),
    )
    assert_rows(
        verdicts_df,
        [
            (page_id, url, *reference_verdict(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_single_rule_applies_across_all_key_ranges(spark):
    pages_df = spark.range(5_000).select(
        format_string("ftp://h%d.org/p", "id").alias("url")
    )
    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, [("org", None, "block")])
    )
    assert_rows(
        verdicts_df.groupBy("rule", "verdict").count(), [("org", "block", 5_000)]
    )


def test_handles_edge_case_urls_and_ignores_invalid_rules(spark):
    # All of these URLs are synthetic.
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://WWW.Example.COM/en/?a#b",
        "x://example.com",
        "x://example.com?/en/",
        "x://notexample.com/en/",
        "x://example.com:80/en/",
        "x://É.net/es/\n",
        "x://example.com/EN/",
        "a://net/fr/b://com/",
        "x://example.com/en/" + "x" * 200_000,
        None,
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/#", "block"),
        ("com", "/en", None),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(None, url) for url in urls], PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(
        pages_df.withColumn("Host", lit(1)),
        create_rules_df(spark, [*queries.URL_RULES, *invalid_rules]),
    )
    assert verdicts_df.columns == [*pages_df.columns, "host", "path", "rule", "verdict"]
    assert_rows(
        verdicts_df.select("key", "host", "path", "rule", "verdict"),
        [("my key", *reference_verdict(url, queries.URL_RULES)) for url in urls],
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df, empty_df = (
        create_local_df(spark, rows, PAGES_SCHEMA) for rows in ([(1, "x://a/b")], [])
    )
    assert_rows(
        apply_url_rules(pages_df, create_rules_df(spark, []), "block"),
        [(1, "x://a/b", "a", "/b", None, "block")],
    )
    assert (
        collect_rows(
            apply_url_rules(empty_df, create_rules_df(spark, queries.URL_RULES))
        )
        == []
    )


def test_key_ranges_are_balanced_and_ordered(spark):
    keys_df = spark.range(50_000).select((col("id") * col("id")).alias("key"))
    ranges = compute_key_ranges(keys_df, 50_000, 7)
    stats_df = keys_df.groupBy(ranges.number(col("key"))).agg(
        F.min("key"), F.max("key"), count("*")
    )
    range_ids, min_keys, max_keys, row_counts = zip(*sorted(collect_rows(stats_df)))
    assert range_ids == tuple(range(7)) and max(row_counts) < 1.5 * 50_000 / 7
    assert all(end < start for end, start in zip(max_keys, min_keys[1:]))


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.sql(queries_sql.URL_VERDICTS).fetchall()
    assert_rows(queries.url_verdicts(spark, sample_dir), expected)
