"""Tests for URL filter rules and the digest array that stores them. All hosts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from fareweather.llm import queries
from fareweather.llm.digest_array import DigestArray, write_digest_file
from fareweather.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan, create_df
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_texts_df

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    *queries.URL_RULES,
    ("allow", "Both.test", "/"),
    ("block", "both.test", "/"),
    ("block", "any.test", None),
    ("allow", "a.tie", "/x"),
    ("block", "tie", "/xyz"),
    ("block", None, "/"),
    ("maybe", "org", "/"),
]
LONG_HOST = "a." * 30_000 + "net"
LONG_PATH = "/p" * 50_000
CASES = {
    "http://WWW.Example.NET/en/1?q=/#": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "x://net/#y://org/fr/": ("net", "/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/é\n": ("É.org", "/fr/é\n", "org/fr/", "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://both.test/": ("both.test", "/", "both.test/", "block"),
    "http://any.test": ("any.test", "", "any.test", "block"),
    "http://a.tie/xyz": ("a.tie", "/xyz", "a.tie/x", "allow"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("max_array_bytes", [2**30, 0], ids=["mapped", "joined"])
def test_handles_edge_case_long_and_duplicate_urls_with_colliding_columns(
    spark, max_array_bytes
):
    pages_df = corpus.with_colliding_columns(
        create_texts_df(spark, list(CASES), PAGE_SCHEMA), "HOST", "verdict"
    )
    rules_df = create_df(spark, RULE_SCHEMA, RULES)
    verdicts_df = filter_urls(
        pages_df.union(pages_df), rules_df, max_array_bytes=max_array_bytes
    )
    corpus.assert_colliding_columns_preserved(verdicts_df)
    expected = [(page_id, *case) for page_id, case in enumerate(CASES.values())]
    assert_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected * 2
    )


def test_large_blocklist_split_across_files(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    even_ids_df = spark.range(0, 200_000, 2)
    rules_df = even_ids_df.selectExpr(
        "'block' verdict", "id || '.test' host", "'/' path"
    )
    pages_df = create_texts_df(
        spark, [f"http://www.{n * 97}.test/" for n in range(2000)], PAGE_SCHEMA
    )
    assert (
        collect_by_id(filter_urls(pages_df, rules_df), "verdict", "page_id")
        == ["block", "allow"] * 1000
    )


def test_digest_collisions_are_resolved_by_key(tmp_path):
    runs = [([-5, 7, 7], [*"abc"], [*"ABC"]), ([7, 9], [*"de"], [*"DE"])]
    digest_path = str(tmp_path / "image")
    write_digest_file(
        digest_path,
        [pa.record_batch([*run], names=["digest", "key", "value"]) for run in runs],
    )
    digests = np.array([7, 7, 7, -5, 8, 99])
    keys = pa.array([*"dxcaee"])
    positions, values = DigestArray(digest_path).probe(digests, keys)
    assert dict(zip(positions, values.to_pylist())) == {0: "D", 2: "C", 3: "A"}


def test_handles_empty_rules_and_empty_input(spark):
    rules_df = create_df(spark, RULE_SCHEMA, RULES)
    pages_df = create_texts_df(spark, ["http://a.net/"], PAGE_SCHEMA)
    unmatched_df = filter_urls(
        pages_df, create_df(spark, RULE_SCHEMA, []), default="block"
    )
    assert_rows(unmatched_df.select("rule", "verdict"), [(None, "block")])
    assert filter_urls(pages_df.limit(0), rules_df).collect() == []


def test_page_url_verdicts_matches_sql_without_shuffle(spark, medium_dir):
    verdicts_df = queries.page_url_verdicts(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
    assert_matches_sql(verdicts_df, medium_dir, "page_url_verdicts")
