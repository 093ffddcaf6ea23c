import random
import re
from importlib.resources import files

import pytest

from ordersift.llm import queries
from ordersift.llm.url_filters import RULE_SCHEMA, apply_url_rules
from ordersift.operators import joins
from ordersift.sources.tables import constant_table
from tests.comparison import assert_matches_sql, get_query_plan, collect_sorted
from tests.llm.corpora import collect_by_id, with_conflicting_columns

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://WWW.Example.COM/en/1?x#y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://awww.example.com/en/x",
        "awww.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://net/fr/\nx://com/", "net", "/fr/\nx://com/", "net/fr/", "block"),
    ("http://É.example.org#/", "É.example.org", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judged(spark, pages, rules=queries.URL_RULES, **options):
    pages = with_conflicting_columns(
        constant_table(spark, pages, "page_id long, url string")
    )
    rules = with_conflicting_columns(constant_table(spark, rules, RULE_SCHEMA))
    return apply_url_rules(pages, rules, **options)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    result = judged(spark, enumerate(case[0] for case in CASES))
    expected = dict(enumerate(case[1:] for case in CASES))
    assert collect_by_id(result, "host", "path", "rule", "verdict") == expected


def test_handles_long_urls_null_ids_and_duplicate_rows(spark):
    url = f"http://{'a.' * 100_000}net/es{'/b' * 100_000}"
    result = judged(spark, [(1, url), (1, url), (1, None), (None, url)])
    expected = [(None, "net/es/"), (1, None), (1, "net/es/"), (1, "net/es/")]
    assert collect_sorted(result, "page_id", "rule") == expected


def test_block_rules_take_precedence_on_ties_and_invalid_rules_never_match(spark):
    rules = [
        ("allow", "b.test", "/"),
        ("block", "test", "/ab"),
        ("allow", "SAME.test", None),
        ("block", "same.test", ""),
        ("block", None, "/"),
        (None, "c.test", "/"),
        ("block", "c.tes", "t/"),
    ]
    pages = enumerate(["x://b.test/abc", "x://same.test", "x://c.test/", "x:///"])
    assert collect_by_id(
        judged(spark, pages, rules, default="review"), "rule", "verdict"
    ) == {
        0: ("test/ab", "block"),
        1: ("same.test", "block"),
        2: (None, "review"),
        3: (None, "review"),
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_hash_prefix_collisions_do_not_affect_results(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = random.Random(1)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(400)
    ]
    pages = [generate_host_and_path(6) for _ in range(300)]
    expected = {}
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[page_id] = max(matching_rules, default=(0, "allow", None))[1:]
    result = judged(
        spark, enumerate(f"x://{h}{p}" for h, p in pages), rules, prefix_bytes=1
    )
    assert collect_by_id(result, "verdict", "rule") == expected


def test_handles_empty_pages_and_empty_rules(spark):
    assert judged(spark, []).collect() == []
    assert collect_sorted(judged(spark, [(1, "x://a/b")], rules=[])) == [
        (1, "a", "/b", None, "allow")
    ]


def test_query_matches_sql_avoids_python_udfs_and_prunes_html_column(
    spark, sample_tables
):
    result = queries.url_verdicts(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas|NestedLoop|html", get_query_plan(result))
    sql = (files("ordersift.llm") / "url_verdicts.sql").read_text()
    assert_matches_sql(result, sql, sample_tables)
