import random

import pytest
from pyspark.sql.functions import array, col, size

from tests.llm.corpora import to_sorted_tuples, table
from tillhouse.llm import url_filter
from tillhouse.llm.bloom_cascade import build_cascade, filter_listed_keys
from tillhouse.llm.plans import URL_RULES
from tillhouse.llm.url_filter import classify_urls


def run_url_filter(spark, pages, rules=URL_RULES, **options):
    pages = table(spark, pages, page_id="int64", url="string")
    return classify_urls(
        pages,
        table(spark, rules, host="string", path="string", verdict="string"),
        **options,
    )


def test_multi_level_bloom_cascade_is_exact_over_key_universe(spark):
    keys_df = spark.range(60_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(
        keys_df.filter(col("key").endswith("7")),
        keys_df.select(array("key").alias("keys")),
    )
    is_listed = size(filter_listed_keys(array("key"), cascade)) == 1
    assert len(cascade) >= 3
    assert keys_df.filter(is_listed != col("key").endswith("7")).count() == 0
    assert sum(level.bits for level in cascade) < 16 * 6000


def test_classifies_example_urls_without_joins_or_python_udfs(spark):
    long_host = "a." * 50_000 + "org"
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "://com/fr/a://b.com/de/": ("com", "/fr/a://b.com/de/", "com/fr/", "allow"),
        "http://a.org?x=/": ("a.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url) for url in cases] * 2
    result_df = run_url_filter(spark, pages)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (None, url, *cases[url]) for _, url in pages
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize("rules_per_pass", [url_filter.RULES_PER_PASS, 300])
def test_large_rule_set_matches_brute_force(spark, monkeypatch, rules_per_pass):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", rules_per_pass)
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "dd", "e"], k=rng.randint(2, 5)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(800)
    ]
    pages = [random_host_and_path() for _ in range(3000)]

    def reference_classify(host, path):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "block")

    urls = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(pages)]
    result_df = run_url_filter(spark, urls, rules, default="block").select(
        "page_id", "rule", "verdict"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, *reference_classify(*page)) for n, page in enumerate(pages)
    )


def test_incomplete_and_malformed_rules(spark):
    rules = [("A.com", None, "block"), (None, "/", "block"), ("b.com", "/", None)]
    result_df = run_url_filter(
        spark, [(1, "http://a.com"), (2, "http://b.com/")], rules
    )
    assert to_sorted_tuples(result_df.select("page_id", "rule", "verdict")) == [
        (1, "a.com", "block"),
        (2, None, "allow"),
    ]
    with pytest.raises(ValueError, match="A rule needs"):
        run_url_filter(spark, [], [("a.com", "x", "block")])


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert (
        run_url_filter(spark, [(1, "http://a.com/de/")], []).first().verdict == "allow"
    )
