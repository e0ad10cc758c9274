"""Allow or block pages by host and path rules, using only built-in Spark functions.

A URL's *candidate keys* are the rule keys that could match it: a host suffix plus a path prefix.
A Bloom filter cascade, built with the keys of all pages as its universe, identifies which keys are
rules. A second cascade, built over the rules only, identifies the block rules. Pages are never
shuffled. A rule list too large for one cascade is applied in multiple passes, each of which may
override earlier results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.bloom_cascade import build_cascade, filter_listed_keys
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
# Keeps the cascade's first Bloom filter under 10 MB, even with ten trillion candidate keys.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = col("host")
    path = coalesce("path", lit(""))
    complete_rules = rules.filter(host.isNotNull() & col("verdict").isNotNull())
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    if invalid_rule := complete_rules.filter(~is_valid).first():
        raise ValueError(
            f"A rule needs a host, a path from '/' or none, and a verdict: {invalid_rule}"
        )
    return materialize(
        complete_rules.select(
            concat(_ascii_lower(host), path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
            "verdict",
        )
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build one key per distinct rule shape (host label count, path length), regardless of URL length."""
    shapes_json = rules.agg(
        to_json(collect_set(array("labels", "path_length")))
    ).first()[0]
    host, path = col("host"), col("path")

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -shape[0])
        return concat(host_suffix, left(path, shape[1]))

    return transform(from_json(lit(shapes_json), "array<array<int>>"), build_key)


def _precedence(key: Column) -> Column:
    host_length = length(substring_index(key, "/", 1))
    return struct(
        length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _apply_overriding_rules(classified_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update `rule` and `verdict` for pages where one of `rules` takes precedence."""
    keyed_pages = classified_pages.withColumn("keys", _candidate_keys(rules))
    rule_cascade = build_cascade(rules, keyed_pages)
    block_cascade = build_cascade(
        rules.filter(col("verdict") == BLOCK), rules.select(array("key").alias("keys"))
    )
    previous_rule = col("rule")
    best_rule = col("winner")
    matching_rules = array_compact(
        array_append(filter_listed_keys(col("keys"), rule_cascade), previous_rule)
    )
    verdict = (
        when(best_rule.eqNullSafe(previous_rule), col("verdict"))
        .when(size(filter_listed_keys(array(best_rule), block_cascade)) > 0, BLOCK)
        .otherwise(ALLOW)
    )
    return (
        keyed_pages.withColumn(
            "winner", array_max(transform(matching_rules, _precedence))["key"]
        )
        .withColumns({"verdict": verdict, "rule": best_rule})
        .drop("keys", "winner")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, best matching `rule` and `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match takes precedence, with ties broken by the longer host and
    then by block over allow. If no rule matches, `rule` is null and the verdict is `default`. Host
    matching is ASCII case-insensitive.

    A URL that is null or lacks "://" has an empty host and path, and matches no rule. Rows are
    classified independently, so null and duplicate IDs pass through. A rule without a path matches
    all paths, and a rule with a null host or verdict is ignored.
    """
    rules = _validate_rules(rules)
    url = coalesce("url", lit(""))
    classified_pages = pages.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None).cast("string").alias("rule"),
        lit(default).alias("verdict"),
    )
    num_passes = rules.count() // RULES_PER_PASS + 1
    for pass_index in range(num_passes):
        rule_bucket = rules.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        classified_pages = _apply_overriding_rules(
            materialize(classified_pages) if pass_index else classified_pages,
            rule_bucket,
        )
    return classified_pages
