"""Tests for file formats, API responses in the landing zone and the table store."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import BASE_TIMESTAMP, collect_column, make_df, collect_sorted_rows
from tillhouse.operators import carts, catalogue
from tillhouse.operators.order_lines import parse_order_lines
from tillhouse.schemas import LONG, ORDER, STRING, build_schema
from tillhouse.sources import landing
from tillhouse.sources import store as store_module
from tillhouse.sources.files import ConcurrentWriteError
from tillhouse.sources.formats import read_csv
from tillhouse.sources.store import MissingTableError


def generate_edge_case_strings(count):
    """Generate random strings from characters that CSV and JSON readers often mishandle."""
    rng = random.Random(9)
    alphabet = "\0a,\"\\\n\r \t#'é茶😀\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}"
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


@pytest.mark.parametrize(
    "file_format", ["staging_csv", "export_csv", "json", "parquet"]
)
def test_round_trip_preserves_text(spark, store, file_format):
    texts = [*generate_edge_case_strings(1_500), None, "x" * 100_000]
    rows = [(text, i, texts[i - 1]) for i, text in enumerate(texts)]
    with store.release() as release:
        release.replace(
            "texts", make_df(spark, "a string, n int, b string", rows), file_format
        )
    if file_format == "export_csv":
        rows = [(a or None, i, b or None) for a, i, b in rows]
    assert [tuple(row) for row in store.read("texts").orderBy("n").collect()] == rows


def make_order_csv_line(**fields):
    buffer = io.StringIO()
    order = {"order_id": "O-1", "order_date": "2024-06-01", "amount": "100", **fields}
    csv.writer(buffer).writerow(order.get(name) for name in ORDER.names)
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_lines(spark, lines):
    rows = [
        (line_id, "orders.csv", line_id + 2, line) for line_id, line in enumerate(lines)
    ]
    return parse_order_lines(make_df(spark, "order_csv", rows)).orderBy("line_id")


def test_parse_order_lines_preserves_text(spark):
    texts = [*generate_edge_case_strings(1_500), '"' * 50_000]
    result = parse_csv_lines(
        spark, [make_order_csv_line(order_id=t, city=t, ab_group=t) for t in texts]
    ).collect()
    assert [(r.order_id, r.city, r.ab_group) for r in result] == [
        (t or None,) * 3 for t in texts
    ]
    assert {row.reason for row in result} == {None}


def test_parse_order_lines_reports_rejection_reasons(spark):
    # The invalid lines are deliberately corrupted for this test.
    cases = {
        "": "malformed",
        make_order_csv_line() + ",": "malformed",
        make_order_csv_line() + '"A': "malformed",
        make_order_csv_line(quantity="two")[:-1]: "malformed",
        make_order_csv_line(amount="1,299"): "bad_value",
        make_order_csv_line(amount=" 7"): "bad_value",
        make_order_csv_line(amount="7\n"): "bad_value",
        make_order_csv_line(quantity="1.0"): "bad_value",
        make_order_csv_line(quantity=2**31): "bad_value",
        make_order_csv_line(unit_price="NaN"): "bad_value",
        make_order_csv_line(unit_price="1e999"): "bad_value",
        make_order_csv_line(order_date="2025-02-30"): "bad_value",
        make_order_csv_line(order_date="2025-2-3"): "bad_value",
        make_order_csv_line(unit_price="-1.5E3", amount="+07"): None,
        make_order_csv_line().replace(",100,", ',"100",'): None,
    }
    assert collect_column(parse_csv_lines(spark, cases), "reason") == [*cases.values()]


def test_read_csv_flags_malformed_records_and_rejects_mismatched_header(
    spark, tmp_path
):
    (tmp_path / "orders.csv").write_text("id,n\r\na,1\r\nb,many\r\nc\r\n")
    records = read_csv(spark, str(tmp_path), build_schema(id=STRING, n=LONG)).collect()
    expected = [("a", None), ("b", "malformed"), ("c", "malformed")]
    assert [(row.id, row.reason) for row in records] == expected
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), build_schema(n=LONG, id=STRING)).collect()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "missing"), build_schema(id=STRING))


def test_parses_api_responses_from_json_files(spark, tmp_path):
    items = [{"id": 4, "quantity": 2}, {"productId": 5}]
    response = {
        "products": [{"id": 4, "title": "Lamp", "price": 3, "rating": 4.5}],
        "carts": [
            {"id": 1, "userId": 8, "products": items},
            {"id": 2, "products": items[1:]},
        ],
    }
    (tmp_path / "good.json").write_text(json.dumps(response, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(response)[:-1])
    pages = landing.read_responses(spark, str(tmp_path))

    raw_products = catalogue.parse_latest_products(pages)
    assert collect_sorted_rows(raw_products) == [(4, "Lamp", None, None, 3.0, "4.5")]
    assert catalogue.extract_rating(raw_products).first().rating_score == 4.0
    assert (
        catalogue.extract_rating(raw_products, accept_scalar=True).first().rating_score
        == 4.5
    )
    cart_lines = carts.flatten_carts(landing.decode_cart_responses(pages)).drop(
        "cart_date"
    )
    assert collect_sorted_rows(cart_lines) == [(1, 8, 4, 2), (1, 8, 5, 1), (2, 0, 5, 1)]


def test_product_parsing_tolerates_duplicate_keys_and_non_object_elements(spark):
    # The response bodies are synthetic; the last four are deliberately malformed.
    bodies = [
        '{"products": [{"id": 1, "title": "Old", "title": "New"}]}',
        '{"products": [3, {"id": 2, "title": "Lamp"}, "x"]}',
        '{"products": [{"id": 3, "title": "Cut"}], "total": 1',
        '{"products": [{"id": 4, "title": "Closed twice"}]}}',
        '{"products": [{"id": 5, "title": "No number", "price": NaN}]}',
        "{'products': [{'id': 6, 'title': 'Wrong quotes'}]}",
    ]
    pages = make_df(
        spark,
        "product_pages",
        [(n, BASE_TIMESTAMP, body) for n, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        catalogue.parse_latest_products(pages), "id", "title"
    ) == [(1, "New"), (2, "Lamp")]


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_interrupted_release_commits_nothing(spark, store):
    with store.release() as release:
        release.replace("one", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.release() as release:
        release.replace("one", make_key_value_df(spark, ("b", 2)))
        release.append("two", make_key_value_df(spark, ("b", 2)))
        release.properties["done"] = True
        raise KeyboardInterrupt
    assert (store.table_names(), store.properties()) == (["one"], {})
    assert collect_sorted_rows(store.read("one")) == [("a", 1)]
    with pytest.raises(MissingTableError, match="no table 'two'"):
        store.read("two")


def test_reads_are_snapshot_isolated(spark, store):
    with store.release() as release:
        release.replace("table", make_key_value_df(spark, ("a", 1)))
    snapshot_df = store.read("table")
    with store.release() as release:
        release.replace("table", snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read("table")),
    ) == ([("a", 1)], [("a", 2)])


def test_superseded_folders_excludes_current_and_uncommitted_folders(spark, store):
    with store.release() as release:
        release.replace("table", make_key_value_df(spark, ("a", 1)))
        release.replace("other", make_key_value_df(spark, ("a", 1)))
    original_folders = store.folders("table")
    with store.release() as release:
        release.replace("table", make_key_value_df(spark, ("a", 2)))
        assert store.superseded_folders() == []
    assert store.superseded_folders() == original_folders


def test_conflicting_commit_fails_without_overwriting_earlier_commit(store):
    with pytest.raises(ConcurrentWriteError), store.release() as slow_writer:
        slow_writer.properties["writer"] = "slow"
        with store.release() as fast_writer:
            fast_writer.properties["writer"] = "fast"
    assert store.properties() == {"writer": "fast"}


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    with store.release() as release:
        release.replace(
            "table",
            make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)),
            partition_by="key",
        )
    (original_folder,) = store.folders("table")
    for value in (2, 3):
        with store.release() as release:
            release.replace_partitions(
                "table", make_key_value_df(spark, ("b", value), ("d", value)), "bcd"
            )
    assert collect_sorted_rows(store.read("table")) == [("a", 1), ("b", 3), ("d", 3)]
    retained_folder, new_folder = store.folders("table")
    assert retained_folder == original_folder and sorted(
        p.name for p in Path(new_folder).glob("key=*")
    ) == ["key=b", "key=d"]


def test_compaction_preserves_upserts_and_appends(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    rng, state, change_log = random.Random(10), {}, []
    for batch_id in range(7):
        changes = [
            (key, batch_id, rng.random() < 0.4)
            for key in rng.sample([None, *"abcd"], 2)
        ]
        changes_df = make_df(
            spark, "key string, value int, gone boolean", changes
        ).coalesce(1)
        with store.release() as release:
            release.upsert("current", changes_df, ["key"], remove_if="gone")
            release.append("log", changes_df)
        state |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        change_log += changes
        expected = {k: v for k, v in state.items() if v is not None}
        assert dict(collect_sorted_rows(store.read("current"))) == expected
    assert sorted(collect_sorted_rows(store.read("log")), key=repr) == sorted(
        change_log, key=repr
    )
    assert len(store.folders("current")) == len(store.folders("log")) == 3


def test_full_compaction_purges_deleted_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    for delete_condition in ("false", "id > 0"):
        with store.release() as release:
            release.upsert(
                "table",
                spark.range(100).selectExpr("id", f"{delete_condition} AS gone"),
                ["id"],
                remove_if="gone",
            )
    assert collect_sorted_rows(spark.read.parquet(*store.folders("table")), "id") == [
        (0,)
    ]


def test_writes_reject_mismatched_schema_keys_or_partitioning(spark, store):
    df = make_key_value_df(spark, ("a", 1))
    with store.release() as release:
        release.append("table", df)
        with pytest.raises(ValueError, match="value:bigint"):
            release.append("table", df.selectExpr("key", "bigint(value) AS value"))
        with pytest.raises(ValueError, match="keyed by"):
            release.upsert("table", df, ["key"])
        with pytest.raises(ValueError, match="not partitioned"):
            release.replace_partitions("table", df, ["a"])


def test_manifest_update_preserves_unspecified_fields(store):
    assert store.manifest.read() == {}
    for i in range(11):
        store.manifest.update(**{f"field_{i}": "₹ →", "last": i})
    assert len(store.manifest.read()) == 12 and store.manifest.read()["last"] == 10
