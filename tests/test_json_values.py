"""Test that JSON parsing matches a strict parser. All payloads are synthetic or corrupted."""

import json
import random

from tests.builders import BASE_TIMESTAMP, make_df, collect_sorted_rows
from tillhouse.operators import carts, catalogue
from tillhouse.sources import landing

BODIES = [
    '{"products":[{"id":3,"title":"t","price":1.5}]},"total":100,"skip":0',
    '{"products":[{"id":5,"title":"t","price":1.5,"stock":1,"stock":2},7]}',
    '{"products":[],"products":[{"id":1,"title":"a","title":"~\\"b\\\\",'
    '"rating":{"rate":1,"rate":2.5}}]}',
    '{"n":1,"n":2,"products":["{\\"id\\":8,\\"title\\":\\"x\\"}",'
    '{"id":"2","title":"é"},{"id":4,"title":"4"}]}',
    '{ "products": [ {"id": 6, "title": "\\u00e9", "price": "12",'
    ' "rating": {"rate": 4}}, null, [1] ] }',
]
RATINGS = [
    '{"rate":1.5},"count":3',
    '{"rate":1,"rate":3.5}',
    '{"x":{"a":1,"a":2},"rate":2}',
    '"{\\"rate\\":1}"',
]


def generate_mutations(texts, count):
    rng = random.Random(0)
    yield from texts
    for _ in range(count):
        text = rng.choice(texts)
        offset = rng.randrange(len(text) + 1)
        insertion = rng.choice(
            [
                *'{}[],:"\\ 1a~\n\t',
                "",
                "",
                '"id":9,',
                ',"x":1',
                "]}",
                ",1]",
                "NaN",
                "null,",
            ]
        )
        yield text[:offset] + insertion + text[offset + rng.choice([0, 0, 1, 2, 999]) :]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def get_typed_field(value, name, *allowed_types):
    return (
        value[name]
        if type(value) is dict and type(value.get(name)) in allowed_types
        else None
    )


def expected_rate(rating):
    rate = get_typed_field(rating, "rate", int, float)
    return 4.0 if rate is None else rate


def test_fuzzed_catalogue_bodies_match_strict_parser(spark, monkeypatch):
    bodies = list(generate_mutations(BODIES, 4000))
    expected = [
        (
            item["id"],
            item["title"],
            get_typed_field(item, "price", int, float),
            expected_rate(item.get("rating")),
        )
        for body in bodies
        for item in get_typed_field(parse_strict_json(body), "products", list) or []
        if get_typed_field(item, "id", int) is not None
        and get_typed_field(item, "title", str) is not None
    ]
    # Disable deduplication so every version of a product is compared, not just the latest.
    monkeypatch.setattr(catalogue, "latest_per_key", lambda df, *_: df)
    pages = make_df(
        spark,
        "product_pages",
        [(n, BASE_TIMESTAMP, body) for n, body in enumerate(bodies)],
    )
    result = catalogue.extract_rating(catalogue.parse_latest_products(pages))
    assert len(expected) > 500
    assert sorted(
        collect_sorted_rows(result, "id", "title", "price", "rating_score"), key=hash
    ) == sorted(expected, key=hash)


def test_fuzzed_ratings_match_strict_parser(spark):
    ratings = list(generate_mutations(RATINGS, 2000))
    result = catalogue.extract_rating(
        make_df(spark, "id long, rating string", enumerate(ratings))
    )
    result = result.drop("rating_count")
    assert collect_sorted_rows(result) == [
        (n, expected_rate(parse_strict_json(rating)))
        for n, rating in enumerate(ratings)
    ]
    assert [score for _, score in collect_sorted_rows(result)[:4]] == [
        4.0,
        3.5,
        2.0,
        4.0,
    ]


def test_parses_cart_body_with_duplicate_key_and_non_object_elements(spark):
    body = (
        '{"carts":[7,{"id":1,"userId":2,"userId":3,"products":["x",{"productId":4}]}]}'
    )
    pages = landing.decode_cart_responses(
        make_df(spark, "product_pages", [(1, BASE_TIMESTAMP, body)])
    )
    assert collect_sorted_rows(carts.flatten_carts(pages).drop("cart_date")) == [
        (1, 3, 4, 1)
    ]
