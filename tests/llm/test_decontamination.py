import random
from fractions import Fraction

import pytest
import regex

from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    random_text,
    table,
)
from tillhouse.llm.decontamination import find_contaminated_pairs, decontaminate


def benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def brute_force_contamination(docs, items, width=5, threshold="0.8"):
    def get_shingles(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(width))))

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    return [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in set(docs)
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and Fraction(len(doc_shingles & item_shingles), len(item_shingles))
        >= Fraction(threshold)
    ]


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (3, "0.5")])
def test_contaminated_pairs_match_brute_force(spark, either_route, width, threshold):
    rng = random.Random(1)
    items = [
        (n, "Which of these is the best " * (n % 2) + random_text(n, 3 + 4 * n))
        for n in range(40)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        words = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        if doc_id % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (
                doc_id,
                f"{random_text(-doc_id, rng.choice([0, 20, 900]))} {' '.join(words)}",
            )
        )
    expected = brute_force_contamination(docs, items, width, threshold)
    pairs_df = find_contaminated_pairs(
        documents(spark, docs), benchmark(spark, items), width, float(threshold)
    )
    assert len(expected) > 100
    assert to_sorted_tuples(pairs_df) == to_sorted_tuples(expected)


def test_default_threshold_is_inclusive_at_80_percent(spark):
    words = [f"w{n}" for n in range(39)]
    docs = [(1, " ".join(words[:32])), (2, " ".join(words[:31]))]
    pairs_df = find_contaminated_pairs(
        documents(spark, docs), benchmark(spark, [(0, " ".join(words))])
    )
    assert to_sorted_tuples(pairs_df) == [(1, 0, 28, 35, 0.8)]


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    docs = documents(
        spark, [(1, "So: WHAT is\nthe capital, of Élan?!"), (2, "what is the capital")]
    )
    clean_df = decontaminate(
        docs, benchmark(spark, [(0, "What is the capital of élan")])
    )
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [2]


def test_keeps_clean_rows_with_duplicate_ids(spark, either_route):
    words = [f"w{n}" for n in range(30)]
    item = " ".join(words)
    prefix = " ".join(words[:17])
    suffix = " ".join(words[13:])
    clean_rows = [
        (None, random_text(1, 40)),
        (None, None),
        (1, random_text(2, 40)),
        (2, prefix),
        (2, suffix),
    ]
    docs = documents(spark, [*clean_rows, (None, item), (1, item)])
    clean_df = decontaminate(docs, benchmark(spark, [(0, item)]))
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        clean_rows
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    docs = edge_case_rows()
    tail = " ".join(random_text("long", 70_000).split()[-14:])
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (4, tail),
        (4, tail),
        (4, random_text("repeated", 9)),
    ]
    items.append((None, random_text("nameless", 12)))
    pairs_df = find_contaminated_pairs(documents(spark, docs), benchmark(spark, items))
    assert to_sorted_tuples(pairs_df) == to_sorted_tuples(
        brute_force_contamination(docs, items)
    )
    assert {row.doc_id for row in pairs_df.collect()} == {-9, 7, 2**62, None}


def test_handles_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_contaminated_pairs(documents(spark, []), benchmark(spark, rows)).count()
        == 0
    )
    assert decontaminate(documents(spark, rows), benchmark(spark, [])).count() == 1
