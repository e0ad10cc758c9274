import pytest

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows
from tillhouse.llm import corpus


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    # Five keys per word, the same load as ten million keys in a full-size filter.
    monkeypatch.setattr(corpus, "SCREEN_WORDS", 2**10)
    df = spark.range(50 * 2**10)
    candidates_df, unmatched_df = corpus.split_by_candidate_keys(
        df, df.filter("id % 10 = 0"), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 5 * 2**10
    assert 0.98 < unmatched_df.count() / (45 * 2**10) < 1


@pytest.mark.parametrize(
    "words, keys", [(2, 1000), (2**10, 0)], ids=["crowded", "unscreened"]
)
def test_filtering_by_large_id_list_is_exact(spark, monkeypatch, words, keys):
    for name, value in {
        "BROADCAST_KEYS": 0,
        "SCREEN_WORDS": words,
        "SCREEN_KEYS": keys,
    }.items():
        monkeypatch.setattr(corpus, name, value)
    rows = edge_case_rows() + [(n, "text") for n in range(100, 400)]
    target_ids = {None, 7, *range(350, 420)}
    docs = documents(spark, rows)
    ids_df = documents(spark, [(n, "") for n in target_ids])
    docs = docs.withColumns({"place": docs.text, "word": docs.text})
    for filter_fn, keep_matches in (
        (corpus.with_ids, True),
        (corpus.without_ids, False),
    ):
        filtered_df = filter_fn(docs, ids_df)
        expected = [row for row in rows if (row[0] in target_ids) == keep_matches]
        assert filtered_df.columns == docs.columns
        assert to_sorted_tuples(
            filtered_df.select("doc_id", "text")
        ) == to_sorted_tuples(expected)
