from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpora import (
    SYLLABLES,
    to_sorted_tuples,
    documents,
    edge_case_rows,
    random_text,
    table,
)
from tillhouse.llm import language, plans
from tillhouse.llm.crf import forward_backward


def make_labelled_docs(spark, rows):
    return table(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, random_text(n, 60, lang)) for lang in SYLLABLES for n in range(60)]
    return language.fit_language_model(
        make_labelled_docs(spark, [*rows, (None, "ka ki"), ("dd", None), ("ee", "123")])
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    potentials = rng.random((6, 3))
    transitions = rng.random((3, 3))
    lengths = np.array([2, 0, 5, 1, 5])
    tokens = rng.integers(6, size=lengths.sum())
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in np.split(tokens, lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(sequence)))
        path_weights = [
            potentials[sequence, path].prod() * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        marginals.append(np.zeros((len(sequence), 3)))
        for path, probability in zip(paths, path_weights / np.sum(path_weights)):
            marginals[-1][range(len(sequence)), path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(potentials, tokens, lengths, transitions)
    assert np.allclose(actual[0], np.concatenate(marginals)) and np.allclose(
        actual[1], transition_counts
    )


def test_model_learns_to_prefer_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.field.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_labels_each_word_in_code_switched_text(spark, model):
    spans = [("aa", 12), ("bb", 5), ("aa", 7), ("cc", 3), ("bb", 13)]
    text = " - ".join(
        random_text(f"new {n}", count, lang) for n, (lang, count) in enumerate(spans)
    )
    docs = documents(spark, [(1, text), (2, None)])
    mixed_row, empty_row = sorted(language.label_words(docs, model).collect())
    assert mixed_row.langs == [lang for lang, count in spans for _ in range(count)]
    assert mixed_row.words == text.replace(" - ", " ").split() and empty_row.words == []
    doc_prediction = (
        language.identify_languages(docs, model).filter("doc_id = 1").first()
    )
    assert (doc_prediction.lang_pred, doc_prediction.n_words) == ("aa", 40)
    assert doc_prediction.score == pytest.approx(19 / 40, abs=0.02)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (20, "12 ?! \u0301 😀"),
        (21, random_text(1, 50, "aa") + " " + random_text(1, 9000, "cc")),
    ]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: (row.lang_pred, round(row.score, 1)) for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {n for n, prediction in by_id.items() if prediction == ("und", 0)} == {
        1,
        2,
        3,
        20,
    }
    assert [by_id[n] for n in (None, -9, 7, 21)] == [
        ("aa", 1),
        ("aa", 1),
        ("aa", 1),
        ("cc", 1),
    ]


def test_filter_drops_texts_without_letters_or_dominant_language(spark, model):
    mixed_text = " ".join(random_text(5, 20, lang) for lang in SYLLABLES)
    docs = documents(
        spark,
        [
            (1, random_text(9, 30)),
            (2, random_text(9, 30, "bb")),
            (3, None),
            (4, "42"),
            (5, mixed_text),
        ],
    )
    assert to_sorted_tuples(
        language.filter_by_language(docs, model)
    ) == to_sorted_tuples(docs.filter("doc_id < 3"))
    single_language_df = language.filter_by_language(docs, model, languages=["bb"])
    assert to_sorted_tuples(single_language_df.select("doc_id")) == [(2,)]


def test_handles_no_labels_single_label_and_empty_table(spark, model):
    docs = documents(spark, [(1, "some words")])
    for rows, expected in (([], "und"), ([("aa", "a")], "aa")):
        fitted_model = language.fit_language_model(make_labelled_docs(spark, rows))
        assert (
            language.identify_languages(docs, fitted_model).first().lang_pred
            == expected
        )
        assert language.filter_by_language(docs, fitted_model).count() == 1
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_stratified_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [("aa", random_text(n, 200)) for n in range(500)]
    rows += [("bb", "ein berlich")] * 300 + [("cc", "ли")]
    sample = language._stratified_sample(make_labelled_docs(spark, rows), 30, 50)
    assert len(sample) <= 30 and max(len(row.text) for row in sample) == 50
    assert {row.lang for row in sample} == {"aa", "bb", "cc"}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = plans.read_table(spark, str(data_root / "sf0.01"), "documents")
    predictions_df = plans.document_languages(spark, str(data_root / "sf0.01"))
    held_out_df = predictions_df.filter("held_out").join(docs, "doc_id")
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )

    masked_df = docs.join(predictions_df, "doc_id").withColumn(
        "lang", expr("if(held_out, 'zz', lang)")
    )
    masked_df.select(docs.columns).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = plans.document_languages(spark, str(tmp_path))
    assert to_sorted_tuples(rerun_df.drop("score")) == to_sorted_tuples(
        predictions_df.drop("score")
    )
