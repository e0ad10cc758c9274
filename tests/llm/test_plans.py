import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    to_sorted_tuples,
    edge_case_rows,
    random_text,
    table,
)
from tillhouse.llm import plans, plans_sql
from tillhouse.llm.__main__ import main
from tillhouse.session import materialize


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
        (plans.url_verdicts, plans_sql.URL_VERDICTS),
        (plans.exact_copies, plans_sql.EXACT_COPIES),
        (plans.license_findings, plans_sql.BASE_LICENSE_PHRASES),
    ],
    ids=["contamination", "urls", "copies", "licences"],
)
def test_plans_match_reference_sql(spark, data_root, plan, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        expected = conn.sql(statement)
        actual = plan(spark, str(data_dir)).select(expected.columns).collect()
        assert actual
        assert_same_rows(actual, expected.fetchall())


def test_shard_metadata_covers_every_document(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    metadata_df = plans.shuffled_shards(spark, str(data_root / "sf0.001")).drop(
        "shard", "slot"
    )
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    assert to_sorted_tuples(metadata_df) == to_sorted_tuples(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )


def test_plan_runs_from_command_line(spark, data_root, tmp_path):
    output_path = tmp_path / "index"
    main(
        [
            "token_file_index",
            "--landing",
            str(data_root / "sf0.001"),
            "--output",
            str(output_path),
        ]
    )
    index = pq.read_table(output_path).sort_by("doc_id").to_pandas()
    assert (
        len(index) == 200
        and (index.start == index.n_tokens.cumsum() - index.n_tokens).all()
    )


def land(spark, data_dir, rows, items):
    docs = table(spark, rows, doc_id="int64", text="string", lang="string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, items, item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return plans.read_table(spark, data_dir, "documents")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 700, lang), lang) for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    question = random_text("question", 25)
    expected_drops = {
        "language_id": [(100, "1234 !!", "aa"), (101, None, None)],
        "exact_dedup": [(-1, clean_rows[0][1], "aa")],
        "simhash_near_dedup": [(102, clean_rows[3][1] + " ka", "aa")],
        "benchmark_decontamination": [
            (103, f"{random_text('a', 300)} {question} {random_text('b', 300)}", "aa")
        ],
        "sentencepiece_encoding": [],
    }
    docs = land(
        spark, str(tmp_path), sum(expected_drops.values(), clean_rows), [(0, question)]
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, str(tmp_path)))
        dropped_df = docs.select("doc_id").exceptAll(result_df.select("doc_id"))
        assert to_sorted_tuples(dropped_df) == to_sorted_tuples(
            row[:1] for row in expected_drops[name]
        )
        assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
        docs = result_df
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 700 for row in docs.collect()
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    land(
        spark, str(tmp_path), [(*row, "aa") for row in edge_case_rows()], [(None, None)]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n,) for n in (4, 5, 6, None, -9, 10, 2**62)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    land(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
