"""Tests for the corpus pipeline and for invariants shared by all queries."""

import hashlib
import re

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.blocks import Blocks
from tallyhouse.plans.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    apply_random_edits,
    generate_prose,
)
from tests.support.compare import assert_same_rows, collect_tuples

BUILT_IN_ONLY_QUERIES = [
    queries.exact_dedup,
    queries.pii_surrogates,
    queries.source_mix,
]
QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(100, 160)]
    bad_rows = [
        (1, "too short"),
        (200, generate_prose(100, 200).replace(" ", "\n")),
        (201, apply_random_edits(generate_prose(101, 200), 1, 1)),
    ]
    rows = [
        (doc_id, text, f"src{len(text) % 3}" if text else None)
        for doc_id, text in [*clean_rows, *bad_rows, *EDGE_CASE_ROWS]
    ]
    create_corpus_df(spark, rows, "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs_df = input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in collect_tuples(docs_df, "doc_id")
                if doc_id in range(900)
            }
        )
    clean_ids = {doc_id for doc_id, _ in clean_rows}
    assert ids_by_stage[:3] == [clean_ids | {200, 201}, clean_ids | {201}, clean_ids]
    assert set() < ids_by_stage[3] <= clean_ids

    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_tuples(docs_df, "doc_id", "text")
    ]
    assert_same_rows(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
        ),
        expected,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    create_corpus_df(spark, [], "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.dtypes[0] == ("doc_id", "bigint")
    assert collect_tuples(result_df) == []


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_rows_are_treated_as_empty_documents(spark, tmp_path, query):
    create_corpus_df(spark, [(None,) * 4] * 3, "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # Source mixing samples a fraction of the total text, so a corpus with no text yields no rows.
    n_rows = 0 if query in (queries.source_mix, corpus_pipeline.run) else 3
    assert [row[0] for row in collect_tuples(query(spark, str(tmp_path)))] == [
        None
    ] * n_rows


def test_block_store_task_retries_do_not_drop_or_duplicate_documents(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    rows = [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(200)]
    docs_df = (
        create_corpus_df(spark, rows)
        .select("doc_id", "text")
        .mapInArrow(fail_first_attempt, "doc_id long, text string")
    )
    stored_rows = collect_tuples(
        Blocks.store(docs_df, block_bytes=2_000).rows, "doc_id", "text", "row_no"
    )
    assert_same_rows([row[:2] for row in stored_rows], rows)
    assert len({row_no for *_, row_no in stored_rows}) == len(rows)


def test_cli_writes_query_result(spark, tmp_path):
    create_corpus_df(spark, [(1, "short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["quality_rules", "--tables", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "reason"
    ) == [(1, "too_short")]


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_no_python_runs_on_the_executors(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
