import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.statements import EXACT_DEDUP_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, id_rank, generate_prose
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples

SKEWED_GROUP = [
    (doc_id, "same" + " \t\n"[: 1 + doc_id % 3] + "text")
    for doc_id in range(300, 100, -1)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *SKEWED_GROUP,
    (1, " same text"),
    (2, "Same text"),
    (3, "same\ttext"),
    (4, generate_prose(1, 50)),
    (5, "\n"),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=id_rank) for ids in groups.values()]
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in sorted_groups
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_groups_match_reference_for_any_fan_in(spark, small_partitions, fan_in):
    assert_same_rows(
        collect_tuples(
            find_exact_duplicates(create_corpus_df(spark, ROWS), fan_in), *COLUMNS
        ),
        reference_exact_dedup(ROWS),
    )


def test_sorted_runs_merge_in_logarithmic_rounds(spark, tmp_path):
    create_corpus_df(spark, ROWS).repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).repartition(8)
    plans = [
        find_exact_duplicates(docs, fan_in)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        for fan_in in (2, 8)
    ]
    assert [
        len(re.findall(r"SortAggregate.*functions=\[min", plan)) for plan in plans
    ] == [1 + 3, 1 + 1]


def test_hash_collisions_do_not_merge_different_texts(spark):
    result = find_exact_duplicates(
        create_corpus_df(spark, ROWS), digest=lambda text: lit(b"always the same")
    )
    assert_same_rows(collect_tuples(result, *COLUMNS), reference_exact_dedup(ROWS))


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = create_corpus_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    rows = collect_tuples(deduplicated)
    input_rows = collect_tuples(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert all(row in input_rows for row in rows)
    assert_same_rows(
        [row[:1] for row in rows],
        [row[:1] for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), EXACT_DEDUP_SQL, sample_dir
    )
