import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from tests.support.compare import assert_same_rows, collect_tuples

SOURCES = (
    ["web"] * 6_000 + ["books"] * 1_500 + [None] * 400 + ["spam"] * 95 + ["rare"] * 5
)
ROWS = [(doc_id, f"{doc_id:010}", source) for doc_id, source in enumerate(SOURCES)]
MIXTURE = Mixture(
    {"web": 2, "books": 4, "spam": 0, "absent": 9}, other_weight=1, epochs=2
)


def reference_poisson_quantile(probability, mean):
    if not mean:
        return 0
    cdf = accumulate(
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
    )
    return next(n for n, cumulative in enumerate(cdf) if cumulative > probability)


def test_poisson_quantile_matches_reference_across_means(spark):
    cases = [
        (p, mean)
        for p in (1e-6, 0.01, 0.3, 0.5, 0.9, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 150.0, 5_000.0)
    ]
    df = spark.createDataFrame(cases, "p double, mean double")
    result = df.select("*", poisson_quantile(col("p"), col("mean")).alias("count"))
    assert_same_rows(
        result, [(*case, reference_poisson_quantile(*case)) for case in cases]
    )


def test_sampling_rates_split_budget_across_non_empty_sources(spark):
    rates = compute_sampling_rates(
        create_corpus_df(spark, [*ROWS, (-1, None, "blank")], "source"), MIXTURE
    )
    expected = {
        "web": 4 / 6,
        "books": 8 / 1.5,
        None: 5.0,
        "rare": 400.0,
        "spam": 0.0,
        "blank": 0.0,
    }
    assert_same_rows(collect_tuples(rates, "source", "rate"), expected.items())


def test_mix_follows_weights_and_is_shuffled(spark):
    rows = collect_tuples(
        mix_sources(create_corpus_df(spark, ROWS, "source"), MIXTURE, annotate=True),
        "source",
        "doc_id",
        "copy_no",
    )
    source_counts = Counter(source for source, *_ in rows)
    expected = {"web": 4_000, "books": 8_000, None: 2_000, "rare": 2_000}
    assert source_counts.keys() == expected.keys()
    assert all(
        abs(source_counts[source] - mean) < 4 * math.sqrt(mean)
        for source, mean in expected.items()
    )
    copy_counts = Counter(doc_id for _, doc_id, _ in rows)
    assert {row[1:] for row in rows} == {
        (doc_id, n + 1) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    assert 0.4 < sum(source == "books" for source, *_ in rows[:1_000]) / 1_000 < 0.6
    assert sum(
        previous[1] == current[1] for previous, current in pairwise(rows)
    ) < 0.01 * len(rows)


def test_rows_and_order_depend_on_seed_but_not_partitioning(spark):
    rows = [*ROWS[::50], *[(*row, "web") for row in EDGE_CASE_ROWS]]
    docs = create_corpus_df(spark, rows, "source")
    mixture = Mixture({"web": 1_000}, epochs=3)
    mixed = mix_sources(docs, mixture)
    baseline = collect_tuples(mixed, "doc_id", "text", "source")
    assert mixed.dtypes == docs.dtypes
    assert set(baseline) <= set(rows)
    assert (
        collect_tuples(
            mix_sources(create_corpus_df(spark, rows[::-1], "source"), mixture),
            "doc_id",
            "text",
            "source",
        )
        == baseline
    )
    assert (
        collect_tuples(
            mix_sources(docs, Mixture({"web": 1_000}, epochs=3, seed=1)),
            "doc_id",
            "text",
            "source",
        )
        != baseline
    )


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError, match="finite"):
        Mixture({"web": weight})


def test_query_favours_higher_weighted_sources(spark, sample_dir):
    source_counts = Counter(
        source
        for (source,) in collect_tuples(queries.source_mix(spark, sample_dir), "source")
    )
    assert source_counts["src1"] > 3 * source_counts["src3"] > 0
