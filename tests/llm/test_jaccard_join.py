import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    apply_random_edits,
    id_rank,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples


def make_numbered_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, apply_random_edits(generate_prose(100, 120), doc_id, doc_id % 5))
        for doc_id in range(100, 260)
    ],
    *[
        (doc_id, f"{generate_prose(101, 60)} {generate_prose(doc_id, doc_id % 16)}")
        for doc_id in range(300, 350)
    ],
    *[
        (440 - step, make_numbered_text(1_000 + 8 * step, 1_100 + 8 * step))
        for step in range(30)
    ],
    # Sharing 80 of 100 shingles meets the similarity threshold; 80 of 101 does not.
    (1, make_numbered_text(0, 104)),
    (2, make_numbered_text(0, 84)),
    (3, make_numbered_text(200, 305)),
    (4, make_numbered_text(200, 284)),
    (5, "É b"),
    (6, "é B"),
    (7, "é\nb"),
]
SMALL_BLOCK_SETTINGS = JoinSettings(sets_per_part=6, block_bytes=9_000)
COLUMNS = ("doc_id", "n_shingles", "component_id")


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(sets, threshold_pct):
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    unions = {
        pair: len(sets[pair[0]]) + len(sets[pair[1]]) - overlap
        for pair, overlap in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= threshold_pct * union
    }


def reference_components(rows, settings=JoinSettings()):
    sets = [get_shingles(text, settings.width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in reference_similar_pairs(sets, settings.percent):
        if components[left] is not components[right]:
            components[left].update(components[right])
            for member in components[right]:
                components[member] = components[left]
    roots = [
        min(sorted(component), key=lambda i: id_rank(rows[i][0]))
        for component in components
    ]
    return [
        (rows[i][0], len(sets[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), SMALL_BLOCK_SETTINGS],
    ids=["whole cells", "cells in many parts"],
)
def test_components_match_brute_force(spark, settings):
    result = find_near_duplicates(create_corpus_df(spark, ROWS), settings)
    assert_same_rows(
        collect_tuples(result, *COLUMNS, "kept"), reference_components(ROWS)
    )


def test_no_match_is_missed_when_every_shingle_is_frequent(spark, small_partitions):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(1, 14))))
        for doc_id in range(400)
    ]
    settings = JoinSettings(width=2, percent=65, sets_per_part=8, block_bytes=500)
    result = find_near_duplicates(create_corpus_df(spark, rows), settings)
    assert_same_rows(
        collect_tuples(result, *COLUMNS, "kept"), reference_components(rows, settings)
    )


def test_pairs_and_membership_match_brute_force(spark):
    rows = sorted(ROWS[len(EDGE_CASE_ROWS) :], reverse=True)
    id_by_shingles = {get_shingles(text, 5): doc_id for doc_id, text in rows}
    ids = list(id_by_shingles.values())
    expected_pairs = [
        (*sorted([ids[a], ids[b]]), similarity)
        for (a, b), similarity in reference_similar_pairs(
            list(id_by_shingles), 80
        ).items()
    ]
    pairs, members = find_similar_pairs(
        create_corpus_df(spark, rows), JoinSettings(sets_per_part=30)
    )
    assert_same_rows(pairs, expected_pairs)
    assert_same_rows(
        members,
        [(doc_id, id_by_shingles[get_shingles(text, 5)]) for doc_id, text in rows],
    )


def test_dedup_keeps_one_unchanged_row_per_component(spark):
    docs = create_corpus_df(spark, ROWS)
    deduplicated = drop_near_duplicates(docs)
    rows = collect_tuples(deduplicated)
    input_rows = collect_tuples(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert all(row in input_rows for row in rows)
    assert_same_rows(
        [row[:1] for row in rows],
        [row[:1] for row in reference_components(ROWS) if row[3]],
    )


def test_count_tree_finds_similar_sets_and_prunes_unrelated_sets():
    rng = np.random.default_rng(1)
    sets = [
        rng.integers(0, 2**64, rng.integers(50, 150), np.uint64) for _ in range(600)
    ]
    sets += [members[: -len(members) // 6] for members in sets[:100]]
    tree = CountTree(sets, [len(members) for members in sets])
    for i in range(100):
        assert sorted(tree.candidates(sets[i], len(sets[i]), 80)) == [i, 600 + i]


def test_query_matches_brute_force(spark, sample_dir):
    result = queries.jaccard_components(spark, sample_dir)
    assert_same_rows(
        collect_tuples(result, *COLUMNS, "kept"),
        reference_components(read_sample_rows(sample_dir)),
    )
