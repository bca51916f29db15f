"""Tests that the metric-space similarity join matches a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from tests.llm.texts import (
    bag,
    documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    stored,
)
from tillbook.llm.jaccard import voronoi
from tillbook.llm.jaccard.join import (
    assign_components,
    drop_near_duplicates,
    near_duplicate_components,
    similarity_join,
)
from tillbook.llm.jaccard.regions import SET_LOAD, MetricJoin
from tillbook.llm.jaccard.shingles import Similarity

SMALL_TASK_LOAD = 24 * SET_LOAD


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets, percent=80):
    sizes = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in sizes
    )
    return {
        (a, b): n / union
        for a, b, n, union in sizes
        if n and 100 * n >= percent * union
    }


def find_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def expected_components(rows):
    sets = [shingles(text) for _, text in rows]
    components = find_components(len(rows), all_links(sets))
    member_ids = [{rows[i][0] for i in component} - {None} for component in components]
    return [
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, sets, member_ids)
    ]


def edited(words, rng, n_edits):
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
    return " ".join(edited_words)


def make_near_duplicate_corpus():
    """Build near duplicates, a chain, exact duplicates, a shared passage and a Jaccard 0.8 pair."""
    rng = Random(0)
    base_words = generate_prose(5, 120).split()
    chain_words = generate_prose(6, 400).split()
    texts = [edited(base_words, rng, rng.randint(1, 4)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_prose(7, 30)] * 50
    texts += [
        f"{generate_prose(8, 60)} {generate_prose(seed, rng.randint(3, 40))}"
        for seed in range(20, 60)
    ]
    texts += [" ".join(f"w{n}" for n in range(count + 4)) for count in (100, 80, 63)]
    return [(1000 + i, text) for i, text in enumerate(texts)]


def make_clustered_sets(seed, clusters, members):
    """Generate sets at random offsets from their cluster's start. Adjacent clusters overlap."""
    rng = Random(seed)
    starts = [
        35 * c + rng.randrange(25) for c in range(clusters) for _ in range(members)
    ]
    return [frozenset(range(start, start + rng.randint(30, 40))) for start in starts]


def make_single_region(spark, sets):
    rows = [(node, sorted(s)) for node, s in enumerate(sets)]
    sets_df = make_df(spark, rows, "node long, shingles array<long>")
    members_df = sets_df.selectExpr(
        "0L AS region", "node", "bigint(size(shingles)) AS size"
    )
    return sets_df, members_df


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_every_similar_pair_shares_a_voronoi_cell(percent):
    for seed in range(10):
        sets = make_clustered_sets(seed, clusters=8, members=15)
        arrays, edges = [np.array(sorted(s)) for s in sets], all_links(sets, percent)
        distances = voronoi.compute_overlaps(
            arrays, np.arange(0, len(sets), 13)
        ).distances()
        cell_mask = voronoi.cells(distances, percent)
        assert all((cell_mask[a] & cell_mask[b]).any() for a, b in edges)
        assert percent < 80 or cell_mask.sum(axis=0).max() < len(sets) / 2
        pair_batches = voronoi.find_similar_pairs(arrays, percent)
        assert {
            (a, b): jaccard for batch in pair_batches for a, b, jaccard in zip(*batch)
        } == edges


def test_large_region_is_split_recursively_and_joined_exactly(spark):
    sets = make_clustered_sets(1, clusters=30, members=10)
    sets_df, members_df = make_single_region(spark, sets)
    edges = MetricJoin(sets_df, 80, 2 * SMALL_TASK_LOAD).all_links(members_df).collect()
    assert bag(edges) == bag(
        (*pair, jaccard) for pair, jaccard in all_links(sets).items()
    )


def test_anchors_connect_dense_cluster_without_pairwise_comparison(spark):
    sets_df, members_df = make_single_region(
        spark, [{*range(50), 100 + node} for node in range(2000)]
    )
    regions_df, (anchored_df,) = MetricJoin(sets_df, 80)._small_regions(
        members_df, use_anchors=True
    )
    assert regions_df.isEmpty()
    assert anchored_df.agg(countDistinct("anchor"), F.count("*")).first() == (1, 1999)


def test_components_match_reference_on_edge_cases_and_near_duplicates(spark):
    rows = make_edge_case_documents() + make_near_duplicate_corpus()
    components_df = assign_components(
        documents(spark, rows, "row", "digest", "first"), task_load=SMALL_TASK_LOAD
    )
    assert bag(components_df.collect()) == bag(expected_components(rows))


def test_similarity_join_returns_each_distinct_pair_once(spark):
    rows = make_near_duplicate_corpus()
    similarity = Similarity(width=3, percent=70)
    first_id_by_set = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    sets, ids = zip(*sorted(first_id_by_set.items(), key=lambda item: item[1]))
    members_df, pairs_df = similarity_join(documents(spark, rows), similarity)
    expected = [
        (ids[a], ids[b], jaccard) for (a, b), jaccard in all_links(sets, 70).items()
    ]
    assert bag(pairs_df.collect()) == bag(expected)
    expected_classes = {
        doc_id: first_id_by_set[shingles(text, 3)] for doc_id, text in rows
    }
    assert {
        row.doc_id: row.class_id for row in members_df.collect()
    } == expected_classes


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    expected_rows = [
        (1, text + " more"),
        (3, None),
        (4, ""),
        (5, other_text),
        (None, "alone"),
    ]
    duplicate_rows = [(2, text), (None, text.upper()), (5, other_text), (3, None)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows, "row")
    )
    assert bag(deduplicated_df.collect()) == bag(
        (*row, "extra") for row in expected_rows
    )


def test_empty_input_returns_no_components(spark):
    assert assign_components(documents(spark, [])).collect() == []


def test_components_match_reference_on_sample_data(spark, sample_dir):
    expected = expected_components(stored(sample_dir, "documents", "doc_id", "text"))
    assert bag(near_duplicate_components(spark, sample_dir).collect()) == bag(expected)
