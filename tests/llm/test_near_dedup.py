"""Test MinHash near-duplicate groups against an all-pairs comparison on every code path."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_text,
    count_text_shuffles,
    words,
)
from tests.support import collect_records, values
from wickline.llm import minhash
from wickline.llm.components import connected_components
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from wickline.llm.near_links import partner_blocks, find_rare_shingle_edges
from wickline.runtime import materialize


def get_shingles(text):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, 1) if tokens else 0)
    }


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows, threshold_percent):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = brute_force_components(shingles, edges)
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in sorted(shingles)
    ]


def make_near_duplicate_corpus():
    """Return copies above and below the threshold, transitive matches and partial overlaps."""
    rng = random.Random(6)

    def replace_words(original, n_edits):
        positions = rng.sample(range(len(original)), n_edits)
        return [
            f"{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        ]

    base = words(120, "base")
    passage = words(80, "passage")
    chain = words(250, "chain")
    texts = [base, base, *(replace_words(base, rng.randint(1, 3)) for _ in range(50))]
    texts += [passage + words(rng.randint(3, 40), i) for i in range(30)]
    texts += [chain[start : start + 100] for start in range(0, 60, 6)]
    # Jaccard similarity is exactly 85 percent for 17 of 20 shingles and just below for 16 of 19.
    texts += [words(count, "edge") for count in (21, 24)] + [
        words(n, "under") for n in (20, 23)
    ]
    texts += [
        ["Two", "words"],
        ["two", "\tWORDS\n"],
        ["two", "wördS"],
        ["two", "wÖrds"],
        [],
        [],
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"bucket_nodes": 4, "block_nodes": 12}])
def test_groups_match_brute_force_regardless_of_task_size(spark, limits):
    rows = make_near_duplicate_corpus()
    result = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent=85, **limits)
    )
    assert values(result, *result.columns) == brute_force_groups(rows, 85)


def revisions(count):
    """Return sliding-window texts; a larger step after every tenth breaks the chain of matches."""
    tokens = words(8 * count + 100, "revisions")
    starts = [6 * i + 3 * (i // 10) for i in range(count)]
    return [
        (doc_id, " ".join(tokens[start : start + 100]))
        for doc_id, start in enumerate(starts)
    ]


@pytest.mark.parametrize("bucket_nodes", [12, 512])
def test_transitive_groups_match_brute_force(spark, bucket_nodes):
    rows = revisions(120)
    config = SimilarityConfig(percent=85, bucket_nodes=bucket_nodes, block_nodes=4)
    result = find_near_duplicate_groups(documents(spark, rows), config)
    assert values(result, *result.columns) == brute_force_groups(rows, 85)


def test_partner_blocks_cover_adjacent_revisions_with_bounded_fanout(spark):
    nodes_df = documents(spark, revisions(600)).selectExpr(
        "doc_id AS node", "text", "0 AS component", "doc_id % 300 AS block"
    )
    result = partner_blocks(
        nodes_df, nodes_df.select("node"), SimilarityConfig(percent=85), materialize
    )
    node_blocks = set(values(result, "node", "block"))
    assert node_blocks >= {
        (node, (node + 1) % 300) for node in range(600) if node % 10 != 9
    }
    assert len(node_blocks) < 600 * 32 and all(
        block is not None for _, block in node_blocks
    )


def test_rare_shingles_find_only_true_match_among_templated_documents(spark):
    template = words(100, "template")
    rows = [(i, " ".join(template + words(11, i))) for i in range(200)]
    rows.append((200, rows[7][1] + " more"))
    nodes_df = documents(spark, rows).selectExpr("doc_id AS node", "text")
    edges_df = find_rare_shingle_edges(
        nodes_df, SimilarityConfig(percent=85), materialize
    ).filter("one != other")
    assert set(values(edges_df, "one", "other")) == {(200, 7)}


def test_groups_edge_case_rows_by_text(spark):
    result = find_near_duplicate_groups(make_edge_case_documents(spark))
    assert values(result, "doc_id", "n_shingles", "component_id", "kept") == [
        (None, 0, None, True),
        (None, 26, None, True),
        (None, 56, 5, False),
        (-8, 1, -8, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 59_996, 4, True),
        *[(5, 56, 5, True)] * 2,
        (6, 56, 5, False),
        *[(7, 26, 7, True)] * 2,
    ]


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and count_text_shuffles(deduped_df) == 1
    assert values(deduped_df, "doc_id") == [None, None, -8, 1, 2, 3, 4, 5, 7, 7]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    ignored_edges = [(5, 5), (None, 7), (900, 900), *edges[:9]]
    result = connected_components(
        spark.createDataFrame(edges + ignored_edges, "one long, other long")
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert values(collect_records(result), "node", "component") == sorted(
        expected.items()
    )


def test_signatures_estimate_jaccard_and_are_batch_independent():
    tokens = words(70_004, 1)
    texts = [" ".join(tokens[:60_004]), "", make_text(9, 2), " ".join(tokens[10_000:])]
    shingle_sets = minhash.compute_shingle_sets(pa.array(texts), 5)
    signatures = minhash.compute_signatures(shingle_sets, 1000, seed=0)
    assert (signatures[0] == signatures[3]).mean() == pytest.approx(5 / 7, abs=0.05)
    assert (signatures[0] == signatures[2]).mean() < 0.01
    assert np.array_equal(
        minhash.compute_signatures(shingle_sets[3:], 1000, seed=0)[0], signatures[3]
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_signature_check():
    config = SimilarityConfig()
    rng = np.random.default_rng(8)
    unions = rng.integers(1 << 64, size=(2000, 50), dtype=np.uint64)
    signatures = minhash.compute_signatures(
        list(unions[:, :45]), config.n_hashes, config.seed
    )
    matches = signatures == minhash.compute_signatures(
        list(unions[:, 5:]), config.n_hashes, config.seed
    )
    assert (
        matches.reshape(-1, config.bands, config.band_rows)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert matches.sum(axis=1).min() >= config.min_agreement > config.n_hashes // 2
