"""Candidate edge generation and verification for near-duplicate detection.

A *node* represents all texts with the same shingle set. Each function emits at most one edge per
node per task, which preserves connectivity without enumerating all pairs in a group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import minhash
from wickline.llm.batches import slice_texts
from wickline.llm.documents import join_aggregate, shuffle_join
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.workers import releases_memory
from wickline.runtime import Store

_EDGE_SCHEMA = "one long, other long"
_BLOCK_KEY = ["component", "block"]
_MAX_COMMON_SHINGLES = 1 << 19
# Up to this many blocks of non-core nodes, one component scan per block is cheaper than routing.
_MAX_UNROUTED_BLOCKS = 4


def _labels_to_edges(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return one edge per row, from each node to its component's root, excluding self-loops."""
    edges = np.stack([nodes, nodes[labels]], axis=1)
    return edges[edges[:, 0] != edges[:, 1]]


def _find_edges_in_groups(
    groups: DataFrame, label_members: Callable[[pa.StructArray], np.ndarray]
) -> DataFrame:
    """Apply ``label_members`` to each bounded ``members`` array and return the resulting edges."""

    @releases_memory
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _labels_to_edges(
                    members.values.field("node").to_numpy(),
                    label_members(members.values),
                )
                for members in batch["members"]
            ]
            src, dst = np.concatenate([np.empty((0, 2), np.int64), *edges]).T
            yield pa.record_batch({"one": src, "other": dst})

    return groups.select("members").mapInArrow(find_edges, _EDGE_SCHEMA)


def bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-node LSH ``bucket``. Oversized buckets share a null id.

    Near duplicates collide in many bands, so a bucket's id is a hash of its members. This
    deduplicates buckets that contain the same nodes.
    """
    band_bytes = config.band_rows * minhash.SIGNATURE_TYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(config.bands)
    ]
    node_bands = nodes.select("node", F.explode(F.array(*band_hashes)).alias("band"))
    bucket_id = F.when(F.col("size") <= config.bucket_nodes, F.col("members")).alias(
        "bucket"
    )
    buckets = (
        node_bands.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter("size > 1")
        .select("band", bucket_id)
    )
    return (
        join_aggregate(node_bands, buckets, "band").select("bucket", "node").distinct()
    )


def signature_links(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Connect ``members`` of each non-oversized bucket whose signatures meet ``min_agreement``."""
    min_agreement = config.min_agreement

    def label_members(bucket: pa.StructArray) -> np.ndarray:
        buffer = b"".join(bucket.field("signature").to_pylist())
        signatures = np.frombuffer(buffer, minhash.SIGNATURE_TYPE).reshape(
            len(bucket), -1
        )
        return minhash.group_signatures(signatures, min_agreement)

    member_list = F.sort_array(F.collect_list(F.struct("node", "signature"))).alias(
        "members"
    )
    return _find_edges_in_groups(
        shuffle_join(members, nodes, "node").groupBy("bucket").agg(member_list),
        label_members,
    )


def find_rare_shingle_edges(
    texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Connect each of ``texts`` (node, text) to the lowest node id sharing each prefix shingle.

    The positional filter drops an edge if the text has too many rarer shingles to be similar to any
    node with that shingle, which separates texts generated from the same template. Counts for a
    bounded number of the most frequent shingles are sent to every task for ranking. Each edge
    includes its ``shingle``.
    """

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, list]]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                sets = minhash.compute_shingle_sets(
                    batch["text"][chunk], config.shingle_words
                )
                yield batch["node"][chunk].to_numpy(), [
                    shingles.view(np.int64) for shingles in sets
                ]

    @releases_memory
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in iter_shingle_sets(batches):
            shingles, partial_counts = np.unique(
                np.concatenate(sets), return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "uses": partial_counts})

    counts = texts.mapInArrow(count_shingles, "shingle long, uses long")
    counts = (
        counts.groupBy("shingle").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    most_common = counts.orderBy(F.desc("uses"), "shingle").limit(_MAX_COMMON_SHINGLES)
    lookup = most_common.toArrow().sort_by("shingle")
    common_shingles = lookup["shingle"].to_numpy()
    common_counts = lookup["uses"].to_numpy()

    @releases_memory
    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in iter_shingle_sets(batches):
            prefixes = [
                minhash.select_prefix_shingles(
                    shingles, config.percent, common_shingles, common_counts
                )
                for shingles in sets
            ]
            prefix_lengths = [len(prefix) for prefix in prefixes]
            sizes = np.repeat([len(shingles) for shingles in sets], prefix_lengths)
            ranks = np.concatenate([np.arange(length) for length in prefix_lengths])
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(prefixes),
                    "one": np.repeat(nodes, prefix_lengths),
                    "size": sizes,
                    "reach": minhash.max_candidate_size(sizes, ranks, config.percent),
                }
            )

    prefix_index = texts.mapInArrow(
        explode_prefixes, "shingle long, one long, size long, reach long"
    )
    prefix_index = store(prefix_index, "rare-shingles")
    shingle_stats = prefix_index.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("one").alias("other"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    matches = join_aggregate(
        prefix_index, shingle_stats.filter("holders > 1"), "shingle"
    )
    candidates = matches.filter("reach >= least_size AND size <= greatest_reach")
    return candidates.select("one", "other", "shingle")


def _required_block_count(config: SimilarityConfig) -> Column:
    """Return an aggregate for the number of blocks a group needs so that each fits in one task."""
    by_nodes = F.count("*") / config.block_nodes
    by_shingles = F.sum("n_shingles") / config.block_shingles
    return F.ceil(F.greatest(by_nodes, by_shingles))


def _group_into_blocks(
    texts: DataFrame, output_column: str, key: list[str] = _BLOCK_KEY
) -> DataFrame:
    """Return one row per component block, collecting its nodes and texts into ``output_column``."""
    member_list = F.sort_array(F.collect_set(F.struct("node", "text")))
    return texts.groupBy(key).agg(member_list.alias(output_column))


def _find_edges_within_blocks(blocks: DataFrame, config: SimilarityConfig) -> DataFrame:
    def label_members(members: pa.StructArray) -> np.ndarray:
        sets = minhash.compute_shingle_sets(members.field("text"), config.shingle_words)
        return minhash.group_sets(sets, config.percent)

    return _find_edges_in_groups(blocks, label_members)


def _probe_blocks(
    probes: DataFrame, blocks: DataFrame, key: list[str], config: SimilarityConfig
) -> DataFrame:
    """Batch ``probes`` into full blocks and compare each with the ``blocks`` sharing its key."""
    block_counts = probes.groupBy(key).agg(_required_block_count(config).alias("parts"))
    partition_id = F.pmod(F.xxhash64(*key, "node"), "parts")
    partitioned = join_aggregate(probes, block_counts, key).withColumn(
        "part", partition_id
    )
    block_pairs = shuffle_join(
        _group_into_blocks(partitioned, "guests", [*key, "part"]), blocks, key
    )
    return _find_edges_within_blocks(
        block_pairs.select(F.concat("guests", "own").alias("members")), config
    )


def partner_blocks(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return, for each of ``nodes``, every ``block`` of ``texts`` that may contain a similar text.

    These are the blocks in the node's component that share one of its prefix shingles. A shingle in
    more than ``config.bucket_nodes`` blocks yields a null block instead, meaning all blocks.
    """
    prefix_shingles = find_rare_shingle_edges(texts, config, store).selectExpr(
        "one AS node", "shingle"
    )
    block_shingles = store(
        shuffle_join(prefix_shingles, texts.select("node", *_BLOCK_KEY), "node"),
        "block-shingles",
    )
    join_key = ["component", "shingle"]
    block_index = block_shingles.select(*join_key, "block").distinct()
    index_with_counts = join_aggregate(
        block_index,
        block_index.groupBy(join_key).agg(F.count("*").alias("homes")),
        join_key,
    )
    block = F.when(F.col("homes") <= config.bucket_nodes, F.col("block")).alias("block")
    probe_shingles = shuffle_join(block_shingles.drop("block"), nodes, "node")
    routes = join_aggregate(
        probe_shingles, index_with_counts.select(*join_key, block).distinct(), join_key
    )
    return store(routes.select("node", "block").distinct(), "partner-blocks")


def _find_edges_across_blocks(
    texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Verify edges in components that span multiple blocks, two blocks at a time.

    Each block is first compared with its component's first block, which is a random sample. The
    largest group in that sample is the *core*, and in a component of near duplicates almost every
    node joins it in this pass. Edges within the core cannot change the groups, so only non-core
    nodes are then compared with other blocks. If there are few, they probe every block. If there
    are many, as in a long chain of revisions, each is routed only to its ``partner_blocks``, which
    finds the same edges.
    """

    @releases_memory
    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sample, block in zip(batch["sample"], batch["own"]):
                members = pa.concat_arrays([sample.values, block.values])
                sets = minhash.compute_shingle_sets(
                    members.field("text"), config.shingle_words
                )
                core_root = np.bincount(
                    minhash.group_sets(sets[: len(sample)], config.percent)
                ).argmax()
                labels = minhash.group_sets(sets, config.percent)
                nodes = members.field("node").to_numpy()
                is_non_core = (labels != labels[core_root]) & (
                    np.arange(len(members)) >= len(sample)
                )
                yield pa.record_batch(
                    {"one": nodes, "other": nodes[labels], "outside": is_non_core}
                )

    blocks = _group_into_blocks(texts, "own")
    first_blocks = texts.groupBy("component").agg(F.min("block").alias("block"))
    samples = _group_into_blocks(
        shuffle_join(texts, first_blocks, _BLOCK_KEY), "sample"
    )
    comparisons = shuffle_join(blocks, samples, "component").select("sample", "own")
    comparisons = store(
        comparisons.mapInArrow(compare_with_sample, f"{_EDGE_SCHEMA}, outside boolean"),
        "core-links",
    )

    edges = comparisons.drop("outside")
    non_core_nodes = comparisons.filter("outside").selectExpr("one AS node")
    probes = shuffle_join(texts.drop("block"), non_core_nodes, "node")
    block_counts = probes.groupBy("component").agg(
        _required_block_count(config).alias("load")
    )
    if block_counts.filter(F.col("load") > _MAX_UNROUTED_BLOCKS).count():
        routes = shuffle_join(
            probes, partner_blocks(texts, non_core_nodes, config, store), "node"
        )
        routed_probes = routes.filter("block IS NOT NULL")
        probes = routes.filter("block IS NULL")
        edges = edges.union(_probe_blocks(routed_probes, blocks, _BLOCK_KEY, config))
    return edges.union(_probe_blocks(probes, blocks, ["component"], config))


def find_verified_edges(
    components: DataFrame, texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the edges within each candidate component, verified on full shingle sets.

    ``components`` maps each node to its component, and ``texts`` provides its text and n_shingles.
    A component too large for one task is hash-partitioned into blocks by node.
    """
    members = shuffle_join(components, texts, "node")
    block_counts = members.groupBy("component").agg(
        _required_block_count(config).alias("blocks")
    )
    nodes_with_counts = join_aggregate(
        components, block_counts.filter("blocks > 1"), "component", "left"
    )
    node_blocks = nodes_with_counts.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    block_texts = store(shuffle_join(node_blocks, texts, "node"), "blocks")
    single_block = block_texts.filter("block IS NULL")
    multi_block = block_texts.filter("block IS NOT NULL")
    edges = _find_edges_within_blocks(
        _group_into_blocks(single_block, "members"), config
    )
    return (
        edges.union(_find_edges_across_blocks(multi_block, config, store))
        if multi_block.count()
        else edges
    )
