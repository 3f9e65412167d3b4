"""Group near-duplicate documents with MinHash (Broder, 1997), without enumerating all pairs.

1. Compute a signature for each text. Texts with identical shingle sets collapse into one *node*.
2. Bucket nodes by LSH band and compare full signatures within each bucket. A bucket too large for
   one task is not truncated: its nodes are instead connected by their rarest shingles, which
   separates texts that only share a passage without losing any true match.
3. Compute the connected components of the candidate edges, and verify edges within each component
   on the full shingle sets.
4. The connected components of the verified edges are the near-duplicate groups.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import minhash, near_links
from wickline.llm.batches import slice_texts, sanitize_text
from wickline.llm.components import connected_components
from wickline.llm.documents import (
    document_key,
    join_aggregate,
    shuffle_join,
    get_unique_column_name,
)
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.workers import releases_memory
from wickline.runtime import Store, materialize, scratch_tables


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, shingle count, shingle set digest and signature."""

    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    @releases_memory
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                sets = minhash.compute_shingle_sets(texts[chunk], config.shingle_words)
                signatures = minhash.compute_signatures(
                    sets, config.n_hashes, config.seed
                )
                columns = {
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": [signature.tobytes() for signature in signatures],
                }
                yield pa.record_batch(columns).to_struct_array()

    sketches = docs.select(
        document_key().alias("document"), sketch_udf(sanitize_text()).alias("sketch")
    )
    return sketches.select("document", "sketch.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct non-empty set, with its ``first`` document (null ids last)."""
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("unnumbered"), "document"
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(sort_key.alias("first"), "n_shingles", "signature")).alias(
                "node"
            )
        )
        .select("digest", "node.*", F.monotonically_increasing_id().alias("node"))
    )


def _fetch_node_texts(
    candidate_nodes: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Join each candidate node to its shingle count and the text of its first document."""
    node_keys = shuffle_join(
        candidate_nodes, nodes.select("node", "n_shingles", "first.document"), "node"
    )
    texts = docs.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    return (
        shuffle_join(node_keys, texts, "document")
        .withColumn("text", sanitize_text())
        .drop("document")
    )


def _find_edges(
    nodes: DataFrame, docs: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return enough verified edges to connect each group. Fetches only candidate texts, once."""
    members = store(near_links.bucket_members(nodes, config), "bucket-members")
    overflow_nodes = members.filter("bucket IS NULL").select(
        "node", F.lit(True).alias("crowded")
    )
    candidate_edges = near_links.signature_links(
        members.filter("bucket IS NOT NULL"), nodes, config
    )
    candidate_edges = store(candidate_edges, "signature-links")
    endpoints = candidate_edges.select(F.explode(F.array("one", "other")), F.lit(False))
    candidate_nodes = (
        overflow_nodes.union(endpoints)
        .groupBy("node")
        .agg(F.bool_or("crowded").alias("crowded"))
    )
    texts = store(_fetch_node_texts(candidate_nodes, nodes, docs), "candidate-texts")
    if overflow_nodes.count():
        overflow_edges = near_links.find_rare_shingle_edges(
            texts.filter("crowded"), config, store
        )
        candidate_edges = candidate_edges.union(overflow_edges.drop("shingle"))
    return near_links.find_verified_edges(
        connected_components(candidate_edges, store), texts, config, store
    )


def _select_group_representatives(
    nodes: DataFrame, groups: DataFrame, store: Store
) -> DataFrame:
    """Map each node's ``digest`` to the key of the first document in its group."""
    node_groups = store(
        shuffle_join(nodes.drop("signature"), groups, "node", "left"), "groups"
    )
    connected = node_groups.filter("component IS NOT NULL")
    singletons = node_groups.filter("component IS NULL")
    representatives = connected.groupBy("component").agg(F.min("first").alias("first"))
    assignments = join_aggregate(
        connected.drop("first"), representatives, "component"
    ).unionByName(singletons)
    return assignments.select("digest", F.col("first.document").alias("leader"))


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and representative key (``leader``)."""
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, config), "sketches")
        nodes = store(_build_nodes(sketches), "nodes")
        groups = connected_components(_find_edges(nodes, docs, config, store), store)
        assignments = shuffle_join(
            sketches,
            _select_group_representatives(nodes, groups, store),
            "digest",
            "left",
        )
        representative = F.coalesce("leader", "document").alias("leader")
        return materialize(
            assignments.select("document", "n_shingles", representative),
            "near-duplicates",
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per input row, with only doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. A text that is null or has no words has no shingles and no edges. A
    component's id is null only if all its ids are null. Rows with duplicate ids are grouped by
    their own texts. Other columns are ignored, and empty input gives empty output.
    """
    doc_id = F.col("document.doc_id")
    component_id = F.col("leader.doc_id")
    is_representative = doc_id.eqNullSafe(component_id).alias("kept")
    assignments = _assign_representatives(docs, config)
    return assignments.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, choosing one with the smallest id. Columns are unchanged."""
    key_column = get_unique_column_name(docs, "_document")
    duplicate_keys = (
        _assign_representatives(docs, config)
        .filter("document != leader")
        .select(F.col("document").alias(key_column))
    )
    unique_docs = docs.withColumn(key_column, document_key()).dropDuplicates(
        [key_column]
    )
    return shuffle_join(unique_docs, duplicate_keys, key_column, "left_anti").drop(
        key_column
    )
