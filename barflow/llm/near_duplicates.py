"""Near-duplicate document detection with HyperMinHash.

1. Each text's shingles are summarized in a 512-byte sketch. Documents with identical shingle sets share one node.
2. Sketches that share an LSH band of registers are compared, and those with a high estimated similarity are clustered.
   If a band's bucket is too large for one task, as happens with a common passage, all its members join one cluster.
3. Within each cluster, every pair with a high estimate is verified against its full shingle sets.

No step materializes all pairs: comparisons emit spanning forests, and large clusters are tiled (see
:mod:`barflow.llm.linking`). A cluster that turns out to be mostly unlinked is split by prefix filtering, which
separates members that share only frequent shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm import hyperminhash
from barflow.llm.frames import join_results, document_key, settle, unpack_row, utf8
from barflow.llm.linking import TILE_LOAD, find_links_in_tiles, find_matching_components
from barflow.llm.tasks import map_rows, sorted_distinct, hash_windows, hash_words
from barflow.operators.components import connected_components
from barflow.operators.skew import lookup_join
from barflow.session import materialize

# Number of shingles that count as one unit of tile load.
_SHINGLES_PER_LOAD = 1000
_SKETCHES_SCHEMA = (
    "key binary, doc_id bigint, n_shingles bigint, digest binary, registers binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Words are split on ASCII whitespace, with A to Z lowercased. A shorter text is a single shingle.

    With the defaults, a pair exactly at the threshold shares no band about twice in a million. A pair is skipped
    if its estimate is more than ``margin`` (over five standard errors) below the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 5
    margin: float = 0.15

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_registers <= hyperminhash.BUCKETS:
            raise ValueError(
                f"the bands must take between 1 and {hyperminhash.BUCKETS} registers in all"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of a text's distinct shingles, in ascending order."""
        return sorted_distinct(
            hash_windows(hash_words(text.lower().split()), self.shingle_words)
        )

    def sketches(self, documents: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's key and id, with the size, digest and sketch registers of its shingle set."""
        for key, doc_id, text in documents:
            shingles = self.shingles(text)
            registers = (
                hyperminhash.build_sketch(shingles).tobytes() if len(shingles) else None
            )
            yield key, doc_id, len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), registers

    def shingles_in_cluster(self, members: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each node with its shingle hashes, salted by cluster id so that clusters do not share them."""
        for node, cluster, text in members:
            yield node, self.shingles(text).view(np.int64) ^ cluster

    def by_estimate(self, sizes: Sequence[int], sketches: Sequence[bytes]) -> Callable:
        """Build a matcher that accepts pairs whose estimated similarity is at least the threshold minus ``margin``."""
        sizes = np.array(sizes)
        registers = np.frombuffer(
            b"".join(sketches), hyperminhash.REGISTER_DTYPE
        ).reshape(len(sizes), -1)

        def filter_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            estimates = hyperminhash.estimate_jaccard(
                registers[query], sizes[query], registers[candidates], sizes[candidates]
            )
            return candidates[estimates >= self.percent / 100 - self.margin]

        return filter_candidates

    def by_full_sets(
        self, sizes: Sequence[int], sketches: Sequence[bytes], texts: Sequence[bytes]
    ) -> Callable:
        """Build a matcher that prefilters pairs by estimate, then verifies their exact Jaccard similarity."""
        filter_candidates, sizes = self.by_estimate(sizes, sketches), np.array(sizes)
        vocabulary, codes = np.unique(
            np.concatenate([self.shingles(text) for text in texts]), return_inverse=True
        )
        shingle_sets = np.split(codes, np.cumsum(sizes[:-1]))
        query_mask = np.zeros(len(vocabulary), bool)

        def verify_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_candidates(query, candidates)
            query_mask[shingle_sets[query]] = True
            overlap = np.array(
                [
                    np.count_nonzero(query_mask[shingle_sets[candidate]])
                    for candidate in candidates
                ]
            )
            query_mask[shingle_sets[query]] = False
            return candidates[
                100 * overlap
                >= self.percent * (sizes[query] + sizes[candidates] - overlap)
            ]

        return verify_candidates


def _find_candidate_clusters(
    shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by LSH banding and estimated similarity."""
    band_bytes = likeness.band_registers * hyperminhash.REGISTER_DTYPE.itemsize
    bands = shingle_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(likeness.bands - 1)))
    ).select(
        "node",
        F.xxhash64(
            "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("group"),
    )
    # Deduplicate buckets that have the same members.
    buckets = (
        bands.groupBy("group")
        .agg(
            F.count("*").alias("group_load"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .filter("group_load > 1")
        .groupBy("group_load", "first", "all")
        .agg(F.min("group").alias("group"))
    )
    members = bands.join(buckets, "group")
    is_oversized = F.col("group_load") > TILE_LOAD.get(shingle_sets.sparkSession)
    candidates = members.filter(~is_oversized).join(shingle_sets, "node")
    candidates = candidates.select(
        "group", "group_load", "node", F.lit(1).alias("load"), "n_shingles", "registers"
    )
    oversized_links = members.filter(is_oversized).select("node", "first")
    return connected_components(
        find_links_in_tiles(candidates, likeness.by_estimate).union(oversized_links)
    )


def _parts(likeness: SimilarityConfig, members: DataFrame) -> DataFrame:
    """Split clusters by prefix filtering, which loses no link, and return the ``component`` of each ``node``.

    Each text's shingles are ranked by descending frequency in its cluster. In both texts of a pair, the rank of the
    rarest shared shingle is then at least the size of their overlap. For a threshold ``t``, a link requires an
    overlap of at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller.
    """
    texts = members.select("node", "group", "text")
    shingle_arrays = materialize(
        map_rows(
            texts, likeness.shingles_in_cluster, "node bigint, shingles array<bigint>"
        )
    )
    shingles = shingle_arrays.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")

    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("bigint")
    )
    ranked = lookup_join(shingles, shared_shingles, ["shingle"]).withColumn(
        "rank", rank
    )
    scaled_min_overlap = likeness.percent * F.col("size").cast("bigint")
    probe_prefix = ranked.filter(100 * F.col("rank") >= scaled_min_overlap)
    index_prefix = probe_prefix.filter(
        (100 + likeness.percent) * F.col("rank") >= 2 * scaled_min_overlap
    )
    min_nodes = index_prefix.groupBy("shingle").agg(F.min("node").alias("first"))
    return connected_components(
        lookup_join(probe_prefix, min_nodes, ["shingle"]).select("node", "first")
    )


def _find_verified_components(
    shingle_sets: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` with a verified link. Texts are fetched only for clustered nodes."""
    clustered = (
        _find_candidate_clusters(shingle_sets, likeness)
        .toDF("node", "group")
        .join(shingle_sets, "node")
    )
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
    members = texts.dropDuplicates(["key"]).join(clustered, "key")
    members = members.select("node", "group", load, "n_shingles", "registers", "text")
    return find_matching_components(
        members, likeness.by_full_sets, take_apart=partial(_parts, likeness)
    )


def _assign_components(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = documents.select(
        document_key(), F.col("doc_id").cast("bigint"), utf8().alias("text")
    )
    sketches = materialize(map_rows(texts, likeness.sketches, _SKETCHES_SCHEMA))
    shingle_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("least_id"), F.min("key").alias("key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = shingle_sets.join(
        _find_verified_components(shingle_sets, texts, likeness), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    min_ids = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    component_by_digest = lookup_join(labelled, min_ids, ["component"]).select(
        "digest", "component_id"
    )
    return (
        sketches.join(component_by_digest, "digest", "left")
        .select(
            "key",
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the minimum id in the document's connected component, and the document with that id is
    ``kept``. A null or blank text has no shingles and no links. Rows are distinguished by their texts, so a
    duplicate id does not create a link. A null id is never the minimum, and is kept only if its component has no
    non-null id.
    """
    return settle(
        documents.sparkSession, lambda: _assign_components(documents, likeness)
    ).drop("key")


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, deduplicated by id and text."""

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_components(documents, likeness).groupBy("key", "kept").count()
        )
        return key_counts.filter(~F.col("kept") | (F.col("count") > 1))

    duplicate_keys = settle(documents.sparkSession, find_duplicate_keys)
    flagged = join_results(documents, duplicate_keys)
    unique_docs = unpack_row(flagged.filter(F.col("kept").isNull()))
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    return unique_docs.union(
        unpack_row(
            flagged.filter("kept").withColumn("copy", row_number).filter("copy = 1")
        )
    )
