"""Near-duplicate document clustering, using HyperMinHash LSH for candidates and exact Jaccard for verification.

1. Sketch every document in one scan. Link documents with identical shingle sets and keep one representative.
2. Split the sketches into LSH bands. Documents that match on a band share a bucket.
3. In hot buckets, compare each document with one well-connected hub. This resolves a large cluster of
   near-duplicates with one comparison per member.
4. Compare the remaining pairs in each bucket that are not yet known to be connected, in tiles of bounded size.
5. Compute the connected components of the links.

Each comparison first estimates similarity from the registers, so text is only reread for documents in a candidate
pair. Pairs are only generated within a tile, which returns no more links than it has members. Bucket sizes are not
capped, and step 3 affects the cost but not the result.

Words are runs of non-space characters, after lowercasing A-Z. A text shorter than the shingle size yields one
shingle. Texts without words are never linked. Rows with a null ``doc_id`` are never linked either, and are kept. Rows
that share an id are treated as versions of one document and share its component. For other edge cases, see
:mod:`oddhours.llm`.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.llm import hyperminhash
from oddhours.llm.batches import (
    make_arrow_udf,
    distinct,
    flatten_bytes,
    list_array,
    map_texts,
    find_key_runs,
    struct_array,
    rebatch_by_key,
    sanitize_text,
)
from oddhours.llm.components import connected_components
from oddhours.llm.hot_keys import aggregate_for_skew_join
from oddhours.llm.words import NON_SPACE, ngram_hashes, hash_words
from oddhours.operators.joins import join_lookup
from oddhours.sources.scratch import drop_materialized, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A tile holds two blocks. Each document has weight 1, or 1 per ``_SHINGLES_PER_UNIT`` shingles if it is long.
DOCUMENTS_PER_BLOCK = 500
HOT_BUCKET_THRESHOLD = 250

_SHINGLES_PER_UNIT = 1000
_PAIRS_PER_BATCH = 1024
_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, registers: binary>"
_SHINGLE_SET_SCHEMA = "struct<n_shingles: bigint, registers: binary, shingles: binary>"
# Within a tile, each left-side document is compared with the right-side documents not known to be in its group.
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, doc_id bigint, group bigint, band int, on_left boolean, on_right boolean"
_TILE_ASSIGNMENT_COLUMNS = [
    field.split()[0] for field in _TILE_ASSIGNMENT_SCHEMA.split(",")
]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Each component is
    identified by its smallest ``doc_id``, an integer, and that document is kept. A null or empty text has no
    shingles and forms a singleton component.
    """
    sketches, roots = _cluster_documents(
        docs, _Comparer(shingle_words, threshold), block_documents, crowded_bucket
    )
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(roots.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    sketches, roots = _cluster_documents(
        docs,
        _Comparer(shingle_words, threshold),
        DOCUMENTS_PER_BLOCK,
        HOT_BUCKET_THRESHOLD,
    )
    rows_per_id = sketches.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(rows_per_id.where("count > 1").select("doc_id"))
    drop_materialized(sketches)
    retained_docs = join_lookup(docs, roots.select("doc_id"), "doc_id", "anti")
    if duplicate_ids.isEmpty():
        return retained_docs
    versions = join_lookup(retained_docs, duplicate_ids, "doc_id", "semi").groupBy(
        "doc_id"
    )
    deduplicated = versions.agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    ).select("row.*")
    return join_lookup(retained_docs, duplicate_ids, "doc_id", "anti").union(
        deduplicated
    )


def _cluster_documents(
    docs: DataFrame, comparer: "_Comparer", block_size: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and the component ``root`` of each document that is not itself a root."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketched = texts.select(
        "doc_id", map_texts("text", comparer.sketches, _SKETCH_SCHEMA).alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = materialize(
        linkable.groupBy("digest", "n_shingles", "registers").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    members = materialize(_find_shared_buckets(unique_docs, comparer, hot_threshold))

    def find_links(assignments: DataFrame) -> DataFrame:
        return _find_verified_links(assignments, unique_docs, texts, comparer)

    hub_links = _link_to_hubs(members, find_links, block_size, hot_threshold)
    links = find_links(
        _assign_bucket_tiles(_with_groups(members, hub_links), block_size)
    )
    min_ids = unique_docs.select("digest", F.col("doc_id").alias("a"))
    exact_links = (
        linkable.select("digest", F.col("doc_id").alias("b"))
        .join(min_ids.hint("merge"), "digest")
        .select("a", "b")
    )
    roots = connected_components(
        (links if hub_links is None else links.union(hub_links)).union(exact_links)
    )
    drop_materialized(unique_docs)
    drop_materialized(members)
    return sketches, roots.withColumnRenamed("node", "doc_id")


def _find_shared_buckets(
    unique_docs: DataFrame, comparer: "_Comparer", hot_threshold: int
) -> DataFrame:
    """Compute each document's weight and LSH bucket keys, then apply :func:`_build_bucket_lists`."""
    weight = F.greatest(
        F.lit(1), F.ceil(F.col("n_shingles") / _SHINGLES_PER_UNIT)
    ).alias("weight")
    bucket_keys = make_arrow_udf(comparer.band_keys, "array<bigint>")(
        "registers"
    ).alias("buckets")
    return _build_bucket_lists(
        unique_docs.select("doc_id", weight, bucket_keys), hot_threshold
    )


def _build_bucket_lists(docs: DataFrame, hot_threshold: int) -> DataFrame:
    """Return one row per document with only its shared ``buckets``, omitting documents that share none.

    ``weight`` is the document's contribution to a block's size. ``crowds`` lists its hot buckets, and ``reach`` is
    their total weight.
    """
    members = docs.select(F.explode("buckets").alias("bucket"), "doc_id", "weight")
    sizes = aggregate_for_skew_join(
        members, "bucket", F.count("*").alias("size"), F.sum("weight").alias("load")
    ).where("size > 1")
    is_hot = F.col("size") > hot_threshold
    return (
        members.join(sizes, "bucket")
        .groupBy("doc_id", "weight")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(F.when(is_hot, F.col("bucket"))).alias("crowds"),
            F.sum(F.when(is_hot, F.col("load"))).alias("reach"),
        )
    )


def _link_to_hubs(
    members: DataFrame, find_links: Callable, block_size: int, hot_threshold: int
) -> DataFrame | None:
    """Return links from hubs ``a`` to documents ``b``, one per ``b``, or ``None`` if there are no hot buckets.

    Iterates while each round links at least a quarter of its documents and the remainder exceeds one tile.
    """
    hub_links = None
    hot_docs = members.where("reach IS NOT NULL")
    while n_hot_docs := hot_docs.count():
        new_links = find_links(_assign_hub_tiles(hot_docs, block_size))
        hub_links = new_links if hub_links is None else hub_links.union(new_links)
        n_linked = new_links.count()
        if 4 * n_linked < n_hot_docs or n_hot_docs - n_linked <= 2 * block_size:
            break
        unlinked = hot_docs.join(
            new_links.select(F.col("b").alias("doc_id")).hint("merge"), "doc_id", "anti"
        )
        unlinked = _build_bucket_lists(
            unlinked.withColumn("buckets", F.col("crowds")), hot_threshold
        )
        hot_docs = materialize(unlinked.where("reach IS NOT NULL"))
    return hub_links


def _assign_hub_tiles(hot_docs: DataFrame, block_size: int) -> DataFrame:
    """Assign each document to a tile with its hub, the member of its hot buckets with the highest ``reach``.

    The document with the most bucket neighbours is the likely source of the copies.
    """
    members = hot_docs.select(F.explode("crowds").alias("bucket"), "doc_id", "reach")
    bucket_hubs = aggregate_for_skew_join(
        members, "bucket", F.max(F.struct("reach", "doc_id")).alias("hub")
    )
    doc_hubs = (
        members.join(bucket_hubs, "bucket")
        .groupBy("doc_id")
        .agg(F.max("hub").alias("hub"))
    )
    tile = F.xxhash64(
        "hub.doc_id", _block_number(F.ceil(F.col("hub.reach") / block_size))
    ).alias("tile")
    assignments = doc_hubs.select(
        tile, F.posexplode(F.array("hub.doc_id", "doc_id")).alias("side", "seated")
    ).distinct()
    return assignments.selectExpr(
        "tile",
        "seated AS doc_id",
        "seated AS group",
        "0 AS band",
        "side = 0 AS on_left",
        "side = 1 AS on_right",
    )


def _with_groups(members: DataFrame, hub_links: DataFrame | None) -> DataFrame:
    """Add a ``group`` column. Documents in the same group are already known to be connected."""
    if hub_links is None:
        return members.withColumn("group", F.col("doc_id"))
    doc_hubs = hub_links.select(F.col("b").alias("doc_id"), "a")
    return members.join(doc_hubs.hint("merge"), "doc_id", "left").withColumn(
        "group", F.coalesce("a", "doc_id")
    )


def _assign_bucket_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each bucket into blocks and assign a tile to each block pair, unless both hold only its largest group."""
    members = members.select(
        F.explode("buckets").alias("bucket"), "doc_id", "group", "weight"
    )
    loads = members.groupBy("bucket", "group").agg(F.sum("weight").alias("load"))
    buckets = aggregate_for_skew_join(
        loads,
        "bucket",
        F.sum("load").alias("load"),
        F.max(F.struct("load", "group")).alias("largest"),
    )
    resolved_load = F.when(F.col("load") > block_size, F.col("largest.load")).otherwise(
        0
    )
    buckets = buckets.where("load > largest.load").select(
        "bucket",
        F.when(resolved_load > 0, F.col("largest.group")).alias("settled_group"),
        F.ceil((F.col("load") - resolved_load) / block_size).alias("open_blocks"),
        F.ceil(resolved_load / block_size).alias("settled_blocks"),
    )
    n_pending = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")
    is_resolved = F.col("group").eqNullSafe(F.col("settled_group"))
    block_pairs = members.join(buckets, "bucket").select(
        "bucket",
        "doc_id",
        "group",
        F.when(is_resolved, n_pending + _block_number(n_resolved))
        .otherwise(_block_number(n_pending))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_resolved, n_pending).otherwise(n_pending + n_resolved) - 1,
            )
        ).alias("other"),
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "doc_id",
        "group",
        "int(bucket & 255) AS band",
        "own <= other AS on_left",
        "own >= other AS on_right",
    )


def _block_number(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _find_verified_links(
    assignments: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    comparer: "_Comparer",
) -> DataFrame:
    """Find candidate pairs in each tile from the sketch registers, then verify them on the full shingle sets."""

    def map_tiles(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return materialize(
            df.repartition("tile").sortWithinPartitions("tile").mapInArrow(func, schema)
        )

    candidates = map_tiles(
        assignments.join(unique_docs.drop("digest").hint("merge"), "doc_id"),
        comparer.screen,
        _TILE_ASSIGNMENT_SCHEMA,
    )
    candidate_texts = join_lookup(texts, candidates.select("doc_id"), "doc_id", "semi")
    sets = candidate_texts.select(
        "doc_id",
        map_texts("text", comparer.full_sets, _SHINGLE_SET_SCHEMA).alias("set"),
    )
    sets = sets.select("doc_id", "set.*").distinct()
    links = map_tiles(
        candidates.join(sets.hint("merge"), "doc_id"),
        comparer.verify,
        "a bigint, b bigint",
    )
    drop_materialized(candidates)
    return links


class _Comparer:
    """Executor-side logic for sketching texts and comparing documents within a tile."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.numerator, self.denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.banding = hyperminhash.LshBanding(threshold)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as 64-bit hashes in ascending order."""
        hashes, offsets = hash_words(texts, NON_SPACE)
        shingles = ngram_hashes(hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else ngram_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
        return struct_array(
            n_shingles=pa.array(map(len, sets)),
            digest=digests,
            registers=_pack_registers(sets),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        packed = pa.array([shingles.tobytes() for shingles in sets])
        return struct_array(
            n_shingles=pa.array(map(len, sets)),
            registers=_pack_registers(sets),
            shingles=packed,
        )

    def band_keys(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for registers in batches:
            keys = self.banding.keys(_unpack_registers(registers))
            yield list_array(
                keys.ravel(), np.arange(len(keys) + 1) * self.banding.bands
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the tile assignments of documents that belong to a candidate pair in their tile."""
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(batch.num_rows, bool)
            for tile, left, right in self._promising_pairs(batch):
                is_candidate[tile][left] = is_candidate[tile][right] = True
            yield batch.select(_TILE_ASSIGNMENT_COLUMNS).filter(is_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the verified candidate pairs in each tile."""
        for batch in rebatch_by_key(batches, "tile"):
            doc_ids, groups = batch["doc_id"].to_numpy(), batch["group"].to_numpy()
            links = [
                doc_ids[tile][pair]
                for tile, left, right in self._promising_pairs(batch)
                for pair in self._spanning_links(
                    batch["shingles"][tile], groups[tile].copy(), left, right
                )
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    def _promising_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each tile with candidate pairs, yield its row slice and the pairs' left and right indices within it."""
        column_names = ("group", "band", "on_left", "on_right", "n_shingles")
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
        columns.append(_unpack_registers(batch["registers"]))
        for tile in find_key_runs(batch["tile"].to_numpy()):
            left, right = self._pairs_of_tile(*(column[tile] for column in columns))
            if len(left):
                yield tile, left, right

    def _pairs_of_tile(
        self, group, band, on_left, on_right, size, registers
    ) -> tuple[np.ndarray, np.ndarray]:
        left_idx = np.flatnonzero(on_left)[:, None]
        right_idx = np.flatnonzero(on_right)
        is_mirrored = on_right[left_idx] & on_left[right_idx] & (left_idx > right_idx)
        size_mask = self._reaches(
            np.minimum(size[left_idx], size[right_idx]),
            np.maximum(size[left_idx], size[right_idx]),
        )
        rows, columns = np.nonzero(
            (group[left_idx] != group[right_idx]) & ~is_mirrored & size_mask
        )
        left = left_idx[rows, 0]
        right = right_idx[columns]
        is_candidate = np.zeros(len(left), bool)
        keys = None
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            a = left[start : start + _PAIRS_PER_BATCH]
            b = right[start : start + _PAIRS_PER_BATCH]
            estimate, n_used = hyperminhash.estimate_jaccard(
                registers[a], registers[b], size[a], size[b]
            )
            similar_idx = np.flatnonzero(
                hyperminhash.may_reach_threshold(self.threshold, estimate, n_used)
            )
            if len(similar_idx):
                # Deduplicate pairs that share several buckets by keeping only the lowest band.
                keys = self.banding.keys(registers) if keys is None else keys
                first_shared_band = (
                    keys[a[similar_idx]] == keys[b[similar_idx]]
                ).argmax(1)
                is_candidate[start + similar_idx] = (
                    first_shared_band >= band[a[similar_idx]]
                )
        return left[is_candidate], right[is_candidate]

    def _spanning_links(
        self, sets: pa.Array, group: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator:
        """Verify pairs on their full shingle sets, skipping pairs already connected by earlier links."""
        data, offsets = flatten_bytes(sets)
        codes, unique_shingles = pd.factorize(data.view(np.uint64))
        shingles = list_array(codes, offsets // 8)
        size = np.diff(offsets) // 8
        in_doc = np.zeros(len(unique_shingles), np.uint8)
        for pairs in find_key_runs(left):
            doc, candidates = left[pairs.start], right[pairs]
            candidates = candidates[group[candidates] != group[doc]]
            if not len(candidates):
                continue
            doc_codes = shingles[doc].values.to_numpy()
            candidate_sets = shingles.take(candidates)
            in_doc[doc_codes] = 1
            overlap = np.add.reduceat(
                in_doc[candidate_sets.values.to_numpy()],
                candidate_sets.offsets.to_numpy()[:-1],
                dtype=np.int64,
            )
            in_doc[doc_codes] = 0
            for candidate in candidates[
                self._reaches(overlap, size[doc] + size[candidates] - overlap)
            ].tolist():
                if group[candidate] != group[doc]:
                    group[group == group[candidate]] = group[doc]
                    yield [doc, candidate]

    def _reaches(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return self.denominator * intersection_size >= self.numerator * union_size


def _pack_registers(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hyperminhash.compute_registers(shingles).tobytes() for shingles in sets]
    )


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return flatten_bytes(packed)[0].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)
