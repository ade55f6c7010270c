"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If fingerprints are split into ``max_distance + 1`` blocks, any two within that Hamming distance agree on a whole
block. Distinct fingerprints are therefore bucketed by each block's value, and candidate pairs are verified per bucket.

Oversized buckets are split recursively in the same way, on the bits that still vary among their members. No match
is lost, and blocks grow longer only where the corpus is large or has a dense cluster of near-duplicates.
A bucket emits at most one edge per member rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import expand_counts, row_sums
from spendloom.llm.batches import map_texts, slice_by_size, to_valid_utf8
from spendloom.llm.steps import Steps, unique_column_name
from spendloom.llm.terms import Terms, term_alphabet
from spendloom.operators.components import connected_components
from spendloom.operators.relational import aggregate, join_null_safe, stack

_ALPHABET = term_alphabet(gaps=rb"[\x20\x09-\x0D]")
_PAIR_BATCH_SIZE = 2**21
_BUCKET_KEY = ["mask", "value"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints of ``width``-word shingles match within a Hamming distance of ``max_distance``.

    Buckets with more than ``bucket_size`` fingerprints are split further, which affects the cost but not the result.
    """

    width: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or self.bucket_size < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "width and bucket size must be positive, and the distance between 0 and 63"
            )

    def fingerprint(self, texts: Column) -> Column:
        """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, duplicates included.

        A shingle is its ASCII-lowercased words joined by spaces. A text with fewer than ``width`` words is a single
        shingle, and a text without words has fingerprint zero.
        """
        return map_texts(
            partial(_compute_fingerprints, width=self.width, seed=self.seed),
            "bigint",
            texts,
        )


def simhash_components(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero, which is matched like any other. Long texts are not truncated, and
    duplicate rows are preserved. A ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored, and empty input gives an empty result.
    """
    scratch = Steps(docs.sparkSession)
    df = scratch.materialize(
        docs.select("doc_id", simhash.fingerprint(to_valid_utf8()).alias("fingerprint"))
    )
    minima = _component_minima(
        df.withColumnRenamed("doc_id", "member"), simhash, scratch
    )
    return join_null_safe(df, minima, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_simhash_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the ``simhash_components``, unchanged.

    Ties are broken by a hash of all columns.
    """
    scratch = Steps(docs.sparkSession)
    key_col = unique_column_name(docs, "member")
    row_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.md5(F.to_json(F.struct("*")))
    )
    df = scratch.materialize(
        docs.select(
            row_key.alias("member"),
            simhash.fingerprint(to_valid_utf8()).alias("fingerprint"),
        )
    )
    minima = (
        _component_minima(df, simhash, scratch)
        .select(F.col("first").alias(key_col))
        .distinct()
    )
    canonical_df = docs.withColumn(key_col, row_key).join(
        scratch.materialize(minima).hint("shuffle_hash"), key_col, "left_semi"
    )
    return (
        canonical_df.groupBy(F.to_json(key_col))
        .agg(F.first(F.struct(docs["*"])).alias(key_col))
        .select(f"{key_col}.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHash, scratch: Steps
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct ``fingerprints`` with the same components as the full similarity graph."""
    n_blocks = simhash.max_distance + 1
    max_size = simhash.bucket_size
    edge_dfs = []
    initial_masks = fingerprints.sparkSession.sql(
        f"SELECT {_block_masks_sql('-1L', n_blocks)}"
    ).first()[0]
    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(initial_masks).cast("array<bigint>")).alias("mask"),
    )
    while True:
        entries = entries.selectExpr("*", "fingerprint & mask AS value")
        agg_exprs = (
            "min(fingerprint) AS least",
            "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
        )
        buckets = aggregate(
            entries, _BUCKET_KEY, "count(*) AS size", *agg_exprs
        ).filter("size > 1")
        masks = f"IF(size > {max_size} AND bit_count(varying) >= {n_blocks}, {_block_masks_sql('varying', n_blocks)}, NULL)"
        members = scratch.materialize(
            join_null_safe(
                entries, buckets.selectExpr("*", f"{masks} AS masks"), _BUCKET_KEY
            )
        )

        small_buckets = aggregate(
            members.filter(f"size <= {max_size}"),
            _BUCKET_KEY,
            "collect_list(fingerprint) AS members",
        )
        verify_pairs = partial(_verify, max_distance=simhash.max_distance)
        edge_dfs.append(
            small_buckets.select("members").mapInArrow(
                verify_pairs, "a bigint, b bigint"
            )
        )
        # If an oversized bucket has too few varying bits to split, all its members match each other.
        edge_dfs.append(
            members.filter(f"size > {max_size} AND masks IS NULL").selectExpr(
                "fingerprint AS a", "least AS b"
            )
        )

        oversized_df = members.filter("masks IS NOT NULL")
        if oversized_df.isEmpty():
            return stack(edge_dfs)
        entries = oversized_df.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        ).distinct()


def _block_masks_sql(varying_bits: str, n_blocks: int) -> str:
    """Build SQL for block masks that split ``varying_bits`` round-robin. Each mask also covers all constant bits."""
    bit_positions = (
        f"filter(sequence(0, 63), place -> getbit({varying_bits}, place) = 1)"
    )
    block_positions = (
        f"filter({bit_positions}, (place, turn) -> turn % {n_blocks} = block)"
    )
    mask = f"aggregate({block_positions}, ~({varying_bits}), (mask, place) -> mask | shiftleft(1L, place))"
    return f"transform(sequence(0, {n_blocks - 1}), block -> {mask})"


def _component_minima(
    df: DataFrame, simhash: SimHash, output_scratch: Steps
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum ``member`` of its connected component."""
    with Steps(df.sparkSession) as scratch:
        nodes = scratch.materialize(
            aggregate(df, ["fingerprint"], "min(member) AS member")
        )
        roots = connected_components(
            find_spanning_edges(nodes.select("fingerprint"), simhash, scratch), scratch
        )
        joined_df = nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        components = scratch.materialize(
            joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        minima = join_null_safe(
            components,
            aggregate(components, ["root"], "min(member) AS first"),
            ["root"],
        )
        return output_scratch.materialize(minima.select("fingerprint", "first"))


def _compute_fingerprints(texts: pa.Array, width: int, seed: int) -> pa.Array:
    words = Terms.of(texts, _ALPHABET)
    n_remaining, (_, positions) = words.room, expand_counts(words.counts)
    starts = np.flatnonzero((n_remaining >= width) | (positions == 0))
    word_list = pa.LargeListArray.from_arrays(
        [0, len(n_remaining)], words.strings.cast(pa.large_binary())
    )
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = np.append(0, np.cumsum(pc.binary_length(words.strings).to_numpy() + 1))
    spans = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + np.minimum(n_remaining[starts], width)] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed)),
        np.uint64,
    )
    return pa.array(
        _majority_bits(hashes, starts.searchsorted(words.offsets)).astype(np.int64)
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes. Each sum counts two bit positions, one per 32-bit lane."""
    thresholds = np.diff(offsets) // 2
    majorities = np.zeros(len(offsets) - 1, np.uint64)
    for bit in range(32):
        packed_counts = row_sums(hashes >> bit & (1 << 32 | 1), offsets)
        for position, counts in (
            (bit, packed_counts.astype(np.uint32)),
            (bit + 32, packed_counts >> 32),
        ):
            majorities |= (counts > thresholds).astype(np.uint64) << position
    return majorities


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify pairs within many small buckets at once, emitting an edge from each member to its component's minimum."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for bucket_slice in slice_by_size(sizes**2 // 2, _PAIR_BATCH_SIZE):
            members = batch["members"][bucket_slice].flatten().to_numpy()
            right, lag = expand_counts(expand_counts(sizes[bucket_slice])[1])
            left = right - lag - 1
            is_match = (
                np.bitwise_count((members[right] ^ members[left]).view(np.uint64))
                <= max_distance
            )
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = nodes[
                _label_components(
                    len(nodes), node_ids[right[is_match]], node_ids[left[is_match]]
                )
            ]
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
