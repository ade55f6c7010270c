"""Count frequent word n-grams exactly, using two passes to avoid shuffling the text of rare n-grams.

1. The corpus is split into *blocks* of bounded size. Each block hashes its n-grams to a hash *partition* and a
   32-bit fingerprint (*tag*), and its counters are shuffled by partition.
2. Each partition merges its counters into a Misra-Gries summary whose capacity exceeds its total count (``mass``)
   divided by the threshold, so no frequent n-gram is lost. It then emits the candidate tags for each block.
3. Each block counts its candidate n-grams by their actual words, and Spark sums the partial counts.

Tag collisions can only cause false positives, which the second pass resolves. The candidate set grows with the
corpus, so it is neither broadcast nor collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    get_bytes_and_offsets,
    hash_spans,
    mix64,
    counts_to_offsets,
    row_sums,
    mark_run_starts,
)
from spendloom.llm.batches import to_valid_utf8
from spendloom.llm.misra_gries import compute_capacity, summarise
from spendloom.llm.steps import Steps
from spendloom.llm.terms import Terms, term_alphabet
from spendloom.operators.relational import aggregate

BLOCK_BYTES = 3 * 2**20
UNKNOWN_LANGUAGE = "und"

# Each block emits one row per partition. Beyond this many partitions, increase their size up to the summary's
# memory limit before adding more.
AMPLE_PARTITIONS = 1024
MAX_BLOCKS_PER_PARTITION = 32

_ALPHABET = term_alphabet(gaps=rb"[\x20\x09]", breaks=rb"[.,;:!?\x0A-\x0D]")
_BATCH_BYTES = 2**24
_ROW_OVERHEAD_BYTES = 16
_TAG_BITS = 32


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` words with at least ``min_count`` ``occurrences``.

    Texts are split into segments at line breaks and ``.,;:!?``, then into words at spaces and tabs. ASCII letters
    are lowercased. A phrase is ``n_words`` words joined by spaces; it never crosses a segment boundary, and its
    occurrences may overlap. The empty phrase holds the language's total word count.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted, an oversized text
    gets its own block, other columns are ignored, and empty input produces an empty result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    with Steps(docs.sparkSession, _BATCH_BYTES) as scratch:
        texts = scratch.materialize(_assign_blocks(docs, block_bytes))
        n_blocks = texts.selectExpr("nvl(sum(size), 0)").first()[0] // block_bytes + 1
        passes = _CountingPasses(min_count, max_words, choose_partition_count(n_blocks))
        counters = texts.drop("size").mapInArrow(
            passes.count_tags,
            "partition bigint, block bigint, mass bigint, tags binary, counts binary",
        )
        # Stream each partition's counters twice, to merge and then to filter them, so no task has to buffer them.
        candidates = scratch.materialize(
            counters.withColumn(
                "mass", F.expr("sum(mass) OVER (PARTITION BY partition)")
            )
            .selectExpr("*", "explode(array(0, 1)) AS turn")
            .sortWithinPartitions("partition", "turn")
            .mapInArrow(
                passes.find_survivors, "block bigint, partition bigint, tags binary"
            )
        )
        blocks = (
            texts.drop("size").groupBy("block").cogroup(candidates.groupBy("block"))
        )
        partial_counts = blocks.applyInArrow(
            lambda block, block_candidates: passes.count_survivors(
                block, block_candidates
            ),
            "lang string, phrase string, n bigint",
        )
        totals = aggregate(
            partial_counts, ["lang", "phrase"], "sum(n) AS occurrences"
        ).filter(f"occurrences >= {min_count}")
        n_words_expr = "IF(phrase = '', 0, size(split(phrase, ' '))) AS n_words"
        return Steps(docs.sparkSession).materialize(
            totals.selectExpr("lang", "phrase", n_words_expr, "occurrences")
        )


def choose_partition_count(n_blocks: int) -> int:
    """Return the number of hash partitions for ``n_blocks`` blocks. This affects performance but not the result."""
    return max(
        min(n_blocks, AMPLE_PARTITIONS), math.ceil(n_blocks / MAX_BLOCKS_PER_PARTITION)
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign consecutive rows a ``block`` id by cumulative size. Duplicates are distributed like any other rows."""

    def compute_block_indices(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total_bytes = 0
        for batch in sizes:
            offsets = total_bytes + counts_to_offsets(batch.to_numpy())
            total_bytes = offsets[-1]
            yield pa.array(offsets[1:] // block_bytes)

    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), to_valid_utf8().alias("text"))
    texts_with_size = texts.selectExpr(
        "*", f"bigint(octet_length(text)) + {_ROW_OVERHEAD_BYTES} AS size"
    )
    return texts_with_size.withColumn(
        "block",
        F.xxhash64(
            F.spark_partition_id(), F.arrow_udf(compute_block_indices, "bigint")("size")
        ),
    )


@dataclass(frozen=True)
class _CountingPasses:
    """Executor-side functions for both passes. A *slot* packs a partition id (high bits) and a tag (low bits)."""

    min_count: int
    max_words: int
    n_partitions: int

    def count_tags(self, texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count tags per block, capped at ``min_count`` so very common words do not inflate a partition's total."""
        for block in _split_batches_by_key(texts, "block"):
            ngrams = _BlockNgrams.of(block["lang"], block["text"])
            all_slots = np.concatenate(
                [slots for _, slots in ngrams.slots(self.max_words, self.n_partitions)]
            )
            slots, counts = np.unique(all_slots, return_counts=True)
            partitions = (slots >> _TAG_BITS).astype(np.int64)
            counts = np.minimum(counts, self.min_count)
            offsets = np.append(np.flatnonzero(mark_run_starts(partitions)), len(slots))
            yield pa.record_batch(
                {
                    "partition": partitions[offsets[:-1]],
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "mass": row_sums(counts, offsets),
                    "tags": _pack_rows(slots.astype(np.uint32), offsets),
                    "counts": _pack_rows(counts.astype(self._count_type), offsets),
                }
            )

    def find_survivors(
        self, counters: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def get_group_key(batch: pa.RecordBatch) -> list[int]:
            return [batch[name][0].as_py() for name in ("partition", "mass", "turn")]

        groups = groupby(
            _split_batches_by_key(counters, "partition", "turn"), get_group_key
        )
        for (_, total_count, _), batches in groups:
            tag_counts = (
                (
                    _unpack_values(batch["tags"], np.uint32),
                    _unpack_values(batch["counts"], self._count_type),
                )
                for batch in batches
            )
            candidate_tags = pa.array(
                summarise(
                    tag_counts, compute_capacity(total_count, self.min_count)
                ).reaching(self.min_count)
            )
            for batch in next(groups)[1]:
                data, offsets = get_bytes_and_offsets(batch["tags"])
                tags = data.view(np.uint32)
                is_candidate = pc.is_in(tags, candidate_tags).to_numpy(
                    zero_copy_only=False
                )
                sizes = row_sums(is_candidate, offsets // tags.itemsize)
                packed_tags = _pack_rows(tags[is_candidate], counts_to_offsets(sizes))
                yield batch.select(["block", "partition"]).append_column(
                    "tags", packed_tags
                ).filter(sizes > 0)

    def count_survivors(self, block: pa.Table, candidates: pa.Table) -> pa.Table:
        ngrams = _BlockNgrams.of(
            block["lang"].combine_chunks(), block["text"].combine_chunks()
        )
        data, offsets = get_bytes_and_offsets(candidates["tags"].combine_chunks())
        tags = data.view(np.uint32)
        partitions = candidates["partition"].to_numpy().astype(np.uint64)
        candidate_slots = pa.array(
            np.repeat(partitions, np.diff(offsets) // tags.itemsize) << _TAG_BITS | tags
        )
        count_tables = [ngrams.count(np.arange(len(ngrams.room)), 0)]
        for width, (starts, slots) in enumerate(
            ngrams.slots(self.max_words, self.n_partitions), 1
        ):
            count_tables.append(
                ngrams.count(
                    starts[
                        pc.is_in(slots, candidate_slots).to_numpy(zero_copy_only=False)
                    ],
                    width,
                )
            )
        return pa.concat_tables(count_tables)

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)


@dataclass(frozen=True)
class _BlockNgrams:
    """A block's words, each with its language and the maximum length (``room``) of an n-gram starting there."""

    langs: pa.DictionaryArray
    words: pa.DictionaryArray
    room: np.ndarray

    @classmethod
    def of(cls, langs: pa.Array, texts: pa.Array) -> _BlockNgrams:
        terms = Terms.of(texts, _ALPHABET)
        words = terms.strings.cast(pa.string()).dictionary_encode()
        return cls(langs.dictionary_encode().take(terms.owners), words, terms.room)

    def slots(
        self, max_words: int, n_partitions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram start positions and slots for each width from 1 to ``max_words``."""
        hashes = _hash_strings(self.langs)
        word_hashes = _hash_strings(self.words)
        for offset in range(max_words):
            hashes = mix64(hashes + np.roll(word_hashes, -offset))
            starts = np.flatnonzero(self.room > offset)
            yield starts, hashes[starts] % np.uint64(n_partitions << _TAG_BITS)

    def count(self, starts: np.ndarray, width: int) -> pa.Table:
        """Count the n-grams of ``width`` words at ``starts``, grouping by language and words rather than by hash."""
        word_columns = {
            f"word_{offset}": self.words.indices.take(starts + offset)
            for offset in range(width)
        }
        codes = pa.table({"lang": self.langs.indices.take(starts), **word_columns})
        groups = codes.group_by(codes.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self.words.dictionary.take(groups[name]) for name in word_columns] or [
            pa.repeat("", len(groups))
        ]
        langs = self.langs.dictionary.take(groups["lang"]).cast(pa.string())
        return pa.table(
            {
                "lang": langs,
                "phrase": pc.binary_join_element_wise(*words, " "),
                "n": groups["count_all"],
            }
        )


def _hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(strings.dictionary)
    return hash_spans(data, offsets[:-1], offsets[1:])[strings.indices.to_numpy()]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of any column in ``keys`` changes."""
    for batch in batches:
        starts = np.flatnonzero(
            mark_run_starts(*(batch[name].to_numpy() for name in keys))
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of numbers into a binary value to avoid per-element serialization in Spark."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_values(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return get_bytes_and_offsets(packed)[0].view(dtype)
