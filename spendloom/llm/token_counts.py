"""Token counting cached by content digest, so that no text is encoded twice within a run or across runs.

The cache is an append-only Parquet table of content digests and counts, partitioned by tokenizer digest.
Duplicate entries written by concurrent jobs are harmless.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    get_bytes_and_offsets,
    split_and_dictionary_encode,
    row_sums,
)
from spendloom.llm.batches import map_texts, slice_by_size, to_valid_utf8
from spendloom.llm.steps import Steps, document_key, prepare_lookup_table
from spendloom.operators.relational import aggregate, join_null_safe, stack
from spendloom.sources.filesystem import Folder, escape_glob

_SLICE_BYTES = 2**24
_ENCODER_BYTES = 2**15


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with the vocabulary's native library, without BOS/EOS tokens, truncation or padding."""

    vocabulary: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str | Path) -> TokenCounter:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def version(self) -> str:
        """A digest of everything that affects the counts: the vocabulary file and the library version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.vocabulary
        ).hexdigest()

    def __reduce__(self) -> tuple:
        """Exclude the loaded encoder when pickling for executors."""
        return type(self), (self.vocabulary, self.is_sentencepiece)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._encodes_words_apart:
            return pa.array(self._count_each(texts))
        data, offsets = get_bytes_and_offsets(texts)
        words, word_offsets = split_and_dictionary_encode(
            data, offsets, _spaces_after_words(data)
        )
        return pa.array(
            row_sums(
                self._count_each(words.dictionary)[words.indices.to_numpy()],
                word_offsets,
            )
        )

    @cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self.is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    @cached_property
    def _encodes_words_apart(self) -> bool:
        """Whether a space after a word is always a pre-token boundary, so each distinct word can be encoded once."""
        if self.is_sentencepiece:
            return False
        config = json.loads(self.vocabulary)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and not any(
                token["rstrip"] or " " in token["content"]
                for token in config.get("added_tokens", ())
            )
        )

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODER_BYTES
        ):
            if self.is_sentencepiece:
                encoded = self._encoder.encode(
                    texts[batch_slice].to_pylist(), num_threads=1
                )
            else:
                encoded = self._encoder.encode_batch_fast(
                    texts[batch_slice].to_pylist(), add_special_tokens=False
                )
            counts[batch_slice] = list(map(len, encoded))
        return counts


class CountCache:
    """A single tokenizer's partition of the cache in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, counter: TokenCounter) -> None:
        self._spark = spark
        self._path = (
            Folder(spark, f"{folder}/tokenizer={counter.version}").create().path
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the cache. Entries appended later are not visible in this DataFrame."""
        return self._spark.read.schema("digest binary, n_tokens bigint").parquet(
            escape_glob(self._path)
        )

    def append(self, entries: DataFrame) -> None:
        entries.select("digest", "n_tokens").write.mode("append").parquet(self._path)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, cache_folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row, and cache any new counts.

    Content is normalised only in ways that do not affect the count: null becomes the empty string (zero tokens),
    and invalid UTF-8 is repaired. Texts are never truncated. Each input row yields one output row, even if its id is
    null or duplicated, and other columns are ignored. Empty input gives an empty result and leaves the cache unchanged.
    """
    scratch = Steps(docs.sparkSession)
    cache = CountCache(docs.sparkSession, cache_folder, counter)
    texts = docs.select(document_key().alias("key"), to_valid_utf8().alias("text"))
    digests = scratch.materialize(
        texts.selectExpr(
            "key",
            "unhex(sha2(text, 256)) AS digest",
            "bigint(octet_length(text)) AS n_bytes",
        )
    )
    keys = aggregate(digests, ["digest", "key"], "count(*) > 1 AS is_repeated")
    unique_digests = aggregate(
        keys, ["digest"], "min(struct(is_repeated, key)) AS source"
    ).select("digest", "source.*")
    cached_counts = aggregate(cache.read(), ["digest"], "min(n_tokens) AS n_tokens")
    lookup_results = scratch.materialize(
        unique_digests.join(cached_counts, "digest", "left")
    )
    cache_misses = scratch.materialize(
        lookup_results.filter("n_tokens IS NULL").drop("n_tokens")
    )
    counts = lookup_results.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS was_cached"
    )
    if uncached := _get_uncached_texts(texts, cache_misses):
        n_tokens = map_texts(counter, "bigint", F.col("text"), slice_bytes=_SLICE_BYTES)
        new_counts = scratch.materialize(
            stack(uncached).select("digest", n_tokens.alias("n_tokens"))
        )
        cache.append(new_counts)
        counts = counts.unionByName(new_counts.withColumn("was_cached", F.lit(False)))
    return join_null_safe(digests, counts, ["digest"]).select(
        "key.doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _get_uncached_texts(texts: DataFrame, cache_misses: DataFrame) -> list[DataFrame]:
    """Return one row per uncached ``digest`` with its ``text``. Only duplicate rows need a second shuffle."""
    n_unique, n_repeated = cache_misses.selectExpr(
        "count_if(NOT is_repeated)", "count_if(is_repeated)"
    ).first()
    uncached = texts.join(prepare_lookup_table(cache_misses), "key")
    unique = uncached.filter("NOT is_repeated")
    deduplicated = uncached.filter("is_repeated").dropDuplicates(["digest"])
    return [
        df for df, count in ((unique, n_unique), (deduplicated, n_repeated)) if count
    ]


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow visible ASCII or U+00C0 to U+07FF. Neither range contains whitespace."""
    after_word = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )
    return np.flatnonzero((data[2:] == 0x20) & after_word) + 2
