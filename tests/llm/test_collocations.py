from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from spendloom.llm import frequent_phrases as phrases_module
from spendloom.llm import queries
from spendloom.llm.collocations import (
    MiningConfig,
    mine_collocations,
    rank_collocations,
)
from spendloom.llm.frequent_phrases import frequent_phrases, choose_partition_count
from spendloom.llm.misra_gries import Summary, compute_capacity, summarise
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows: list[tuple], mining: MiningConfig) -> list[tuple]:
    counts = reference_counts(rows, mining.max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= mining.min_count
    }
    absorbed = {
        (lang, subphrase)
        for (lang, words), freq in candidates.items()
        for subphrase in {words[i:j] for j in range(len(words) + 1) for i in range(j)}
        - {words}
        if 100 * freq >= mining.absorbed_percent * counts[lang, subphrase]
    }
    scored_by_lang: dict[str, list] = {}
    for lang, words in candidates.keys() - absorbed:
        freq, splits = counts[lang, words], [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(len(words))
        ]
        score, _, split = min(
            (2_000_000 * freq // sum(split), k, split)
            for k, split in enumerate(splits)
            if k
        )
        scored_by_lang.setdefault(lang, []).append(
            (-score, -freq, " ".join(words).encode(), split)
        )
    return [
        (lang, rank, phrase.decode(), -neg_freq, *split, counts[lang, ()], -neg_score)
        for lang, scored in scored_by_lang.items()
        for rank, (neg_score, neg_freq, phrase, split) in enumerate(
            sorted(scored)[: mining.per_language], 1
        )
    ]


def generate_small_vocab_corpus(seed: int, n_rows: int = 150) -> list[tuple]:
    """Generate synthetic texts from a small vocabulary so that phrases overlap, tie and subsume each other."""
    rng = Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new York city hall",
        "ad hoc",
        "～",
        "🙂 x",
        "x y",
        "z\x00",
    ]
    separators = [" ", " ", " ", " ", "\t", "  ", ", ", "\n", "\x0b", "!?"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(n_rows)
    )
    return [(rng.choice(["en", "de", None, "und", ""]), text) for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_summary_retains_frequent_keys_in_any_merge_order(seed):
    rng, threshold = np.random.default_rng(seed), 30
    stream = rng.permutation(
        np.append(rng.zipf(1.1, 30_000), np.repeat(np.arange(7, 57) << 20, 30))
    )
    stream, capacity = stream.astype(np.uint32), len(stream) // threshold + 1
    summaries = [
        Summary(*np.unique(chunk, return_counts=True))
        for chunk in np.array_split(stream, 40)
    ]
    while len(summaries) > 1:
        left, right = (summaries.pop(rng.integers(len(summaries))) for _ in range(2))
        summaries.append(left.merge(right, capacity))
    exact_counts = Counter(stream.tolist())
    summary = summaries[0]
    assert len(summary.keys) <= capacity < len(exact_counts) and summary.error > 0
    assert all(
        count <= exact_counts[key] <= count + summary.error
        for key, count in zip(summary.keys, summary.counts)
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        summary.reaching(threshold)
    )


@pytest.mark.parametrize("n_parts", [1, 7, 5000])
def test_summary_merges_are_independent_of_input_chunking(monkeypatch, n_parts):
    keys = np.random.default_rng(0).zipf(1.1, 10_500).astype(np.uint32)
    capacity = 1000
    expected = summarise([(keys, np.ones_like(keys))], capacity)
    batch_sizes = []
    original_merge = Summary.merge

    def spy_merge(acc: Summary, batch: Summary, capacity: int) -> Summary:
        batch_sizes.append(len(batch.keys))
        return original_merge(acc, batch, capacity)

    monkeypatch.setattr(Summary, "merge", spy_merge)
    actual = summarise(
        ((chunk, np.ones_like(chunk)) for chunk in np.array_split(keys, n_parts)),
        capacity,
    )
    assert batch_sizes == [1000] * 10 + [500]
    assert all(map(np.array_equal, actual, expected))


def test_partitions_grow_in_size_before_number_without_changing_phrase_counts(
    spark, monkeypatch
):
    assert [
        choose_partition_count(n_blocks) for n_blocks in (1, 200, 10_000, 320_001)
    ] == [1, 200, 1024, 10_001]
    monkeypatch.setattr(phrases_module, "AMPLE_PARTITIONS", 1)
    rows = generate_small_vocab_corpus(9)
    result = frequent_phrases(
        spark.createDataFrame(rows, "lang string, text string"), 5, 3, block_bytes=500
    )
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(rows, 3).items()
        if n >= 5
    ]
    assert_rows_equal(result, expected)


def test_summary_has_few_false_positives_and_raises_on_insufficient_capacity():
    keys = np.random.default_rng(0).zipf(1.1, 100_000).astype(np.uint32)
    stream = [(keys, np.ones(len(keys), np.uint8))]
    n_frequent = (np.unique(keys, return_counts=True)[1] >= 30).sum()
    assert (
        n_frequent
        <= len(summarise(stream, compute_capacity(len(keys), 30)).reaching(30))
        < 1.5 * n_frequent
    )
    with pytest.raises(ValueError, match="too small"):
        summarise(stream, 50).reaching(30)


@pytest.mark.parametrize(
    ("min_count", "block_bytes"), [(1, 2**22), (4, 3000), (300, 20_000)]
)
def test_frequent_phrases_are_counted_exactly(spark, min_count, block_bytes):
    rows = [
        *generate_small_vocab_corpus(1),
        *(("en", generate_text(400, seed)) for seed in range(30)),
        ("en", "la " * 2000),
    ]
    result = frequent_phrases(
        spark.createDataFrame(rows, "lang string, text string"),
        min_count,
        3,
        block_bytes,
    )
    counts = reference_counts(rows, 3).items()
    assert_rows_equal(
        collect_rows(result),
        [(lang, " ".join(w), len(w), n) for (lang, w), n in counts if n >= min_count],
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(3, 4, 80, 2000, 2000), MiningConfig(2, 5, 50, 7)]
)
def test_collocations_match_reference(spark, mining):
    rows = generate_small_vocab_corpus(2)
    result = mine_collocations(
        spark.createDataFrame(rows, "lang string, text string"), mining
    )
    assert_rows_equal(collect_rows(result), reference_collocations(rows, mining))


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 4 * 10**18 + 1
    left_freq = 9 * 10**18
    right_freq = 7 * 10**18 + 5
    counts = [
        ("en", "", 0, 2**63 - 1),
        ("en", "x", 1, left_freq),
        ("en", "y", 1, right_freq),
        ("en", "x y", 2, freq),
    ]
    phrases = spark.createDataFrame(
        counts, "lang string, phrase string, n_words int, occurrences bigint"
    )
    assert collect_rows(rank_collocations(phrases)) == [
        ("en", 1, "x y", freq, left_freq, right_freq, 2**63 - 1, 499_999)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mining = MiningConfig(min_count=2, block_bytes=1000)
    expected = reference_collocations(
        [(None, text) for _, text, _ in EDGE_CASE_ROWS], mining
    )
    docs_with_conflicting_columns = odd_docs.selectExpr(
        "*", "1 AS block", "'x' AS phrase", "2 AS rank"
    )
    assert_rows_equal(
        collect_rows(mine_collocations(docs_with_conflicting_columns, mining)), expected
    )
    for docs_without_words in (no_docs, odd_docs.filter("doc_id IN (1, 2, 3)")):
        assert collect_rows(mine_collocations(docs_without_words)) == []


def test_phrase_collocations_query_matches_sql(spark, small_data):
    result = queries.phrase_collocations(spark, small_data).toArrow()
    assert len(result) > 100
    assert_matches_sql(result, queries.PHRASE_COLLOCATIONS_SQL, small_data)
