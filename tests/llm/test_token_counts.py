from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from spendloom.llm import queries, token_counts
from spendloom.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents

EDGE_CASE_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "é",
    "'s",
    "'",
    "1",
    "!",
    "語",
    "<|endoftext|>",
)


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(queries.tokenizer_path(name))
    if name.endswith(".model"):
        return [
            len(ids)
            for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(
                texts
            )
        ]
    return [
        len(encoding)
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.load(queries.tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library_on_whitespace_edge_cases(name):
    rng = Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5_000)
    ]
    assert TokenCounter.load(queries.tokenizer_path(name))(
        pa.array(texts)
    ).to_pylist() == reference_token_counts(name, texts)


def test_query_counts_tokens_for_every_document(spark, small_data, sample_texts):
    counts = reference_token_counts(
        queries.COUNTING_TOKENIZER, list(sample_texts.values())
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(sample_texts.items(), counts)
    ]
    assert_rows_equal(queries.token_counts(spark, small_data), expected)


def test_handles_edge_case_rows_and_caches_each_distinct_text_once(
    spark, odd_docs, counter, tmp_path
):
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    counts = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    expected = [
        (row[0], len(text.encode()), n, False)
        for row, text, n in zip(EDGE_CASE_ROWS, texts, counts)
    ]
    assert_rows_equal(count_tokens(odd_docs, counter, str(tmp_path)), expected)
    assert CountCache(spark, str(tmp_path), counter).read().count() == len(set(texts))


def test_subsequent_run_tokenizes_only_cache_misses(
    spark, counter, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    first_cache, second_cache = (
        CountCache(spark, str(tmp_path / name), counter) for name in ("first", "second")
    )
    count_tokens(
        make_documents(spark, [(1, "old text")]), counter, str(tmp_path / "first")
    )
    # Cache a deliberately wrong count, twice, to verify that it is looked up rather than recomputed.
    wrong_count_df = first_cache.read().selectExpr("digest", "99L AS n_tokens")
    second_cache.append(wrong_count_df.union(wrong_count_df))
    docs_df = make_documents(spark, [(2, "old text"), (3, "new text"), (4, "new text")])
    counts_df = count_tokens(docs_df, counter, str(tmp_path / "second"))
    assert_rows_equal(counts_df, [(2, 8, 99, True), (3, 8, 2, False), (4, 8, 2, False)])
    assert second_cache.read().count() == 3


def test_duplicate_texts_are_tokenized_once(spark, counter, tmp_path, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)
    original_map_texts = token_counts.map_texts

    def spy_map_texts(compute, *args, **kwargs):
        return original_map_texts(
            lambda texts: n_encoded.add(len(texts)) or compute(texts), *args, **kwargs
        )

    monkeypatch.setattr(token_counts, "map_texts", spy_map_texts)
    docs_df = make_documents(
        spark,
        [(None, "over and over")] * 5_000
        + [(1, "twice"), (1, "twice"), (2, "twice"), (3, "once")],
    )
    assert count_tokens(docs_df, counter, str(tmp_path)).count() == 5_004
    assert n_encoded.value == 3


def test_cache_is_isolated_per_tokenizer(spark, counter, tmp_path):
    docs_df = make_documents(spark, [(1, "12345")])
    count_tokens(docs_df, counter, str(tmp_path))
    other_counter = TokenCounter.load(queries.tokenizer_path(queries.PIECE_MODEL))
    assert collect_rows(count_tokens(docs_df, other_counter, str(tmp_path))) == [
        (1, 5, 6, False)
    ]


def test_empty_input_returns_no_rows(no_docs, counter, tmp_path):
    assert count_tokens(no_docs, counter, str(tmp_path)).count() == 0
