"""Predefined queries over a directory of ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.

Each takes ``(spark, data_dir)`` and applies one operator to a whole table. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm.collocations import mine_collocations
from spendloom.llm.jaccard_join import jaccard_join
from spendloom.llm.lexical_search import search_documents
from spendloom.llm.mixing import plan_mix
from spendloom.llm.pages.extraction import extract_main_text
from spendloom.llm.pieces.coding import encode_pieces
from spendloom.llm.pieces.vocabulary import Vocabulary
from spendloom.llm.pii.detection import find_personal_data
from spendloom.llm.pii.examples import bootstrap_examples
from spendloom.llm.pii.rules import KINDS
from spendloom.llm.pii.tagger import Tagger
from spendloom.llm.quality_classifier import QualityClassifier
from spendloom.llm.quality_rules import score_documents
from spendloom.llm.simhash import simhash_components
from spendloom.llm.substring_dedup import remove_repeated_substrings
from spendloom.llm.token_counts import TokenCounter, count_tokens
from spendloom.llm.top_k_search import quantise, top_k_search
from spendloom.sources.filesystem import escape_glob
from spendloom.sources.scratch import ScratchSpace

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
LENGTH_CLASS = "floor(log2(coalesce(n_chars, length(text))))"

# Unoptimised DuckDB reference implementation of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Unoptimised DuckDB reference implementation of ``phrase_collocations``.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
        FROM pieces, range(1, 5) AS widths(width)
    )
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), scored AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = s.lang AND longer.phrase != s.phrase AND 100 * longer.a >= 80 * s.a
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""

# Unoptimised DuckDB reference implementation of ``benchmark_matches``.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
    )
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // total))) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS total FROM postings)
), scored AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier to ``labels.quality`` on the training split. The only metadata feature is the recorded length."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {HELD_OUT}")
        .selectExpr("doc_id", "quality AS label")
    )
    return QualityClassifier.fit(
        read_table(spark, data_dir, "documents"), labels, metadata=[LENGTH_CLASS]
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens``, and whether the ids decode to its text."""
    encoded_df = encode_pieces(
        docs, Vocabulary.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_folder: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. Without a ``cache_folder``, use a temporary cache for this run."""
    counter = TokenCounter.load(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    cache_folder = cache_folder or ScratchSpace(spark).new_path("token-counts")
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), counter, cache_folder
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix with source weights 1, 2 and 3."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using a classifier trained without the 20% holdout."""
    score = fit_quality_classifier(spark, data_dir).score
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of base-pattern spans, all spans, and the learnt span count."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(
        docs.select("doc_id", "text"), Tagger.train(bootstrap_examples(docs))
    )

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> NOT s.learnt) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learnt",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted quality rules."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_documents(read_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(f"vec_id % {query_every} = 0"), vectors, k)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing every 200-byte substring that occurs more than once in the corpus."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, as the likeliest sources of contamination."""
    return search_documents(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3 per edge)."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
