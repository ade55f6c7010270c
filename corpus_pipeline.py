"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve the input columns, regardless of their names,
and handle texts of any length without truncation. They require ``doc_id``, ``text``, ``source`` and ``n_chars``, all
of which are nullable. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.jaccard_join import drop_near_duplicates
from spendloom.llm.mixing import apply_mix, plan_mix
from spendloom.llm.pii.detection import redact
from spendloom.llm.pii.examples import bootstrap_examples
from spendloom.llm.pii.tagger import Tagger
from spendloom.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    encode_documents,
    fit_quality_classifier,
    read_table,
)
from spendloom.llm.steps import Steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Null text is scored as empty text, and duplicate rows get the same result.
    """
    return fit_quality_classifier(spark, sf_dir).keep(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group and one copy of duplicate rows. Texts without words are kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact(docs, Tagger.train(bootstrap_examples(docs)))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each row appears zero to three times with its original id. A null source is treated as a separate source.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify them by decoding.

    Null and empty texts produce no tokens.
    """
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output in the shared directory.

    Each intermediate table is deleted as soon as the next stage completes.
    """
    scratch = Steps(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch:
            scratch = Steps(spark)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
