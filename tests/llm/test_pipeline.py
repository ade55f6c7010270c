from __future__ import annotations

from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from spendloom.llm import queries
from spendloom.llm.pii.rules import base_spans
from spendloom.sources.scratch import ScratchSpace
from tests.compare import collect_rows
from tests.llm.test_jaccard_join import reference_jaccard_join


def collect_stage_outputs(spark, docs, data_dir) -> list[list[dict]]:
    scratch = ScratchSpace(spark)
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.materialize(stage(spark, docs, data_dir))
        outputs.append(docs.toArrow().to_pylist())
    return outputs


def test_each_stage_applies_its_transformation(spark, small_data, sample_labels):
    docs = queries.read_table(spark, small_data, "documents")
    accepted, deduplicated, redacted, mixed, encoded = collect_stage_outputs(
        spark, docs, small_data
    )

    input_counts = Counter(sample_labels.values())
    accepted_counts = Counter(sample_labels.get(row["doc_id"]) for row in accepted)
    assert (
        accepted_counts[1] >= 0.99 * input_counts[1]
        and accepted_counts[0] <= 0.1 * input_counts[0]
    )

    clusters = reference_jaccard_join(
        [(row["doc_id"], row["text"]) for row in accepted]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {cluster_id for _, cluster_id, _ in clusters}
    )

    before, after = (
        {row["doc_id"]: row["text"] for row in rows}
        for rows in (deduplicated, redacted)
    )
    assert before.keys() == after.keys() and all(
        row["n_chars"] == len(row["text"]) for row in redacted
    )
    assert any(map(base_spans, before.values())) and not any(
        map(base_spans, after.values())
    )
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if sum(map(str.isdigit, text)) < 3
    )

    copies = Counter(row["doc_id"] for row in mixed)
    assert copies.keys() < after.keys() and 2 <= max(copies.values()) <= 3

    tokenizer = SentencePieceProcessor(
        model_file=str(queries.tokenizer_path(queries.PIECE_MODEL))
    )
    assert Counter(row["doc_id"] for row in encoded) == copies
    assert all(tokenizer.decode(row["ids"]) == after[row["doc_id"]] for row in encoded)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tiny_data):
    *_, encoded = collect_stage_outputs(spark, odd_docs, tiny_data)
    assert encoded and all(row["round_trip"] for row in encoded)


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tiny_data, monkeypatch
):
    input_paths = []

    def spy_stage(spark, docs, data_dir):
        input_paths.append(Path(docs.inputFiles()[0].removeprefix("file:")))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", spy_stage)] * 3)
    assert (
        corpus_pipeline.run(spark, tiny_data).count()
        == queries.read_table(spark, tiny_data, "documents").count()
    )
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_empty_corpus_returns_no_rows(spark, tiny_data, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, tiny_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
