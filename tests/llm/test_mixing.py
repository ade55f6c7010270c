from __future__ import annotations

import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash

from spendloom.llm import mixing, queries
from spendloom.llm.mixing import apply_mix, plan_mix
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, split_words


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, rounding_group_sizes = by_source[source], Counter()
        for row in rows:
            rounding_group_sizes[row["doc_id"], row["size"]] += row["size"]
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
            assert not row["size"] or abs(row["copies"] - target / sizes[source]) < 1
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(rounding_group_sizes.values()) / 2 + 1e-6
        )


def test_source_mix_query_is_within_half_a_document_of_each_target(
    spark, small_data, sample_texts
):
    mix = queries.source_mix(spark, small_data)
    plan = mix.toArrow().to_pylist()
    assert {row["doc_id"]: row["size"] for row in plan} == {
        k: len(split_words(t)) for k, t in sample_texts.items()
    }
    assert_meets_targets(plan)
    assert "Python" not in explain_plan(mix)


def test_deep_sampling_tree_preserves_total_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rows = [
        (doc_id, "w " * (1 if doc_id % 2 else 20), "hot") for doc_id in range(4_000)
    ]
    plan = (
        plan_mix(make_documents(spark, rows), {"hot": 1}, scale=1.3)
        .toArrow()
        .to_pylist()
    )
    assert sum(row["taken"] for row in plan) == pytest.approx(1.3 * 42_000, abs=10)
    for size in (1, 20):
        assert sum(
            row["copies"] for row in plan if row["size"] == size
        ) / 2_000 == pytest.approx(1.3, abs=0.04)


def test_copy_counts_match_reference_pivotal_sampling(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    plan = plan_mix(
        make_documents(spark, [(key, "w " * (1 + key % 9)) for key in range(60)]),
        (1,),
        scale=1.375,
    )
    rows = plan.selectExpr(
        "pmod(xxhash64(key, 0, 'node'), 15)", "xxhash64(key, 0)", "doc_id", "size"
    ).collect()
    sizes = {doc_id: size for _, _, doc_id, size in rows}
    masses = {doc_id: 0.375 * size for doc_id, size in sizes.items()}
    candidates = [row[:3] for row in rows]
    for depth in range(3):
        pivots = {}
        for node, key_hash, candidate in sorted(candidates):
            _, pivot = pivots.setdefault(node, (key_hash, candidate))
            if pivot == candidate:
                continue
            total = masses[pivot] + masses[candidate]
            min_mass = max(total - sizes[candidate], 0)
            max_mass = min(total, sizes[pivot])
            seed = xxhash.xxh64_intdigest(struct.pack("<q", key_hash), 42)
            random_bits = xxhash.xxh64_intdigest(struct.pack("<i", depth), seed)
            round_up = (
                random_bits / 2**64 * (max_mass - min_mass) < masses[pivot] - min_mass
            )
            masses[pivot] = max_mass if round_up else min_mass
            masses[candidate] = total - masses[pivot]
            if (
                masses[pivot] == sizes[pivot]
                if round_up
                else masses[candidate] < sizes[candidate]
            ):
                pivots[node] = (key_hash, candidate)
        candidates = [(node // 4, *pivot) for node, pivot in pivots.items()]
    assert sum(0 < masses[key] < sizes[key] for key in sizes) <= 1
    assert dict(collect_rows(plan, "doc_id", "copies")) == {
        key: 1 + (2 * masses[key] >= sizes[key]) for key in sizes
    }


def test_plan_is_independent_of_partitioning_and_varies_with_seed(spark, configure):
    docs = make_documents(
        spark,
        [(doc_id, "w " * (1 + doc_id % 7), f"s{doc_id % 2}") for doc_id in range(60)],
    )
    baseline = sorted(collect_rows(plan_mix(docs, (1, 2)), "doc_id", "copies"))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        sorted(collect_rows(plan_mix(docs.repartition(5), (1, 2)), "doc_id", "copies"))
        == baseline
    )
    assert (
        sorted(collect_rows(plan_mix(docs, (1, 2), seed=1), "doc_id", "copies"))
        != baseline
    )


def test_named_weights_exclude_unlisted_sources_and_redistribute_capped_excess(spark):
    docs = make_documents(
        spark, [(1, "w " * 2, "small"), (2, "w " * 10, None), (3, "w " * 14, "unnamed")]
    )
    plan = plan_mix(docs, {"small": 9, None: 1})
    assert_rows_equal(
        collect_rows(plan, "doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 20.0, 2), (3, 0.0, 0)],
    )


def test_mixing_runs_entirely_in_jvm(odd_docs, written_plans):
    result_plan = explain_plan(apply_mix(odd_docs, plan_mix(odd_docs, (1, 2, 3))))
    assert len(written_plans) >= 5
    assert not [
        op
        for op in ("Python", "Pandas", "InArrow")
        if op in "".join([*written_plans, result_plan])
    ]


def test_edge_case_rows_are_planned_and_copied_unchanged(odd_docs):
    plan = plan_mix(odd_docs, (1, 2, 3))
    rows = plan.toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_meets_targets(rows)
    mixed = apply_mix(odd_docs, plan).toArrow()
    assert mixed.column_names == odd_docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(odd_docs)
    )
    expected = [
        (row["doc_id"], row["source"]) for row in rows for _ in range(row["copies"])
    ]
    assert_rows_equal(collect_rows(mixed, "doc_id", "source"), expected)


def test_empty_input_returns_empty_mix(no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, (1, 2, 3))).count() == 0
