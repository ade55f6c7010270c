"""Mix sources to target weights with pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

Suppose a source's target requires 1.4 copies of each document. Each gets one copy, plus a residual *mass* of 0.4
times its size. Residuals are resolved by pairwise dependent rounding: mass is randomly transferred between two
documents, preserving both expected values, until one is rounded up or down. The other carries over to the next pair.
Total mass is conserved, so a source ends within half a document of its target, whereas independent sampling would
miss it by many documents.

Rounding runs as a tree aggregation with ``FAN_IN`` candidates per node, so a source of any size is distributed
across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.steps import Steps, document_key, unique_column_name
from spendloom.llm.words import WORD_PATTERN
from spendloom.operators.ordering import with_running_total
from spendloom.operators.relational import aggregate, join_null_safe, stack

FAN_IN = 64

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. ``docs`` must also have a ``source`` column.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the sources in
    code point order, nulls last. A budget of ``scale`` times the total word count is split by weight. Each target is
    capped at ``max_copies`` times its source's word count, and the excess is redistributed to the other sources.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``copies``, ``taken`` (copies
    times size) and the join ``key`` for ``apply_mix`` per row. The result depends only on the rows and ``seed``.
    Null is treated as a regular source. Null and empty texts have size 0 and get the floor of their source's sampling
    rate. Rows with the same id (including null), text and source are rounded together. Texts are never split or
    truncated. Other columns are ignored, and empty input returns an empty plan.
    """
    scratch = Steps(docs.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = scratch.materialize(
        docs.select(_build_row_key().alias("key"), "source", word_count.alias("size"))
    )
    sources = scratch.materialize(
        aggregate(
            doc_sizes, ["source"], "sum(size) AS source_size", "count(*) AS n_docs"
        )
    )
    targets = scratch.materialize(
        _with_targets(_with_weights(sources, weights, scratch), scale, max_copies)
    )
    sampling_units = join_null_safe(
        aggregate(doc_sizes, ["source", "key"], "double(sum(size)) AS size"),
        targets,
        ["source"],
    )
    candidates = sampling_units.filter("size > 0 AND rate > floor(rate)").selectExpr(
        "source",
        f"pmod(xxhash64(key, {seed}, 'node'), ceil(n_docs / {FAN_IN})) AS node",
        f"struct(xxhash64(key, {seed}) AS ticket, key, size, size * (rate - floor(rate)) AS mass) AS open",
    )
    max_source_docs = sources.agg(F.max("n_docs")).first()[0] or 0
    rounded_up = _run_pivotal_sampling(candidates, max_source_docs, scratch).withColumn(
        "extra", F.lit(1)
    )
    plan = join_null_safe(
        doc_sizes.join(rounded_up, "key", "left"), targets, ["source"]
    )
    return plan.withColumn(
        "copies", F.expr("int(floor(rate)) + coalesce(extra, 0)")
    ).selectExpr(
        "key.document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as many times as ``plan`` specifies, preserving all columns regardless of name."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan.filter("copies > 0")
        .select("key", "copies")
        .distinct()
        .toDF(key_col, copies_col)
    )
    sampled_docs = docs.join(
        Steps(docs.sparkSession).materialize(copy_counts).hint("shuffle_hash"),
        _build_row_key() == F.col(key_col),
    )
    return sampled_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _build_row_key() -> Column:
    return F.struct(
        document_key().alias("document"), F.xxhash64("source").alias("source_hash")
    )


def _with_weights(sources: DataFrame, weights: Weights, scratch: Steps) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    weight_array = F.lit([float(weight) for weight in weight_values])
    if isinstance(weights, Mapping):
        position = F.array_position(
            F.array(*(F.col("source").eqNullSafe(name) for name in weights)), True
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.get(weight_array, (position - 1).cast("int")), F.lit(0.0)),
        )
    numbered_sources, _ = with_running_total(
        sources, [F.col("source").asc_nulls_last()], "1", scratch
    )
    return numbered_sources.withColumn(
        "weight",
        weight_array[((F.col("running_total") - 1) % len(weight_values)).cast("int")],
    )


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` and sampling ``rate``, redistributing capped sources' excess by water-filling."""
    cap = max_copies * F.col("source_size")
    words_per_weight = 0.0
    n_capped = None
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (
                scale * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_capped == n_capped or not totals.open_weight:
            break
        words_per_weight = max(words_per_weight, totals.open_words / totals.open_weight)
        n_capped = totals.n_capped
    targets = sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, cap)
    )
    return targets.selectExpr(
        "source",
        "source_size",
        "n_docs",
        "target",
        "coalesce(try_divide(target, source_size), 0) AS rate",
    )


def _run_pivotal_sampling(
    candidates: DataFrame, max_source_docs: int, scratch: Steps
) -> DataFrame:
    """Return the ``key`` of each candidate that is rounded up. A source's last undecided one is rounded to nearest."""
    selected_keys, depth = [], 0
    while depth == 0 or FAN_IN**depth < max_source_docs:
        nodes = aggregate(
            candidates, ["source", "node"], "sort_array(collect_list(open)) AS entrants"
        )
        outcome = _build_pivotal_round(F.col("entrants"), depth).alias("outcome")
        round_results = scratch.materialize(nodes.select("source", "node", outcome))
        selected_keys.append(round_results.selectExpr("explode(outcome.filled) AS key"))
        candidates = round_results.selectExpr(
            "source", f"node DIV {FAN_IN} AS node", "outcome.open"
        )
        depth += 1
    return stack(
        [
            *selected_keys,
            candidates.filter("2 * open.mass >= open.size").select("open.key"),
        ]
    )


def _build_pivotal_round(candidates: Column, depth: int) -> Column:
    """Round a node's candidates pairwise, returning the undecided one (``open``) and rounded-up keys (``filled``)."""

    def build_state(undecided: Column, selected_keys: Column) -> Column:
        return F.struct(undecided.alias("open"), selected_keys.alias("filled"))

    def round_pair(acc: Column, candidate: Column) -> Column:
        current = acc["open"]
        total_mass = current["mass"] + candidate["mass"]
        min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
        max_mass = F.least(total_mass, current["size"])
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(candidate["ticket"], F.lit(depth)), 11)
            / 2.0**53
        )
        current_gains_mass = (
            min_mass + uniform_draw * (max_mass - min_mass) < current["mass"]
        )
        receiver = F.when(current_gains_mass, current).otherwise(candidate)
        donor = F.when(current_gains_mass, candidate).otherwise(current)
        excess_mass = total_mass - receiver["size"]
        rounded_up_state = build_state(
            donor.withField("mass", excess_mass),
            F.array_append(acc["filled"], receiver["key"]),
        )
        return F.when(excess_mass >= 0, rounded_up_state).otherwise(
            build_state(receiver.withField("mass", total_mass), acc["filled"])
        )

    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        build_state(candidates[0], F.slice(candidates["key"], 1, 0)),
        round_pair,
    )
