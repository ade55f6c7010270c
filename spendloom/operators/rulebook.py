"""Match labelling rules using an inverted index from n-grams to the rules that require them.

Nearly every pattern contains a literal that any match must include. Each rule is indexed under the rarest n-gram of
that literal, names are joined to the index on their own n-grams, and only the resulting candidate rules are evaluated.
Patterns with no required literal are indexed under the empty n-gram, which every name contains. The cost per name
therefore depends on the number of candidate rules rather than the total number of rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.patterns import fold_case, is_valid_regex, search_pattern
from spendloom.functions.required_literals import extract_required_literals
from spendloom.functions.sql import comma_join, literal, struct
from spendloom.model import (
    LABEL_COLUMNS,
    LABELS,
    MATCH_FIELDS,
    RULE_DEFINITION,
    RULE_FLAGS,
    Table,
)
from spendloom.operators.relational import aggregate
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.paging import fetch_pages, combine_pages
from spendloom.sources.scratch import ScratchSpace

GRAM_WIDTHS = (0, 1, 2, 4, 8)

_INDEX = Table(
    "rule_index",
    {
        "probe": "bigint",
        "width": "bigint",
        "gram": "string",
        "pattern": "string",
        "id": "bigint",
        **LABEL_COLUMNS,
    },
    key=("probe", "gram", "id"),
)


@dataclass(frozen=True, eq=False)
class Strategy:
    """Settings for one of the two labelling strategies, which differ in more than rule precedence."""

    name: str
    field_order: tuple[str, ...]
    absent_id: str
    defaults: Mapping[str, str]


# Stored data already depends on these field orders, missing-id placeholders and default labels.
FIRST_MATCH = Strategy(
    "first_match",
    field_order=("campaign_id", "campaign", "placement_id", "placement"),
    absent_id="0",
    defaults={
        "brand": "unidentified brand",
        "sub_brand": "unidentified subbrand",
        "dsp": "unidentified dsp",
    },
)
GREATEST_LABEL = Strategy(
    "greatest_label",
    field_order=("campaign", "campaign_id", "placement_id", "placement"),
    absent_id="",
    defaults={
        "brand": "unidentified brand",
        "sub_brand": "unidentified sub brand",
        "dsp": "unidentified dsp",
    },
)
STRATEGIES = {strategy.name: strategy for strategy in (FIRST_MATCH, GREATEST_LABEL)}


class Probe(NamedTuple):
    """An index lookup that uses the n-grams of length ``width`` from a name's concatenated ``fields``."""

    fields: tuple[str, ...]
    width: int

    @property
    def number(self) -> int:
        return sum(1 << MATCH_FIELDS.index(name) for name in self.fields) + (
            self.width << len(MATCH_FIELDS)
        )


# Applied to every name. It yields exactly one n-gram, so names that match no rule still produce a row.
_BLANK_PROBE = Probe((), 0)


@dataclass(frozen=True, eq=False)
class Rulebook:
    """The rule table, its inverted index and the ``probes`` needed to query it (a few dozen at most)."""

    rules: DataFrame
    index: DataFrame
    probes: frozenset[Probe]

    @classmethod
    def load(cls, rules: DataFrame, scratch: ScratchSpace | None = None) -> Rulebook:
        """Index any number of rules, one page at a time. Rules with a null or malformed pattern never match."""
        valid_rules = rules.filter(is_valid_regex("pattern")).select(
            "id", *RULE_DEFINITION
        )
        probes = set()

        def build_index_pages() -> Iterator[DataFrame]:
            for page in fetch_pages(valid_rules):
                entries = _index_entries(page.to_pylist())
                probes.update(probe for probe, _ in entries)
                yield create_local_df(
                    rules.sparkSession, _INDEX, (row for _, row in entries)
                )

        index = combine_pages(build_index_pages(), scratch).selectExpr(
            "probe AS rule_probe",
            f"left({fold_case('gram')}, int(width)) AS rule_gram",
            "pattern AS rule_pattern",
            f"{struct('id', *LABELS)} AS rule",
        )
        return cls(rules, index, frozenset(probes))

    def values_of(self, kind: str) -> list[str]:
        """Return the distinct, non-empty values that the rules define for a label."""
        return sorted(
            row[kind]
            for row in self.rules.filter(f"{kind} != ''")
            .select(kind)
            .distinct()
            .collect()
        )

    def field_sets(self) -> list[tuple[str, ...]]:
        """Return the distinct combinations of match fields that the rules use."""
        return sorted(
            {
                _flagged_fields(flags)
                for flags in self.rules.select(*RULE_FLAGS).distinct().collect()
            }
        )

    def split(self, fields: Collection[str]) -> tuple[Rulebook, Rulebook]:
        """Split into the rules that use only ``fields`` and the remaining rules."""
        covered_probes = frozenset(
            probe for probe in self.probes if set(probe.fields).issubset(fields)
        )
        return self._narrowed(covered_probes), self._narrowed(
            self.probes - covered_probes
        )

    def match(self, rows: DataFrame, strategy: Strategy) -> DataFrame:
        """Add a ``matched`` array to distinct rows, holding the id and labels of every matching rule, sorted by id."""
        return aggregate(
            self._hits(rows, strategy),
            rows.columns,
            "sort_array(collect_set(rule)) AS matched",
        )

    def matching_pairs(self, rows: DataFrame, strategy: Strategy) -> DataFrame:
        """Return one row per distinct input row and matching rule, with its ``rule_id`` and ``match_text``."""
        per_text = aggregate(
            self._hits(rows, strategy),
            [*rows.columns, "probed_text"],
            "collect_set(rule.id) AS ids",
        )
        return per_text.selectExpr(
            *rows.columns, "explode(ids) AS rule_id", "probed_text AS match_text"
        )

    def _narrowed(self, probes: frozenset[Probe]) -> Rulebook:
        probe_ids = [probe.number for probe in probes]
        return Rulebook(
            self.rules, self.index.filter(F.col("rule_probe").isin(probe_ids)), probes
        )

    def _hits(self, rows: DataFrame, strategy: Strategy) -> DataFrame:
        """Join each row to every matching ``rule`` indexed under one of its n-grams. Every row appears at least once.

        Spark underestimates the size of exploded rows, so they go on the left of an outer join to avoid a broadcast.
        """
        texts = {
            probe: match_text(probe.fields, strategy, rows.columns)
            for probe in {_BLANK_PROBE, *self.probes}
        }
        probes = (
            f"({probe.number}L AS n, {probe.width} AS w, {texts[probe]} AS t)"
            for probe in sorted(texts)
        )
        start_positions = "sequence(1, IF(gram_width = 0, 1, greatest(length(folded_text) - gram_width + 1, 1)))"
        ngrams = (
            rows.selectExpr(
                "*",
                f"inline(array({comma_join(*probes)})) AS (probe, gram_width, probed_text)",
            )
            .selectExpr("*", f"{fold_case('probed_text')} AS folded_text")
            .selectExpr("*", f"explode({start_positions}) AS gram_start")
        )
        is_candidate = "probe = rule_probe AND substring(folded_text, gram_start, gram_width) <=> rule_gram"
        joined = ngrams.join(
            self.index,
            F.expr(f"{is_candidate} AND regexp_like(probed_text, rule_pattern)"),
            "left",
        )
        return joined.filter(f"rule IS NOT NULL OR probe = {_BLANK_PROBE.number}")


def _flagged_fields(rule: Mapping[str, object]) -> tuple[str, ...]:
    return tuple(name for name in MATCH_FIELDS if rule[f"use_{name}"])


def _index_entries(rules: Sequence[dict]) -> list[tuple[Probe, dict]]:
    """Build one index entry per rule and required literal, using the least frequent of its longest n-grams."""

    def extract_ngrams(text: str) -> list[str]:
        width = max(width for width in GRAM_WIDTHS if width <= len(text))
        return [text[start : start + width] for start in range(len(text) - width + 1)]

    candidates = [
        (rule, extract_ngrams(text))
        for rule in rules
        for text in sorted(extract_required_literals(rule["pattern"]))
    ]
    ngram_counts = Counter(
        ngram.lower() for _, ngrams in candidates for ngram in ngrams
    )
    entries = []
    for rule, ngrams in candidates:
        ngram = min(ngrams, key=lambda ngram: ngram_counts[ngram.lower()])
        probe = Probe(_flagged_fields(rule), len(ngram))
        pattern = search_pattern(rule["pattern"])
        entries.append(
            (
                probe,
                {
                    **rule,
                    "probe": probe.number,
                    "width": probe.width,
                    "gram": ngram,
                    "pattern": pattern,
                },
            )
        )
    return entries


def field_text(name: str, strategy: Strategy, columns: Collection[str]) -> str:
    """Build the SQL for a field as a string, with a placeholder if missing (platform facts have no placement)."""
    placeholder = literal(strategy.absent_id if name.endswith("_id") else "")
    return (
        f"coalesce(CAST({name} AS STRING), {placeholder})"
        if name in columns
        else placeholder
    )


def match_text(
    fields: Collection[str], strategy: Strategy, columns: Collection[str]
) -> str:
    """Build the SQL for the text a rule is matched against: its ``fields`` concatenated without a separator."""
    parts = [
        field_text(name, strategy, columns)
        for name in strategy.field_order
        if name in fields
    ]
    return f"concat({comma_join(*parts)})" if parts else "''"


def eligible_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and ``label_kind`` it can set during a load, with its priority rank as ``place``."""
    labels = rules.unpivot(
        ["id", "pattern", *RULE_FLAGS], list(LABELS), "label_kind", "label"
    ).filter("label != ''")
    rank_expr = "row_number() OVER (PARTITION BY label_kind ORDER BY id) AS place"
    return labels.selectExpr(
        "label_kind", rank_expr, "id AS rule_id", "label", "pattern", *RULE_FLAGS
    )
