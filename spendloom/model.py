"""Feed and table definitions for the delivery store: schemas, keys and constraints.

Two feeds describe the same advertising. The ad server (``dcm``) reports delivery per placement, and the demand-side
platforms (``dsp``) report delivery and cost per campaign. Their ids are unrelated, so rules label both with a
brand, a sub-brand and a platform, and the report joins them on the date and those labels.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

LABELS = ("brand", "sub_brand", "dsp")
REPORT_JOIN_KEY = ("date", *LABELS)
MATCH_FIELDS = ("campaign_id", "campaign", "placement_id", "placement")
RULE_FLAGS = tuple(f"use_{name}" for name in MATCH_FIELDS)

# Maximum string lengths for the stored tables, in code points.
MAX_NAME_LENGTH = 75
MAX_LABEL_LENGTH = 25
MAX_PATTERN_LENGTH = 256

LABEL_COLUMNS = dict.fromkeys(LABELS, "string")
AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}
RULE_DEFINITION = {
    "pattern": "string",
    **LABEL_COLUMNS,
    **dict.fromkeys(RULE_FLAGS, "boolean"),
}
# The source delivery of a raw row's metrics, and whether its key already existed before any stream ingested it.
LINEAGE_COLUMNS = {
    "file_name": "string",
    "version_no": "int",
    "arrived_at": "timestamp",
    "was_stored": "boolean",
    "folder": "string",
}
# The columns that identify a delivery: a file overwritten under the same name is a new delivery.
DELIVERY_COLUMNS = {
    "file_name": "string",
    "size_bytes": "bigint",
    "arrived_at": "timestamp",
}
_LABEL_LENGTHS = dict.fromkeys(LABELS, MAX_LABEL_LENGTH)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``columns`` maps names to SQL types; only ``optional`` columns are nullable.

    ``bookkeeping`` lists internal metadata columns, which are stored too and exposed through ``as_stored``. A table
    shares the pointer of its ``switched_with`` table, so a job that writes both commits them atomically.
    ``records_work`` marks a table that tracks progress for later jobs, so it is committed after the data tables.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    switched_with: Table | None = None
    records_work: bool = False

    @cached_property
    def as_stored(self) -> Table:
        columns = {**self.columns, **self.bookkeeping}
        optional = (*self.optional, *self.bookkeeping)
        return (
            replace(self, columns=columns, optional=optional, bookkeeping={})
            if self.bookkeeping
            else self
        )

    @property
    def pointer(self) -> str:
        return (self.switched_with or self).name

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def is_dated(self) -> bool:
        """Whether the key includes ``date``, so that each date can be read and overwritten independently."""
        return "date" in self.key


@dataclass(frozen=True, eq=False)
class Feed:
    """A CSV feed definition and the tables that it is loaded into.

    ``dimensions`` form the raw key and must include ``date``. Both mappings give each column's SQL type:
    ``date``, ``string``, ``bigint`` or ``double``. ``date_formats`` are Spark datetime patterns to accept
    besides year-month-day. Supporting a new source only requires a new ``Feed``.
    """

    name: str
    dimensions: Mapping[str, str]
    metrics: Mapping[str, str]
    date_formats: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(self.dimensions)

    @property
    def cells(self) -> dict[str, str]:
        return {**self.dimensions, **self.metrics}

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(
            name for name, sql_type in self.cells.items() if sql_type == "string"
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(
            name
            for name, sql_type in self.cells.items()
            if sql_type in ("bigint", "double")
        )

    @property
    def csv_schema(self) -> str:
        """The schema of a delivered file. All columns are strings until they are validated."""
        return ", ".join(f"{name} string" for name in self.cells)

    @cached_property
    def lines(self) -> Table:
        """Delivered CSV lines, with their values as unparsed strings."""
        source_columns = {
            "file_name": "string",
            "line_no": "bigint",
            "arrived_at": "timestamp",
        }
        return Table(
            f"{self.name}_feed",
            {**source_columns, **dict.fromkeys(self.cells, "string")},
            key=("file_name", "line_no"),
            optional=tuple(self.cells),
        )

    @cached_property
    def raw(self) -> Table:
        """One row per raw key. A load assigns each row an ``id``; it may be null for imported rows."""
        return Table(
            f"{self.name}_raw",
            {"id": "bigint", **self.cells, **AUDIT_COLUMNS},
            key=self.key,
            optional=("id",),
            max_lengths=dict.fromkeys(self.names, MAX_NAME_LENGTH),
            bookkeeping=LINEAGE_COLUMNS,
        )

    @cached_property
    def classified(self) -> Table:
        """One row per raw key and label combination, so a reload under new rules adds a row and keeps the old one."""
        return Table(
            f"{self.name}_classified",
            {"id": "bigint", **self.cells, **LABEL_COLUMNS, **AUDIT_COLUMNS},
            key=(*self.key, *LABELS),
            optional=("id",),
            max_lengths={**self.raw.max_lengths, **_LABEL_LENGTHS},
        )

    @cached_property
    def rejected(self) -> Table:
        """Files whose latest delivery was rejected, with a line count per rejection reason."""
        return Table(
            f"{self.name}_rejected",
            {
                "file_name": "string",
                "reason": "string",
                "line_count": "bigint",
                "arrived_at": "timestamp",
            },
            key=("file_name", "reason"),
            records_work=True,
        )

    @cached_property
    def manifest(self) -> Table:
        """The history of deliveries from the landing area, with ``dates`` if loaded and ``reasons`` if rejected."""
        return Table(
            f"{self.name}_manifest",
            {
                **DELIVERY_COLUMNS,
                "version_no": "int",
                "reasons": "array<string>",
                "dates": "array<date>",
            },
            key=("file_name", "version_no"),
            optional=("size_bytes", "reasons", "dates"),
            records_work=True,
        )

    @cached_property
    def withdrawn(self) -> Table:
        """Deliveries that were rolled back from the store. Later loads skip them."""
        columns = {**DELIVERY_COLUMNS, "withdrawn_at": "timestamp"}
        return Table(
            f"{self.name}_withdrawn",
            columns,
            key=tuple(DELIVERY_COLUMNS),
            optional=("size_bytes",),
        )


DCM = Feed(
    "dcm",
    dimensions={
        "date": "date",
        "campaign_id": "bigint",
        "campaign": "string",
        "placement_id": "bigint",
        "placement": "string",
    },
    metrics={"impressions": "double", "clicks": "bigint", "reach": "double"},
)
DSP = Feed(
    "dsp",
    dimensions={"date": "date", "campaign_id": "bigint", "campaign": "string"},
    metrics={"impressions": "double", "clicks": "bigint", "cost": "double"},
)
FEEDS = (DCM, DSP)

REPORT_KEY = {
    "date": "date",
    "brand": "string",
    "sub_brand": "string",
    "ad_campaign_id": "bigint",
    "ad_campaign": "string",
    "dsp": "string",
    "dsp_campaign_id": "bigint",
    "dsp_campaign": "string",
}
AD_METRICS = {f"ad_{name}": sql_type for name, sql_type in DCM.metrics.items()}
DSP_METRICS = {f"dsp_{name}": sql_type for name, sql_type in DSP.metrics.items()}
REPORT_VALUES = {**REPORT_KEY, **AD_METRICS, **DSP_METRICS}

REPORT = Table(
    "report",
    {"id": "bigint", **REPORT_VALUES, **AUDIT_COLUMNS},
    key=tuple(REPORT_KEY),
    optional=("id", "dsp_campaign_id", "dsp_campaign", *DSP_METRICS),
    max_lengths={
        "ad_campaign": MAX_NAME_LENGTH,
        "dsp_campaign": MAX_NAME_LENGTH,
        **_LABEL_LENGTHS,
    },
)
RULES = Table(
    "classifications",
    {"id": "bigint", **RULE_DEFINITION, **AUDIT_COLUMNS},
    key=("id",),
    optional=("pattern", *LABELS),
    max_lengths={"pattern": MAX_PATTERN_LENGTH, **_LABEL_LENGTHS},
)
STORED_TABLES = (DCM.raw, DSP.raw, DCM.classified, DSP.classified, REPORT, RULES)

RULE_CHANGES = Table(
    "rule_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "rule_id": "bigint",
        **RULE_DEFINITION,
        "changed_at": "timestamp",
    },
    key=("change_id",),
    optional=("rule_id", *RULE_DEFINITION),
)
LANDING_FILES = Table(
    "landing_files",
    {"file_name": "string", "size_bytes": "bigint", "content_type": "string"},
    key=("file_name",),
    optional=("content_type",),
)
DELIVERIES = Table("deliveries", DELIVERY_COLUMNS, key=("file_name",))
CSV_UPLOADS = Table(
    "csv_uploads", {"file_name": "string", "content": "string"}, key=("file_name",)
)
TASK_QUEUE = Table(
    "task_queue",
    {"message_id": "bigint", "body": "string", "sent_at": "timestamp"},
    key=("message_id",),
)
