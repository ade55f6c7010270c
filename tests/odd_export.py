"""Build a copy of a sample export with synthetic edge cases injected for testing.

The copy preserves the tables' keys and required columns but has negative ids and metrics, line breaks and quotes in
names, extreme dates, files whose lines arrive at different times, and hundreds of unknown providers.
"""

from __future__ import annotations

from pathlib import Path

from tests.compare import connect

_FILE_NAME_SQL = "replace(file_name, 'quilmar', 'q''u[i]l+m%20ar *') AS file_name"


def write_edge_case_export(source_dir: str, target_dir: Path) -> None:
    replacements = {
        "classifications": "id - 3 AS id",
        "csv_uploads": """replace(content, ',clicks,', ',"cli,cks",') || chr(10) || ' ' AS content""",
        "rule_changes": _inject_value_sql(
            "change_type", "upper(change_type)", "change_id"
        ),
        "report": f"{_edge_case_name_sql('ad_campaign')}, {_edge_case_name_sql('dsp_campaign')}, {_inject_value_sql('dsp_cost', 'NULL', 'id')}",
    }
    for feed in ("dcm", "dsp"):
        replacements[f"{feed}_feed"] = f"""
            {_FILE_NAME_SQL}, {_edge_case_name_sql("campaign")},
            arrived_at + to_microseconds((hash(file_name, line_no) % 1728000000000)::BIGINT) AS arrived_at,
            {_inject_value_sql("impressions", "['-0', '+.5e1', '1e-3', ' 7. '][1 + (hash(date) % 4)::INT]", "campaign")},
            {_inject_value_sql("date", "replace(date, '2026', ['0001', '1500', '9999'][1 + (hash(date) % 3)::INT])", "date")}
        """
        replacements[f"{feed}_raw"] = replacements[f"{feed}_classified"] = f"""
            (id - 200) * 1000000007 AS id, {_edge_case_name_sql("campaign")},
            {_inject_value_sql("campaign_id", "-campaign_id", "campaign_id")},
            {_inject_value_sql("impressions", "-impressions", "date")}, {_inject_value_sql("clicks", "-clicks", "date + 1")}
        """
    statements = {
        table: f"SELECT * REPLACE ({columns}) FROM {table}"
        for table, columns in replacements.items()
    }
    statements["landing_files"] = f"""
        SELECT * REPLACE ({_FILE_NAME_SQL}) FROM landing_files
        UNION ALL SELECT 'stray' || number || '.txt', 1, NULL FROM range(300) AS strays(number)
    """
    with connect(source_dir) as connection:
        for table, statement in statements.items():
            connection.execute(f"COPY ({statement}) TO '{target_dir}/{table}.parquet'")


def _inject_value_sql(column: str, value: str, hash_key: str) -> str:
    return f"CASE WHEN hash({hash_key}) % 11 = 0 THEN {value} ELSE {column} END AS {column}"


def _edge_case_name_sql(column: str) -> str:
    suffixes = r"""['', '', chr(10) || 'x', chr(13) || chr(10), '\', '"', '''s ${a}', chr(9), chr(160)]"""
    suffix = f"{suffixes}[1 + (hash({column}) % 9)::INT]"
    return f"{column} || CASE WHEN length({column}) BETWEEN 1 AND 50 THEN {suffix} ELSE '' END AS {column}"
