from __future__ import annotations

import pyarrow.parquet as pq

from spendloom.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, tiny_data, tmp_path):
    main(["page_texts", "--data", tiny_data, "--out", str(tmp_path / "texts")])
    output = pq.read_table(tmp_path / "texts")
    pages = pq.read_table(f"{tiny_data}/pages.parquet")
    assert (output.column_names, len(output)) == (
        ["page_id", "url", "text", "n_chars"],
        len(pages),
    )
