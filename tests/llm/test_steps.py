from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendloom.llm.steps import Steps, hash_sample, prepare_lookup_table
from tests.compare import explain_plan, collect_rows


@pytest.mark.parametrize("size", [0, 5, 50_000])
def test_hash_sample_matches_order_by_limit(spark, size):
    df, hash_col = spark.range(size), F.xxhash64("id")
    assert collect_rows(hash_sample(df, hash_col, 20)) == collect_rows(
        df.orderBy(hash_col).limit(20)
    )


@pytest.mark.parametrize(
    "limit, join", [("1m", "BroadcastHashJoin"), ("100", "ShuffledHashJoin")]
)
def test_lookup_table_is_broadcast_only_within_session_threshold(
    spark, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df = Steps(spark).materialize(spark.range(1_000))
    assert join in explain_plan(
        spark.range(10**9).join(prepare_lookup_table(lookup_df), "id")
    )
