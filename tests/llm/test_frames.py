"""Tests for the helpers that join results back to the input rows."""

import pytest
from pyspark.sql.functions import col

from sparkmine.llm.frames import split_by_key_filter
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "threshold, most_suspects", [("1m", 510), ("2k", 1_700), ("-1", 10_000)]
)
def test_key_filter_has_no_false_negatives_at_any_size(
    spark, configure, threshold, most_suspects
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    split_dfs = split_by_key_filter(
        spark.range(10_000), col("id"), spark.range(0, 10_000, 20)
    )
    unmatched_keys, candidate_keys = (
        [key for (key,) in collect_sorted_rows(df)] for df in split_dfs
    )
    assert sorted(unmatched_keys + candidate_keys) == list(range(10_000))
    assert (
        all(key % 20 for key in unmatched_keys) and len(candidate_keys) <= most_suspects
    )
    assert "hashpartitioning" not in get_physical_plan(split_dfs[0])
