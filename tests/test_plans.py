"""Physical plans stay on the JVM: no Python UDF nodes, no cartesian or nested-loop joins.

Lookups reach the join as broadcasts, and the column pruning reaches the scan.
"""

from __future__ import annotations

import re

import pytest

from paysift.plans import analytics, approx, reports, versions

QUERIES = [
    (m, name)
    for m, names in (
        (reports, ["spend_by_city_report", "channel_usage_report", "city_statistics_report",
                   "top_categories_by_city_report", "top_categories_by_state_report", "category_scope_summary",
                   "mcc_enrichment", "top_k_categories", "spend_by_city_and_client_exact"]),
        (analytics, ["city_channel_statistics", "merchant_summary", "client_running_spend", "card_txn_gaps",
                     "card_velocity_alerts", "client_impossible_travel", "amount_outliers_by_client",
                     "dispute_rate_by_mcc", "txn_quality_profile", "spend_rollup_state_city"]),
        (versions, ["latest_txn_versions", "conflicting_txn_versions", "dedup_exact_repeats"]),
        (approx, ["approx_distinct_clients_by_city", "approx_amount_quantiles_by_state"]),
    )
    for name in names
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_dir, module, name):
    plan = _plan(getattr(module, name)(spark, sf_dir))
    assert not [node for node in FORBIDDEN if node in plan]


def test_quality_profile_deals_rows_evenly_before_it_collects_values(spark, sf_dir):
    plan = _plan(analytics.txn_quality_profile(spark, sf_dir))
    dealt = plan.index("REBALANCE_PARTITIONS_BY_COL")
    assert "Aggregate" in plan[:dealt] and "Aggregate" not in plan[dealt:]


def test_category_lookups_are_broadcast(spark, sf_dir):
    plan = _plan(reports.top_categories_by_state_report(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(analytics.late_arrivals_by_day(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["txn_ts:timestamp,ingest_ts:timestamp"]
    assert "IsNotNull(txn_ts)" in plan
