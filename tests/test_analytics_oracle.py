"""Each analytics query equals its DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from paysift.plans import analytics as A
from tests.compare import assert_same

NAMES = [
    "city_channel_statistics", "mcc_spend_summary", "client_spend_summary", "top_categories_by_client",
    "refunds_by_city", "city_name_variants", "channel_mix_by_state", "monthly_spend_by_scope",
    "spend_rollup_state_city", "city_rank_within_state", "late_arrivals_by_day", "txn_quality_profile",
    "daily_city_spend", "hourly_channel_counts", "decline_reason_counts", "decline_rate_by_mcc",
    "merchant_summary", "largest_transactions", "client_running_spend", "card_txn_gaps",
    "card_velocity_alerts", "client_impossible_travel", "dispute_rate_by_mcc", "fraud_by_channel_and_scope",
    "dispute_lag_by_reason", "client_monthly_statement", "foreign_share_by_client",
    "amount_outliers_by_client", "merchant_mcc_backfill", "zip_spend_summary", "online_share_by_month",
    "new_clients_by_month", "card_shared_by_clients", "merchant_city_spread",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    assert_same(getattr(A, name)(spark, sf_dir), duck, getattr(A, name.upper() + "_SQL"))
