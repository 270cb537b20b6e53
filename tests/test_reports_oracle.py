"""Each report and building-block query equals its DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from paysift.plans import reports as R
from tests.compare import assert_same

CASES = [
    (R.parse_txn_lines, R.PARSE_TXN_LINES_SQL),
    (R.spend_by_city_report, R.SPEND_BY_CITY_REPORT_SQL),
    (R.spend_by_client_report, R.SPEND_BY_CLIENT_REPORT_SQL),
    (R.channel_usage_report, R.CHANNEL_USAGE_REPORT_SQL),
    (R.city_statistics_report, R.CITY_STATISTICS_REPORT_SQL),
    (R.city_statistics_global, R.CITY_STATISTICS_GLOBAL_SQL),
    (R.top_categories_by_city_report, R.TOP_CATEGORIES_BY_CITY_REPORT_SQL),
    (R.top_categories_by_state_report, R.TOP_CATEGORIES_BY_STATE_REPORT_SQL),
    (R.top_categories_by_country_report, R.TOP_CATEGORIES_BY_COUNTRY_REPORT_SQL),
    (R.category_scope_summary, R.CATEGORY_SCOPE_SUMMARY_SQL),
    (R.amount_values, R.AMOUNT_VALUES_SQL),
    (R.amount_cents, R.AMOUNT_CENTS_SQL),
    (R.channel_labels, R.CHANNEL_LABELS_SQL),
    (R.normalized_locations, R.NORMALIZED_LOCATIONS_SQL),
    (R.location_scope_split, R.LOCATION_SCOPE_SPLIT_SQL),
    (R.mcc_enrichment, R.MCC_ENRICHMENT_SQL),
    (R.category_counts, R.CATEGORY_COUNTS_SQL),
    (R.location_totals, R.LOCATION_TOTALS_SQL),
    (R.top_k_categories, R.TOP_K_CATEGORIES_SQL),
    (R.spend_by_city_csv_report, R.SPEND_BY_CITY_CSV_REPORT_SQL),
    (R.spend_by_city_and_client_exact, R.SPEND_BY_CITY_AND_CLIENT_EXACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)
