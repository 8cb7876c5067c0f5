"""Each job against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from emberlake.plans import bikes, customers, forum, logs, retail, statistics, text, vectors
from tests.oracle import check

CASES = [
    (retail.daily_status_revenue, retail.DAILY_STATUS_REVENUE_SQL),
    (retail.daily_revenue, retail.DAILY_REVENUE_SQL),
    (retail.daily_order_count, retail.DAILY_ORDER_COUNT_SQL),
    (retail.daily_product_revenue, retail.DAILY_PRODUCT_REVENUE_SQL),
    (retail.customer_daily_revenue, retail.CUSTOMER_DAILY_REVENUE_SQL),
    (retail.top_revenue_customer, retail.TOP_REVENUE_CUSTOMER_SQL),
    (retail.order_revenue, retail.ORDER_REVENUE_SQL),
    (retail.category_price_stats, retail.CATEGORY_PRICE_STATS_SQL),
    (retail.top_customers_by_variety, retail.TOP_CUSTOMERS_BY_VARIETY_SQL),
    (retail.products_of_top_customers, retail.PRODUCTS_OF_TOP_CUSTOMERS_SQL),
    (retail.department_price_rank, retail.DEPARTMENT_PRICE_RANK_SQL),
    (retail.most_expensive_per_category, retail.MOST_EXPENSIVE_PER_CATEGORY_SQL),
    (retail.customers_with_pending_orders, retail.CUSTOMERS_WITH_PENDING_ORDERS_SQL),
    (retail.high_spend_customers, retail.HIGH_SPEND_CUSTOMERS_SQL),
    (retail.city_large_order_customers, retail.CITY_LARGE_ORDER_CUSTOMERS_SQL),
    (retail.top_products_by_revenue, retail.TOP_PRODUCTS_BY_REVENUE_SQL),
    (retail.customer_name_counts, retail.CUSTOMER_NAME_COUNTS_SQL),
    (retail.dedupe_orders, retail.DEDUPE_ORDERS_SQL),
    (retail.orders_without_items, retail.ORDERS_WITHOUT_ITEMS_SQL),
    (retail.customer_order_full_join, retail.CUSTOMER_ORDER_FULL_JOIN_SQL),
    (retail.order_status_frequency, retail.ORDER_STATUS_FREQUENCY_SQL),
    (retail.revenue_rollup_department_category, retail.REVENUE_ROLLUP_DEPARTMENT_CATEGORY_SQL),
    (retail.revenue_cube_status_month, retail.REVENUE_CUBE_STATUS_MONTH_SQL),
    (retail.monthly_status_pivot, retail.MONTHLY_STATUS_PIVOT_SQL),
    (retail.category_product_names, retail.CATEGORY_PRODUCT_NAMES_SQL),
    (retail.returning_customers, retail.RETURNING_CUSTOMERS_SQL),
    (retail.unsold_products, retail.UNSOLD_PRODUCTS_SQL),
    (retail.customer_cohort_count, retail.CUSTOMER_COHORT_COUNT_SQL),
    (retail.commission_split, retail.COMMISSION_SPLIT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_word_per_source, text.TOP_WORD_PER_SOURCE_SQL),
    (text.shared_word_counts, text.SHARED_WORD_COUNTS_SQL),
    (text.average_word_length, text.AVERAGE_WORD_LENGTH_SQL),
    (text.language_document_index, text.LANGUAGE_DOCUMENT_INDEX_SQL),
    (logs.jpg_request_count, logs.JPG_REQUEST_COUNT_SQL),
    (logs.request_frequency, logs.REQUEST_FREQUENCY_SQL),
    (logs.user_ips, logs.USER_IPS_SQL),
    (logs.account_hits, logs.ACCOUNT_HITS_SQL),
    (logs.log_file_profile, logs.LOG_FILE_PROFILE_SQL),
    (logs.access_log_ingest, logs.ACCESS_LOG_INGEST_SQL),
    (logs.top_requested_paths, logs.TOP_REQUESTED_PATHS_SQL),
    (logs.frequent_client_ips, logs.FREQUENT_CLIENT_IPS_SQL),
    (logs.user_sessions, logs.USER_SESSIONS_SQL),
    (logs.customer_activity_timeline, logs.CUSTOMER_ACTIVITY_TIMELINE_SQL),
    (bikes.trip_ingest, bikes.TRIP_INGEST_SQL),
    (bikes.avg_duration_by_start_terminal, bikes.AVG_DURATION_BY_START_TERMINAL_SQL),
    (bikes.first_trip_per_start_terminal, bikes.FIRST_TRIP_PER_START_TERMINAL_SQL),
    (bikes.trip_distances, bikes.TRIP_DISTANCES_SQL),
    (bikes.station_degrees, bikes.STATION_DEGREES_SQL),
    (bikes.route_triplets, bikes.ROUTE_TRIPLETS_SQL),
    (bikes.landmark_subgraph, bikes.LANDMARK_SUBGRAPH_SQL),
    (bikes.routes_in_both_years, bikes.ROUTES_IN_BOTH_YEARS_SQL),
    (bikes.station_neighbor_stats, bikes.STATION_NEIGHBOR_STATS_SQL),
    (bikes.named_route_graph, bikes.NAMED_ROUTE_GRAPH_SQL),
    (forum.question_best_answer, forum.QUESTION_BEST_ANSWER_SQL),
    (statistics.order_line_stats, statistics.ORDER_LINE_STATS_SQL),
    (statistics.quantity_subtotal_correlation, statistics.QUANTITY_SUBTOTAL_CORRELATION_SQL),
    (statistics.duration_kernel_density, statistics.DURATION_KERNEL_DENSITY_SQL),
    (vectors.embedding_column_stats, vectors.EMBEDDING_COLUMN_STATS_SQL),
    (vectors.embedding_matrix_entries, vectors.EMBEDDING_MATRIX_ENTRIES_SQL),
    (customers.impute_missing_prices, customers.IMPUTE_MISSING_PRICES_SQL),
    (customers.customer_median_order_total, customers.CUSTOMER_MEDIAN_ORDER_TOTAL_SQL),
    (customers.purchase_graph, customers.PURCHASE_GRAPH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    check(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[j.__name__ for j, _ in CASES[:12]])
def test_odd_rows(spark, data_root, job, sql):
    """Nulls, repeated rows and repeated keys give the same answers as the SQL."""
    odd = f"{data_root}/odd"
    check(job(spark, odd), sql, odd)


def test_order_lines_nested_round_trip(spark, sf, scratch):
    check(customers.order_lines_nested(spark, sf, out_dir=f"{scratch}/nested"),
          customers.ORDER_LINES_NESTED_SQL, sf)
