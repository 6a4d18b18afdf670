"""Every report that SQL can state is compared with DuckDB over the same tables, at sf0.01 and
on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same, duckdb_rows

from tessera.plans import (
    advertising, census, customers, event_streams, events, feed_streams, market, messages, orders, people, retail, retail_days,
    story,
)

CASES = [
    (orders.top_products_by_revenue, orders.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (orders.order_items_with_names, orders.ORDER_ITEMS_WITH_NAMES_SQL, False),
    (orders.products_never_ordered, orders.PRODUCTS_NEVER_ORDERED_SQL, False),
    (orders.product_cogroup, orders.PRODUCT_COGROUP_SQL, False),
    (orders.order_items_totals, orders.ORDER_ITEMS_TOTALS_SQL, False),
    (orders.cheapest_order_lines, orders.CHEAPEST_ORDER_LINES_SQL, True),
    (orders.order_product_join_counts, orders.ORDER_PRODUCT_JOIN_COUNTS_SQL, False),
    (retail.retail_typed_read, retail.RETAIL_TYPED_READ_SQL, False),
    (retail.cancelled_invoice_total, retail.CANCELLED_INVOICE_TOTAL_SQL, False),
    (retail.keyword_lines_over_price, retail.KEYWORD_LINES_OVER_PRICE_SQL, False),
    (retail.avg_quantity_by_description, retail.AVG_QUANTITY_BY_DESCRIPTION_SQL, True),
    (retail.invoice_date_parts, retail.INVOICE_DATE_PARTS_SQL, False),
    (retail.monthly_revenue_grid, retail.MONTHLY_REVENUE_GRID_SQL, False),
    (retail.stock_codes_per_invoice, retail.STOCK_CODES_PER_INVOICE_SQL, False),
    (retail.quantity_counts_over_5, retail.QUANTITY_COUNTS_OVER_5_SQL, False),
    (retail.distinct_invoice_headers, retail.DISTINCT_INVOICE_HEADERS_SQL, False),
    (retail.stock_code_set_ops, retail.STOCK_CODE_SET_OPS_SQL, False),
    (retail.retail_price_bands, retail.RETAIL_PRICE_BANDS_SQL, False),
    (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (customers.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL, False),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL, False),
]
CASES += [(getattr(m, n), getattr(m, n.upper() + "_SQL"), getattr(m, "ORDERED", {}).get(n, False))
          for m in (census, people, story, feed_streams, messages, advertising, events, event_streams, market, retail_days)
          for n in m.SQL_CHECKED_REPORTS]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, ordered, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = query(spark, folder).collect()
    want = duckdb_rows(sql, folder)
    assert_same(got, want, ordered=ordered)
