"""The seven reports and statistics, both layouts, against SQL statements."""

from __future__ import annotations

import pytest

from orderflow import jobs
from orderflow.operators import reports as R
from tests.helpers import assert_same_rows, duck

CASES = [
    ("raw_orders_v1", R.RAW_ORDERS_V1_SQL), ("raw_orders_v2", R.RAW_ORDERS_V2_SQL),
    ("total_sales_v1", R.TOTAL_SALES_V1_SQL), ("total_sales_v2", R.TOTAL_SALES_V2_SQL),
    ("sales_by_product_v1", R.SALES_BY_PRODUCT_V1_SQL), ("sales_by_product_v2", R.SALES_BY_PRODUCT_V2_SQL),
    ("sales_by_client_v1", R.SALES_BY_CLIENT_V1_SQL), ("sales_by_client_v2", R.SALES_BY_CLIENT_V2_SQL),
    ("orders_by_status_v1", R.ORDERS_BY_STATUS_V1_SQL), ("orders_by_status_v2", R.ORDERS_BY_STATUS_V2_SQL),
    ("high_value_orders_v1", R.HIGH_VALUE_ORDERS_V1_SQL), ("high_value_orders_v2", R.HIGH_VALUE_ORDERS_V2_SQL),
    ("top_products_v1", R.TOP_PRODUCTS_V1_SQL), ("top_products_v2", R.TOP_PRODUCTS_V2_SQL),
    ("order_statistics_v1", R.ORDER_STATISTICS_V1_SQL), ("order_statistics_v2", R.ORDER_STATISTICS_V2_SQL),
]

ORDERED = {"sales_by_product_v1", "sales_by_product_v2", "sales_by_client_v1", "sales_by_client_v2",
           "top_products_v1", "top_products_v2"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables, name, sql):
    got = getattr(jobs, name)(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)
