"""Runnable jobs over a folder of order tables.

Every function here takes ``(spark, tables_dir)``: it reads the tables it
needs from ``tables_dir`` (see ``orderflow.sources.tables``) and returns the
job's result as a DataFrame.  They are the entry points a scheduler or a
notebook calls; the operators they wire together live in
``orderflow.operators``, ``orderflow.sources``, ``orderflow.plans`` and
``orderflow.streaming``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.layouts import V1, V2
from orderflow.operators import approx as A
from orderflow.operators import clients as CL
from orderflow.operators import combined as C
from orderflow.operators import history as H
from orderflow.operators import quality as Q
from orderflow.operators import ranking as K
from orderflow.operators import reports as R
from orderflow.operators import versions as V
from orderflow.operators.baskets import DEFAULT_COMPANIONS, also_bought
from orderflow.operators.closings import month_end_restatements
from orderflow.operators.cube import sales_cube
from orderflow.operators.demand import FIRST_DAY, forecast_demand
from orderflow.operators.doubles import suspected_double_orders
from orderflow.operators.returning import returning_clients
from orderflow.plans.batch_reports import write_reports
from orderflow.plans.checked_load import loaded_orders, write_checked_landing
from orderflow.plans import migrate as M
from orderflow.plans.erase import DEFAULT_CLIENTS, erasure_report, write_without_clients
from orderflow.plans.export import read_orders_csv_export, write_orders_csv
from orderflow.plans.refresh import StoredOrders, daily_change
from orderflow.plans.rescue import rescued_orders, write_rescued
from orderflow.session import join_path, work_dir
from orderflow.sources import landing as L
from orderflow.sources.multiline import read_multiline
from orderflow.sources.tables import file_lines, order_files, orders, read_table


# -- the seven reports and the statistics, V1 --------------------------------

def raw_orders_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.raw_orders(orders(spark, tables_dir, V1), V1)


def total_sales_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_sales(orders(spark, tables_dir, V1), V1)


def sales_by_product_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_product(orders(spark, tables_dir, V1), V1)


def sales_by_client_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_client(orders(spark, tables_dir, V1), V1)


def orders_by_status_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.orders_by_status(orders(spark, tables_dir, V1), V1)


def high_value_orders_v1(spark: SparkSession, tables_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    return R.high_value_orders(orders(spark, tables_dir, V1), V1, threshold)


def top_products_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products(orders(spark, tables_dir, V1), V1)


def order_statistics_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_statistics(orders(spark, tables_dir, V1), V1)


# -- the seven reports and the statistics, V2 --------------------------------

def raw_orders_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.raw_orders(orders(spark, tables_dir, V2), V2)


def total_sales_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_sales(orders(spark, tables_dir, V2), V2)


def sales_by_product_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_product(orders(spark, tables_dir, V2), V2)


def sales_by_client_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_client(orders(spark, tables_dir, V2), V2)


def orders_by_status_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.orders_by_status(orders(spark, tables_dir, V2), V2)


def high_value_orders_v2(spark: SparkSession, tables_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    return R.high_value_orders(orders(spark, tables_dir, V2), V2, threshold)


def top_products_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products(orders(spark, tables_dir, V2), V2)


def order_statistics_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_statistics(orders(spark, tables_dir, V2), V2)


# -- both layouts together ----------------------------------------------------

def _common(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.union_layouts(orders(spark, tables_dir, V1), orders(spark, tables_dir, V2))


def union_orders_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _common(spark, tables_dir)


def sales_by_client_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sales_by_client_all_layouts(_common(spark, tables_dir))


def sales_by_product_name_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sales_by_product_name_all_layouts(_common(spark, tables_dir))


# -- arrival order -------------------------------------------------------------

def _v2_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.with_arrival(orders(spark, tables_dir, V2, positions=True), order_files(spark, tables_dir))


def upsert_orders_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.current_orders(_v2_arrived(spark, tables_dir), V2)


def dedup_sales_by_client_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = H.first_arrival(_v2_arrived(spark, tables_dir), ["order_id", *V2.client_keys, V2.amount])
    return R.sales_by_client(kept, V2)


def client_first_orders_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.first_order_per_client(_v2_arrived(spark, tables_dir), V2)


def late_rows_v2(spark: SparkSession, tables_dir: str, days: int = H.DEFAULT_LATE_DAYS) -> DataFrame:
    return H.late_rows(_v2_arrived(spark, tables_dir), days)


# -- rankings and per-day / per-status totals ----------------------------------

def daily_sales_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.daily_sales(orders(spark, tables_dir, V2), V2)


def refunds_by_client_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.refunds_by_client(orders(spark, tables_dir, V2), V2)


def refund_rate_by_product_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.refund_rate_by_product(orders(spark, tables_dir, V2), V2)


def daily_status_sales_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.daily_status_sales(orders(spark, tables_dir, V2), V2)


def top_k_products_v2(spark: SparkSession, tables_dir: str, k: int = K.DEFAULT_K) -> DataFrame:
    return K.top_k_products(orders(spark, tables_dir, V2), V2, k)


def top_k_clients_v2(spark: SparkSession, tables_dir: str, k: int = K.DEFAULT_K) -> DataFrame:
    return K.top_k_clients(orders(spark, tables_dir, V2), V2, k)


def high_value_sales_by_client_v2(spark: SparkSession, tables_dir: str,
                                  threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    return K.high_value_sales_by_client(orders(spark, tables_dir, V2), V2, threshold)


def status_pivot_by_client_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.status_pivot_by_client(orders(spark, tables_dir, V2), V2)


# -- data quality --------------------------------------------------------------

def client_name_variants_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.name_variants(orders(spark, tables_dir, V1), "client_id", "client_name")


def product_name_variants_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.name_variants(orders(spark, tables_dir, V2), "product_id", "product_name")


def repeated_orders_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_orders(orders(spark, tables_dir, V2, positions=True), V2.columns[1:])


def amount_mismatch_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.amount_mismatch(orders(spark, tables_dir, V2, positions=True), V2.amount, V2.price)


def null_profile_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_profile(orders(spark, tables_dir, V2, positions=True))


def unparsable_dates_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unparsable_dates(orders(spark, tables_dir, V2))


# -- versions of orders, and the two archives side by side -----------------------

def _arrived(spark: SparkSession, tables_dir: str, layout) -> DataFrame:
    return H.with_arrival(orders(spark, tables_dir, layout, positions=True), order_files(spark, tables_dir))


def order_history_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.order_history(_arrived(spark, tables_dir, V2), V2)


def reconcile_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.reconcile(_arrived(spark, tables_dir, V1), _arrived(spark, tables_dir, V2))


def migrate_v1_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every V1 order in the V2 layout; orders without a clear product id are set aside."""
    out = work_dir(spark, "migrated_v1")
    M.write_migrated(orders(spark, tables_dir, V1, positions=True), orders(spark, tables_dir, V2), out)
    return M.all_orders(spark, out)


# -- products and clients -----------------------------------------------------------

def also_bought_products_v2(spark: SparkSession, tables_dir: str, k: int = DEFAULT_COMPANIONS) -> DataFrame:
    return also_bought(orders(spark, tables_dir, V2), k)


def forecast_product_demand_v2(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    return forecast_demand(orders(spark, tables_dir, V2), first_day)


def client_value_scores_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_value_scores(H.current_orders(_arrived(spark, tables_dir, V2), V2))


def suspected_double_orders_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspected_double_orders(H.current_orders(_arrived(spark, tables_dir, V2), V2),
                                   total=orders(spark, tables_dir, V2).count())


def sales_cube_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(orders(spark, tables_dir, V2))


def month_end_restatements_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_end_restatements(_arrived(spark, tables_dir, V2))


def client_retention_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_retention(orders(spark, tables_dir, V2))


def predict_returning_clients_v2(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    return returning_clients(orders(spark, tables_dir, V2), first_day)


def erase_clients(spark: SparkSession, tables_dir: str, clients: Sequence[str] = DEFAULT_CLIENTS) -> DataFrame:
    """Write all order tables without the clients' records; return how many each file lost and kept."""
    out = work_dir(spark, "erased_clients")
    write_without_clients(spark, tables_dir, out, clients)
    return erasure_report(spark, tables_dir, out)


def client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_directory(orders(spark, tables_dir, V1), orders(spark, tables_dir, V2))


# -- approximate answers -------------------------------------------------------

def approx_distinct_clients_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_clients(orders(spark, tables_dir, V2))


def approx_amount_quantiles_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_quantiles(orders(spark, tables_dir, V2), V2.amount)


def approx_top_products_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.heavy_products(orders(spark, tables_dir, V2))


def approx_daily_distinct_clients_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_distinct_clients(orders(spark, tables_dir, V2))


# -- landing folders -----------------------------------------------------------

def read_orders_csv_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_landing(file_lines(spark, tables_dir), order_files(spark, tables_dir), V1)


def read_orders_csv_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_landing(file_lines(spark, tables_dir), order_files(spark, tables_dir), V2)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_audit(file_lines(spark, tables_dir), order_files(spark, tables_dir))


def quarantine_landing_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine(spark, tables_dir, V1)


def quarantine_landing_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine(spark, tables_dir, V2)


def _quarantine(spark: SparkSession, tables_dir: str, layout) -> DataFrame:
    """Bad lines go to a quarantine table, good lines to the typed table; return the bad ones."""
    out = work_dir(spark, f"quarantine_{layout.name}")
    L.write_quarantine(file_lines(spark, tables_dir), order_files(spark, tables_dir), layout, out)
    return L.quarantined(spark, out)


def load_checked_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landing folders as one order table, without the files that lack their folder's header."""
    out = work_dir(spark, "checked_landing")
    write_checked_landing(file_lines(spark, tables_dir), order_files(spark, tables_dir), out)
    return loaded_orders(spark, out)


def rescue_landing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable landed order, also from files in the wrong folder, with mended cells."""
    out = work_dir(spark, "rescued_landing")
    write_rescued(file_lines(spark, tables_dir), order_files(spark, tables_dir), out)
    return rescued_orders(spark, out)


def load_multiline_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_multiline(read_table(spark, tables_dir, "multiline_files"), V2)


def nightly_refresh_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the checked landing files into the stored orders; return what that changed, day by day."""
    stored = StoredOrders(work_dir(spark, "current_orders_v2"), V2)
    stored.merge(_arrived(spark, tables_dir, V2))
    before = stored.read(spark)
    landed = load_checked_landing(spark, tables_dir).filter(F.col("layout") == V2.name)
    stored.merge(H.with_arrival(landed, order_files(spark, tables_dir)))
    return daily_change(before, stored.read(spark))


# -- tables written by batch jobs ------------------------------------------------

def batch_reports_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_reports(orders(spark, tables_dir, V2), V2, work_dir(spark, "batch_reports_v2"))


def export_orders_csv_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = join_path(work_dir(spark, "export_orders_csv_v2"), "csv")
    write_orders_csv(orders(spark, tables_dir, V2), V2, folder)
    return read_orders_csv_export(spark, folder, V2)
