"""Baskets, order versions, archive migration, client reports and refreshes against SQL and small cases.

All rows written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.functions.ranks import smaller_counts
from orderflow.layouts import V2, with_arrival_time
from orderflow.operators import baskets, clients, versions
from orderflow.operators.closings import MONTH_END_RESTATEMENTS_V2_SQL
from orderflow.operators.cube import SALES_CUBE_V2_SQL
from orderflow.operators.doubles import SUSPECTED_DOUBLE_ORDERS_V2_SQL
from orderflow.plans import migrate
from orderflow.plans.refresh import StoredOrders, daily_change
from orderflow.sources.multiline import read_multiline
from orderflow.sources.tables import orders
from tests.helpers import assert_same_rows, duck

CASES = [
    ("also_bought_products_v2", baskets.ALSO_BOUGHT_V2_SQL), ("order_history_v2", versions.ORDER_HISTORY_V2_SQL),
    ("reconcile_layouts", versions.RECONCILE_LAYOUTS_SQL), ("migrate_v1_archive", migrate.MIGRATE_V1_ARCHIVE_SQL),
    ("client_value_scores_v2", clients.CLIENT_VALUE_SCORES_V2_SQL), ("client_retention_v2", clients.CLIENT_RETENTION_V2_SQL),
    ("client_directory", clients.CLIENT_DIRECTORY_SQL), ("sales_cube_v2", SALES_CUBE_V2_SQL),
    ("suspected_double_orders_v2", SUSPECTED_DOUBLE_ORDERS_V2_SQL), ("month_end_restatements_v2", MONTH_END_RESTATEMENTS_V2_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, tables).collect(), duck(tables).execute(sql).fetchall())


def arrived(spark, *rows):
    """V2 rows from (order_id, client, product, amount, day, status, hour of arrival)."""
    made = [(i, client, product, "Lamp", 1, 5.0, amount, day, status, hour, n, dt.datetime(2026, 1, 1, hour))
            for n, (i, client, product, amount, day, status, hour) in enumerate(rows)]
    return spark.createDataFrame(made, with_arrival_time(V2))


def test_a_large_basket_in_parts_gives_the_same_pairs(spark):
    rng = random.Random(4)
    sets = [sorted(rng.sample("abcdefghijklmnop", rng.randint(0, 16))) for _ in range(40)]
    df = spark.createDataFrame([(s,) for s in sets], "items array<string>")
    want = {}
    for s in sets:
        for pair in combinations(s, 2):
            want[pair] = want.get(pair, 0) + 1
    for part in (1, 3, 200):
        got = {(r.a, r.b): r.together for r in baskets.pair_counts(df, "items", part).collect()}
        assert got == want


def test_a_version_starts_only_where_a_value_changes(spark):
    nan = float("nan")
    rows = arrived(spark, (1, "K", None, nan, "d", "Pending", 1), (1, "K", None, nan, "d", "Pending", 2),
                   (1, "K", None, 1.0, "d", "Pending", 3), (1, "K", None, nan, "d", "Pending", 3), (None, "K", None, 1.0, "d", "x", 4))
    got = sorted((r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in versions.order_history(rows, V2).collect())
    assert got == [(1, 1, 3), (2, 3, 3), (3, 3, None)]


def test_smaller_counts(spark):
    values = [None, None, -1.5, 2.0, 2.0, 2.0, 7.0, 9.0, 9.0, 30.0]
    rows = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "v double, w int")
    got = {(r.measure, r.value): (r.smaller, r.total) for r in smaller_counts(rows, {"v": F.col("v"), "w": F.col("w")}).collect()}
    number = lambda v: float("-inf") if v is None else v
    assert got == {**{("v", v): (sum(number(o) < number(v) for o in values), 10) for v in values},
                   ("w", 0.0): (0, 10), ("w", 1.0): (5, 10)}


MULTILINE = [
    ('h,e,a,d\n1,K1,P1,"Lamp\nwith ""shade"", blue\r\n",2,5.0,10.0,2026-01-01,Done', [(1, 'Lamp\nwith "shade", blue\r\n', 2, "Done")]),
    ('"head\ner"\r\n2,K1,P1,Mini 12",1,5,5,d,"\n3,K,P,N,1,1,1,d,x"\r\n\r\n\n3,K1\r\n', [(2, 'Mini 12"', 1, "\n3,K,P,N,1,1,1,d,x"), (3, None, None, None)]),
    ('header\n4,,,"",x,,,,,extra,"more\n"\n', [(4, "", None, None)]),
    ("header only", []), ("", []), ("\n", []), (None, []),
]


@pytest.mark.parametrize("content,want", MULTILINE)
def test_line_breaks_inside_cells_are_data(spark, content, want):
    files = spark.createDataFrame([(7, content)], "file_id long, content string")
    got = read_multiline(files, V2).collect()
    assert [(r.order_id, r.product_name, r.quantity, r.status) for r in got] == want
    assert {r.file_id for r in got} <= {7}


def test_long_cells_and_files_do_not_deepen_the_stack(spark):
    name = 'a""\n' * 50_000
    record = f'1,K1,P1,"{name}",1,1,1,d,Done\n'
    files = spark.createDataFrame([(1, "header\n" + record * 20)], "file_id long, content string")
    got = read_multiline(files, V2).select("product_name", "status").collect()
    assert len(got) == 20 and {(r.product_name, r.status) for r in got} == {(name.replace('""', '"'), "Done")}


def test_multiline_files_give_every_order(spark, tables):
    """Against a reader that goes through each text character by character."""
    def records(text):
        out, cells, cell, quoted, i = [], [], "", False, 0
        while i < len(text):
            if cell == "" and not quoted and text[i] == '"':
                quoted, i = True, i + 1
                while text[i] != '"' or text[i:i + 2] == '""':
                    cell, i = cell + text[i], i + 1 + (text[i] == '"')
            elif text[i] in ",\n":
                cells.append(cell or ("" if quoted else None))
                if text[i] == "\n":
                    out, cells = [*out, cells], []
                cell, quoted = "", False
            elif text[i:i + 2] not in ("\r\n", "\r"):
                cell += text[i]
            i += 1
        return [*out, [*cells, cell or ("" if quoted else None)]]

    want = [(number, *[(row + [None] * 9)[i] for i in (1, 2, 3, 7, 8)])
            for number, text in duck(tables).execute(f"SELECT file_id, content FROM '{tables}/multiline_files.parquet'").fetchall()
            for row in records(text)[1:] if row != [None]]
    got = jobs.load_multiline_orders(spark, tables)
    assert_same_rows(got.select("file_id", "client_id", "product_id", "product_name", "order_date", "status").collect(), want)


def test_refresh_replaces_whole_orders_and_repeats_without_effect(spark, tmp_path):
    stored = StoredOrders(str(tmp_path / "orders"), V2)
    stored.merge(arrived(spark, (1, "K1", "P1", 5.0, "2026-01-01", "Pending", 20), (2, "K2", "P1", 7.0, "2026-01-02", "Done", 21)))
    before = stored.read(spark)
    late = arrived(spark, (1, "K0", "P1", 4.0, "2026-01-01", "Pending", 3), (1, None, "P1", None, "2026-01-03", "Done", 4),
                   (3, "K3", "P1", 1.0, "no day", "Done", 5), (None, "K3", "P1", 1.0, "2026-01-01", "Done", 6))
    stored.merge(late)
    after = stored.read(spark).cache()
    assert sorted((r.order_id, r.client_id, r.total_amount) for r in after.collect()) == [(1, None, None), (2, "K2", 7.0), (3, "K3", 1.0)]
    changes = {r.order_day and r.order_day.day: tuple(r)[1:] for r in daily_change(before, after).collect()}
    assert changes == {1: (1, 5.0, 0, None), 2: (1, 7.0, 1, 7.0), 3: (0, None, 1, None), None: (0, None, 1, 1.0)}
    stored.merge(late)
    assert_same_rows(stored.read(spark).collect(), after.collect())


def test_nightly_refresh_adds_up(spark, sf0001):
    days = jobs.nightly_refresh_v2(spark, sf0001).collect()
    assert sum(r.orders_before for r in days) == jobs.upsert_orders_v2(spark, sf0001).count()
    landed = jobs.load_checked_landing(spark, sf0001).where("layout = 'v2' and order_id is not null")
    every = jobs.upsert_orders_v2(spark, sf0001).select("order_id").union(landed.select("order_id")).distinct().count()
    assert sum(r.orders for r in days) == every


def test_migrated_orders_and_those_set_aside(spark, sf0001, tmp_path):
    out = str(tmp_path / "migrated")
    v1 = orders(spark, sf0001, jobs.V1, positions=True)
    migrate.write_migrated(v1, orders(spark, sf0001, V2), out)
    found, rest = migrate.migrated_orders(spark, out), migrate.set_aside(spark, out)
    assert found.columns == [*V2.columns, "file_id", "line_no"]
    assert found.count() + rest.count() == v1.count()
    assert found.where("product_id is null").isEmpty() and rest.where("product_id is not null").isEmpty()
