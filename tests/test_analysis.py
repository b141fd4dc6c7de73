"""Combined-layout, arrival-order, ranking and quality queries against SQL statements."""

from __future__ import annotations

import pytest
from orderflow.layouts import V2
from orderflow.operators import baskets as B
from orderflow.operators import ranking as K


def test_refund_rate_by_product_by_hand(spark):
    nan = float("nan")
    # Made up for the test: a product with sales and refunds, one with only
    # refunds, one with only a NaN amount, and a null product key.
    rows = [
        (1, "C1", "P1", "Lamp", 2, 10.0, 20.0, "2024-01-01", "Completed"),
        (2, "C1", "P1", "Lamp", 3, 10.0, 30.0, "2024-01-02", "Completed"),
        (3, "C2", "P1", "Lamp", -1, 10.0, -10.0, "2024-01-03", "Refunded"),
        (3, "C2", "P1", "Lamp", -1, 10.0, -10.0, "2024-01-03", "Refunded"),
        (4, "C3", "P2", "Desk", 1, 5.0, -5.0, "2024-01-04", "Refunded"),
        (5, "C3", "P3", "Rug", 1, 5.0, nan, "2024-01-04", "Completed"),
        (6, "C4", None, None, None, 5.0, 0.0, "2024-01-05", "Pending"),
        (7, "C4", "P1", "Lamp", 1, 5.0, None, "2024-01-05", "Pending"),
    ]
    df = spark.createDataFrame(rows, V2.schema)
    got = {(r["product_id"], r["product_name"]): tuple(r)[2:] for r in K.refund_rate_by_product(df, V2).collect()}
    assert got == {
        ("P1", "Lamp"): (50.0, 20.0, 5, 2, 2, 0.4, 0.4),
        ("P2", "Desk"): (None, 5.0, None, 1, 1, None, None),
        (None, None): (0.0, 0.0, None, 0, 0, None, None),
    }


def test_parts_of_large_baskets_are_not_put_together(spark, capsys):
    # Made up for the test: one basket of five products, cut into parts of two.
    sets = spark.createDataFrame([(["a", "b", "c", "d", "e"],)], "products array<string>")
    pairs = B.pair_counts(sets, "products", part=2)
    assert pairs.count() == 10
    pairs.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out  # Spark never merges partitions of a given number
