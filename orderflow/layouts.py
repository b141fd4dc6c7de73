"""The two order layouts and the role each column plays in the reports.

Both layouts have nine nullable columns that bind by position in the CSV
files.  A ``Layout`` names the columns a report needs (amount, price, the
product and client keys, the high-value feed columns), so each report is
written once and serves both layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    name: str
    schema: T.StructType
    amount: str
    price: str
    product_name: str
    product_keys: tuple[str, ...]
    client_keys: tuple[str, ...]
    high_value_columns: tuple[str, ...]
    mean_price_in_product_report: bool

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def header(self) -> str:
        """The header line a file in this layout starts with."""
        return ",".join(self.columns)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields
                     if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType)))


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


V1 = Layout(
    name="v1",
    schema=_schema([
        ("order_id", T.LongType()),
        ("client_id", T.StringType()),
        ("client_name", T.StringType()),
        ("product", T.StringType()),
        ("quantity", T.IntegerType()),
        ("price", T.DoubleType()),
        ("order_date", T.StringType()),
        ("status", T.StringType()),
        ("total", T.DoubleType()),
    ]),
    amount="total",
    price="price",
    product_name="product",
    product_keys=("product",),
    client_keys=("client_id", "client_name"),
    high_value_columns=("order_id", "client_name", "product", "total", "status"),
    mean_price_in_product_report=False,
)

V2 = Layout(
    name="v2",
    schema=_schema([
        ("order_id", T.LongType()),
        ("client_id", T.StringType()),
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("order_date", T.StringType()),
        ("status", T.StringType()),
    ]),
    amount="total_amount",
    price="unit_price",
    product_name="product_name",
    product_keys=("product_id", "product_name"),
    client_keys=("client_id",),
    high_value_columns=("order_id", "client_id", "product_name", "total_amount", "status"),
    mean_price_in_product_report=True,
)

# Source-position metadata carried next to the nine layout columns in the
# typed archives and in parsed landing files.
POSITION_FIELDS = [T.StructField("file_id", T.LongType(), True),
                   T.StructField("line_no", T.IntegerType(), True)]


def with_position(layout: Layout) -> T.StructType:
    return T.StructType(list(layout.schema.fields) + POSITION_FIELDS)


def with_arrival_time(layout: Layout) -> T.StructType:
    """The layout's columns with their source position and when that file arrived."""
    return with_position(layout).add("arrived_at", T.TimestampType())


def layout_for(version) -> Layout:
    """Return the layout for ``1``/``"v1"`` or ``2``/``"v2"``.

    Anything else is rejected, so a mistyped layout fails at once instead of
    silently selecting a default.
    """
    key = str(version).strip().lower()
    if key in ("1", "v1"):
        return V1
    if key in ("2", "v2"):
        return V2
    raise ValueError(f"unknown order layout {version!r}; expected 1 or 2")
