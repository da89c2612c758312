"""Declared schemas of the twelve operational tables the warehouse loads."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "products": _schema(("id", L), ("name", S), ("description", S), ("category", S),
                        ("price", MONEY), ("updated_at", TS)),
    "product_changes": _schema(("change_id", L), ("product_id", L), ("changed_at", TS),
                               ("name", S), ("description", S), ("category", S), ("price", MONEY)),
    "customers": _schema(("id", L), ("name", S), ("email", S), ("phone", S), ("address", S),
                         ("city", S), ("postal_code", S)),
    "employees": _schema(("id", L), ("name", S), ("job_title", S), ("email", S), ("phone", S),
                         ("hired_at", TS)),
    "suppliers": _schema(("id", L), ("name", S), ("contact", S), ("phone", S), ("address", S)),
    "carriers": _schema(("id", L), ("name", S), ("contact", S), ("phone", S), ("email", S)),
    "routes": _schema(("id", L), ("carrier_id", L), ("origin", S), ("destination", S),
                      ("est_hours", I)),
    "invoices": _schema(("id", L), ("sold_at", TS), ("customer_id", L), ("employee_id", L),
                        ("total", MONEY)),
    "invoice_lines": _schema(("id", L), ("invoice_id", L), ("product_id", L), ("quantity", I),
                             ("unit_price", MONEY)),
    "stock_readings": _schema(("id", L), ("product_id", L), ("quantity", I), ("updated_at", TS)),
    "shipment_orders": _schema(("id", L), ("sale_id", L), ("shipped_at", TS), ("status", S),
                               ("method", S), ("delivered_at", TS)),
    "shipment_details": _schema(("id", L), ("shipment_id", L), ("city", S), ("postal_code", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
