"""Edge cases of the warehouse rules, on small rows built here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starwright.operators import dimensions as dims
from starwright.operators import integrity
from starwright.plans import retail
from starwright.plans import rules as R

D = Decimal


def one_col(spark, values, type_="string", name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_sunday_first_weeks(spark):
    cal = dims.calendar(spark, date(2000, 12, 31), date(2021, 1, 3), R.MONTH_NAMES, R.WEEKDAY_NAMES)
    weeks = {r["date"]: r["week"] for r in cal.filter(F.col("date").isin(
        date(2021, 1, 1), date(2021, 1, 3), date(2000, 12, 31))).collect()}
    assert weeks == {date(2021, 1, 1): 1, date(2021, 1, 3): 2, date(2000, 12, 31): 54}


def test_calendar_bounds_inclusive_and_labels(spark):
    cal = retail.dim_date(spark, retail.Calendar(date(2023, 6, 15), date(2028, 6, 15)))
    assert cal.count() == 1828
    row = cal.filter(F.col("date") == date(2024, 7, 20)).first()
    assert row["is_holiday"] and row["date_key"] == 20240720 and row["weekday"] == 7
    assert row["quarter_name"] == "Trimestre 3 de 2024" and row["month_name"] == "julio"
    assert not cal.filter(F.col("date") == date(2024, 8, 7)).first()["is_holiday"]


def test_default_calendar_has_five_years(spark):
    cal = retail.Calendar.around(datetime(2023, 1, 1))
    assert (cal.start, cal.end, cal.days) == (date(2022, 1, 1), date(2027, 1, 1), 1827)


def test_category_rules(spark):
    # Made-up category spellings, one with a combining accent.
    df = one_col(spark, ["ELECTRONICOS", "Electrónica", "Mobile phone", "Popcorn", "Móviles", "", None])
    out = col_values(df, retail.standard_category(F.col("v")))
    assert out == ["Electrónicos", "Electrónica", "Muebles", "Computadores", "Celulares", "", None]


def test_city_rules(spark):
    df = one_col(spark, ["BTA", "Santiago de Cali", "Calima", "CALI ", "MEDELLIN ", "B/quilla", "", None])
    out = col_values(df, retail.standard_city(F.col("v")))
    assert out == ["Bogotá", "Cali", "Calima", "Cali", "Medellín", "B/quilla", "", None]


def test_phone_and_email(spark):
    df = one_col(spark, ["+57 (300) 123-45.67 x9", None])
    assert col_values(df, retail.normalized_phone(F.col("v"))) == ["+573001234567x9", None]
    assert col_values(one_col(spark, [" A@X.COM"]), retail.normalized_email(F.col("v"))) == [" a@x.com"]


def test_price_repair(spark):
    rows = [("Electrónicos", D("999.99")), ("Muebles", D("999.99")), ("Electrónicos", D("1000.00")),
            ("Muebles", D("10000000.00")), ("Muebles", D("10000000.01")), ("electrónicos ", D("5.00"))]
    df = spark.createDataFrame(rows, "category string, price decimal(18,2)")
    out = col_values(df, retail.repaired_price(F.col("price"), F.col("category")))
    assert out == [D("50000.00"), D("999.99"), D("1000.00"), D("10000000.00"), D("5000000.00"), D("50000.00")]


def test_stock_and_duration_repair(spark):
    assert col_values(one_col(spark, [-1, 1000, 1001, None], "int"), retail.repaired_stock(F.col("v"))) == \
        [0, 1000, 100, None]
    df = spark.createDataFrame([(169, 241), (168, 240), (10, 0), (10, None)], "e int, a int")
    fixed = retail.repaired_est_hours(F.col("e"))
    out = df.select(fixed.alias("e"), retail.repaired_actual_hours(F.col("a"), fixed).alias("a")).collect()
    assert [tuple(r) for r in out] == [(72, 72), (168, 240), (10, 10), (10, None)]


def test_status_encoding_and_tariff(spark):
    df = one_col(spark, ["Entregado", "Cancelado", None, "ENTREGADO ", "En transito", "En tránsito"])
    assert col_values(df, retail.status_id(F.col("v"))) == [3, 1, 1, 3, 1, 2]
    t = spark.createDataFrame([("Express", 24), ("Estándar", 24), (None, 24), ("express ", 24), ("Express", None)],
                              "m string, h int")
    assert col_values(t, retail.tariff(F.col("m"), F.col("h"))) == \
        [D("44000.00"), D("22000.00"), D("22000.00"), D("44000.00"), None]


def test_estimated_day_crosses_midnight(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 20, 0), 30)], "s timestamp_ntz, h int")
    est = F.to_date(F.timestamp_add("HOUR", F.col("h"), F.col("s")))
    assert col_values(df, est) == [date(2024, 4, 2)]


def test_actual_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 8, 30)),
                                (datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 11, 59))],
                               "s timestamp_ntz, d timestamp_ntz")
    from starwright.functions.dates import hours_between
    assert col_values(df, hours_between(F.col("s"), F.col("d"))) == [-1, 25]


def test_locations_from_details_and_routes(spark):
    details = spark.createDataFrame([(1, 1, "Cali", "1"), (2, 1, "Cali", "2"), (3, 1, "CALI ", "2")],
                                    "id bigint, shipment_id bigint, city string, postal_code string")
    routes = spark.createDataFrame([(1, 1, "Cali", "Pasto", 5), (2, 1, "Pasto", "Cali", 5)],
                                   "id bigint, carrier_id bigint, origin string, destination string, est_hours int")
    loc = retail.dim_location(details, routes, datetime(2023, 1, 1)).collect()
    assert len(loc) == 3
    pasto = [r for r in loc if r["city"] == "Pasto"][0]
    assert pasto["postal_code"] is None and pasto["region"] == "Otra"
    assert {r["region"] for r in loc if r["city"] != "Pasto"} == {"Pacífica"}
    assert len({r["location_id"] for r in loc}) == 3


def test_customer_key_and_quarantine(spark):
    rows = [(105, "Ana", "A@X", None, None, "bogota", None), (7, None, None, None, None, None, None),
            (8, " ", None, None, None, None, None)]
    src = spark.createDataFrame(rows, "id bigint, name string, email string, phone string, address string, "
                                      "city string, postal_code string")
    dim, rejected = retail.dim_customer(src, datetime(2023, 1, 1))
    got = {r["customer_id"]: r for r in dim.collect()}
    assert set(got) == {105, 8}
    assert got[105]["customer_key"] == "C-105" and got[105]["city"] == "Bogotá" and got[105]["email"] == "a@x"
    assert [r["failed_columns"] for r in rejected.collect()] == ["name"]


def test_duplicate_groups_without_pairs(spark):
    names = spark.createDataFrame([(1, "a"), (2, "A "), (3, "a"), (4, "b")], "id bigint, name string")
    from starwright.functions.text import fold
    dups = integrity.shared_values(names, fold(F.col("name")))
    assert sorted(r["id"] for r in dups.collect()) == [1, 2, 3]
    surplus = names.agg(integrity.surplus_count(names, fold(F.col("name")))).first()[0]
    assert surplus == 2


def test_orphans_ignore_null_keys_unless_asked(spark):
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,)], "k bigint")
    assert [r[0] for r in integrity.orphans(fact, "k", dim, "k").collect()] == [9]
    assert sorted(integrity.keep_known_or_missing(fact, "k", dim, "k").collect(), key=repr) == \
        sorted(fact.filter(F.col("k").isNull() | (F.col("k") == 1)).collect(), key=repr)
    assert integrity.orphans(fact, "k", dim, "k", null_is_orphan=True).count() == 2
    empty = dim.limit(0)
    assert integrity.orphans(fact, "k", empty, "k").count() == 2


def test_lowest_per_group_treats_nulls_equal(spark):
    lines = spark.createDataFrame([(3, 1, None), (2, 1, None), (5, 1, 7), (4, 1, 7), (6, 2, 7)],
                                  "id bigint, a bigint, b bigint")
    kept = integrity.lowest_per_group(lines, ["a", "b"], "id")
    assert sorted(tuple(r) for r in kept.collect()) == [(2, 1, None), (4, 1, 7), (6, 2, 7)]


def test_conform_schema_fills_only_missing_columns(spark):
    from starwright.operators.schema import conform_schema
    from starwright.plans.model import SPECS
    src = spark.createDataFrame([(1, "P-1", "a", None, "Ropa", "12.5")],
                                "product_id bigint, product_key string, product_name string, "
                                "description string, category string, price string")
    out = conform_schema(src, SPECS["dim_product"].schema, {"is_active": True, "description": "x"}).first()
    assert out["price"] == D("12.50") and out["description"] is None and out["is_active"] is True
    assert out["created_at"] is None


def test_lookup_by_distinct_values_keeps_rows_and_nulls(spark):
    from starwright.operators.joins import map_distinct
    df = spark.createDataFrame([(1, "Entregado", "express"), (2, None, None), (3, "Entregado", None),
                                (4, "Entregado", "express")], "id int, st string, m string")
    out = map_distinct(df, ["st", "m"], {"sid": lambda s, m: retail.status_id(s),
                                         "x": lambda s, m: retail.is_express(m)})
    got = sorted(tuple(r) for r in out.select("id", "st", "m", "sid", "x").collect())
    assert got == [(1, "Entregado", "express", 3, True), (2, None, None, 1, False),
                   (3, "Entregado", None, 3, False), (4, "Entregado", "express", 3, True)]
