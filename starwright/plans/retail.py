"""The retail star schema: dimension and fact builders configured with the model's rules.

Every builder is lazy: it returns DataFrames whose plans Catalyst optimizes when a job writes or
collects them. Builders that can reject rows return ``(table, quarantine)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from starwright.functions.dates import date_key, hours_between
from starwright.functions.keys import member_id, stable_id
from starwright.functions.rules import first_match, map_values, replace_outliers
from starwright.functions.text import ci_equal, fold, strip_chars
from starwright.operators import dimensions as dims
from starwright.operators.integrity import one_per_key
from starwright.operators.joins import bounded_broadcast, keep_existing, map_distinct
from starwright.operators.quarantine import split_required
from starwright.plans import rules as R

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Calendar:
    """The calendar window; a day belongs to the calendar when it lies inside it."""

    start: date
    end: date

    @classmethod
    def around(cls, as_of: datetime) -> "Calendar":
        s, e = dims.calendar_window(as_of, R.CALENDAR_YEARS_BEFORE, R.CALENDAR_YEARS_AFTER)
        return cls(s, e)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, ts: Column) -> Column:
        """True when the day of timestamp ``ts`` is a calendar day; a range test that Parquet
        scans can use to skip row groups."""
        lo = datetime.combine(self.start, datetime.min.time())
        hi = datetime.combine(self.end + timedelta(days=1), datetime.min.time())
        return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))

    def key_of(self, ts: Column) -> Column:
        """``yyyymmdd`` of the day of ``ts`` when it is a calendar day, else NULL."""
        return F.when(self.contains(ts), date_key(F.to_date(ts)))


def _as_of(as_of: datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


# ---------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, cal: Calendar) -> DataFrame:
    base = dims.calendar(spark, cal.start, cal.end, R.MONTH_NAMES, R.WEEKDAY_NAMES)
    out = dims.holiday_flags(base, R.HOLIDAYS)
    return out.select("date_key", "date", "year", "quarter", "month", "month_name", "week", "day",
                      "weekday", "weekday_name", "is_holiday", "quarter_name")


def dim_ship_status(spark: SparkSession, as_of: datetime) -> DataFrame:
    schema = StructType([StructField("status_id", IntegerType(), False),
                         StructField("status_name", StringType(), False),
                         StructField("description", StringType(), True),
                         StructField("created_at", TimestampNTZType(), False),
                         StructField("modified_at", TimestampNTZType(), True)])
    rows = [(i, n, d, as_of, None) for i, n, d in R.SHIP_STATUSES]
    return dims.literal_dimension(spark, rows, schema)


def standard_category(c: Column) -> Column:
    """Category after the ordered substring rules."""
    return first_match(c, R.CATEGORY_RULES)


def is_floor_category(category: Column) -> Column:
    """The category whose low prices are typing errors (compared ignoring case and trailing spaces)."""
    return F.coalesce(ci_equal(category, R.PRICE_FLOOR_CATEGORY), F.lit(False))


def repaired_price(price: Column, category: Column, floor_category: Column | None = None) -> Column:
    """Price with outliers replaced, judged against the standardized category.

    ``floor_category`` may carry :func:`is_floor_category` precomputed per distinct category.
    """
    in_floor = is_floor_category(category) if floor_category is None else floor_category
    return replace_outliers(price, [
        ((price < F.lit(R.PRICE_FLOOR)) & in_floor, F.lit(R.PRICE_FLOOR_VALUE).cast(MONEY)),
        (price > F.lit(R.PRICE_CEILING), F.lit(R.PRICE_CEILING_VALUE).cast(MONEY)),
    ]).cast(MONEY)


def standard_city(c: Column) -> Column:
    return first_match(c, R.CITY_RULES, R.CITY_EQUAL_RULES)


def normalized_email(c: Column) -> Column:
    return F.lower(c)


def normalized_phone(c: Column) -> Column:
    return strip_chars(c, R.PHONE_STRIP)


def region_of(city: Column) -> Column:
    return dims.region_lookup(city, R.REGIONS, R.REGION_DEFAULT)


def cleansed_product_values(df: DataFrame) -> DataFrame:
    """Apply the category rules, then the price rules that depend on the new category.

    The rules run once per distinct raw category.
    """
    cols = df.columns
    mapped = map_distinct(df, "category", {
        "__cat": standard_category,
        "__floor": lambda c: is_floor_category(standard_category(c)),
    })
    return (mapped.withColumn("price", repaired_price(F.col("price"), F.col("__cat"), F.col("__floor")))
            .withColumn("category", F.col("__cat")).select(*cols))


def dim_product(products: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    src = cleansed_product_values(products)
    return dims.build_dimension(
        src, "id", "product_id", "product_key", R.KEY_PREFIX["product"],
        [F.col("name").alias("product_name"), F.col("description"), F.col("category"),
         F.col("price").cast(MONEY).alias("price")],
        ["name", "category", "price"], as_of)


def dim_customer(customers: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    src = map_distinct(customers, "city", {"__city": standard_city})
    return dims.build_dimension(
        src, "id", "customer_id", "customer_key", R.KEY_PREFIX["customer"],
        [F.col("name").alias("customer_name"), normalized_email(F.col("email")).alias("email"),
         normalized_phone(F.col("phone")).alias("phone"), F.col("address"),
         F.col("__city").alias("city"), F.col("postal_code"),
         F.lit(R.COUNTRY).alias("country")],
        ["name"], as_of)


def dim_employee(employees: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    return dims.build_dimension(
        employees, "id", "employee_id", "employee_key", R.KEY_PREFIX["employee"],
        [F.col("name").alias("employee_name"), "job_title", "email", "phone", "hired_at"],
        ["name", "job_title"], as_of)


def dim_supplier(suppliers: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    return dims.build_dimension(
        suppliers, "id", "supplier_id", "supplier_key", R.KEY_PREFIX["supplier"],
        [F.col("name").alias("supplier_name"), "contact", "phone", "address"], ["name"], as_of)


def dim_carrier(carriers: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    return dims.build_dimension(
        carriers, "id", "carrier_id", "carrier_key", R.KEY_PREFIX["carrier"],
        [F.col("name").alias("carrier_name"), "contact", "phone", "email"], ["name"], as_of)


def dim_location(details: DataFrame, routes: DataFrame, as_of: datetime) -> DataFrame:
    return dims.locations(details, routes, R.REGIONS, R.REGION_DEFAULT, R.COUNTRY, as_of)


# ---------------------------------------------------------------- facts

def fact_sales(lines: DataFrame, invoices: DataFrame, cal: Calendar, d_product: DataFrame,
               d_customer: DataFrame, d_employee: DataFrame, as_of: datetime,
               require_known: bool = True) -> tuple[DataFrame, DataFrame]:
    """Sales at sale-line grain; returns (fact, lines rejected for NULL quantity or price).

    Header-level filters (calendar day, known customer and employee) run on invoices before the
    join. Copies of a line name the same invoice, so lines move once, to their invoice, where they
    are compared and joined. The few rejected lines are sent to the invoices instead.
    """
    total = lines.count()
    heads = (invoices.filter(cal.contains(F.col("sold_at")))
             .select(F.col("id").alias("source_sale_id"), "sold_at", "customer_id", "employee_id"))
    columns = lines.columns
    if require_known:
        heads = keep_existing(heads, "customer_id", d_customer, "customer_id")
        heads = keep_existing(heads, "employee_id", d_employee, "employee_id")
        lines = keep_existing(lines, "product_id", d_product, "product_id")
    of_invoice = F.col("invoice_id") == F.col("source_sale_id")
    good, rejected = split_required(lines, ["quantity", "unit_price"])
    sold = one_per_key(good, "id", near="invoice_id", rows=total).join(heads, of_invoice)
    rejected = heads.join(bounded_broadcast(rejected.dropDuplicates(["id"])), of_invoice)
    return sale_rows(sold, as_of), rejected.select(*columns, "failed_columns")


def sale_rows(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Fact rows of sale lines that carry ``sold_at, customer_id, employee_id`` of their invoice."""
    return lines.select(
        F.col("id").alias("sales_fact_id"),
        date_key(F.to_date("sold_at")).alias("date_key"),
        "product_id", "customer_id", "employee_id", "quantity",
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.lit(0).cast(MONEY).alias("discount"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(MONEY).alias("total"),
        F.col("invoice_id").alias("source_sale_id"),
        F.col("id").alias("source_line_id"),
        _as_of(as_of).alias("loaded_at"),
    )


def repaired_stock(q: Column) -> Column:
    return replace_outliers(q, [(q < 0, 0), (q > R.STOCK_CEILING, R.STOCK_CEILING_VALUE)]).cast("int")


def inventory_rows(readings: DataFrame, cal: Calendar, d_product: DataFrame,
                   require_known: bool = True) -> DataFrame:
    """Readings on a calendar day of a known product, copies included (before the quantity rules)."""
    r = readings.filter(cal.contains(F.col("updated_at")))
    return keep_existing(r, "product_id", d_product, "product_id") if require_known else r


def fact_inventory(readings: DataFrame, cal: Calendar, d_product: DataFrame, as_of: datetime,
                   keep_reading_time: bool = False, require_known: bool = True,
                   ) -> tuple[DataFrame, DataFrame]:
    """One row per stock reading; returns (fact, readings rejected for NULL quantity)."""
    good, rejected = split_required(inventory_rows(readings, cal, d_product, require_known), ["quantity"])
    return (reading_rows(one_per_key(good, "id", rows=readings.count()), as_of, keep_reading_time),
            rejected.dropDuplicates(["id"]))


def reading_rows(readings: DataFrame, as_of: datetime, keep_reading_time: bool = False) -> DataFrame:
    """Fact rows of stock readings, with impossible quantities replaced."""
    cols = [
        F.col("id").alias("inventory_fact_id"),
        date_key(F.to_date("updated_at")).alias("date_key"),
        "product_id",
        repaired_stock(F.col("quantity")).alias("quantity"),
        F.col("id").alias("source_inventory_id"),
        _as_of(as_of).alias("loaded_at"),
    ]
    return readings.select(*cols, *(["updated_at"] if keep_reading_time else []))


def status_id(status: Column) -> Column:
    return map_values(status, R.STATUS_ENCODING, R.STATUS_DEFAULT).cast("int")


def with_milestones(orders: DataFrame, cal: Calendar, status_col: str | None = None) -> DataFrame:
    """Add status_id, delivery_date_key and actual_hours to shipment order rows.

    The status rules run once per distinct status text, unless ``status_col`` already holds the
    encoded status.
    """
    if status_col is None:
        o = map_distinct(orders, "status", {"__status_id": status_id})
    else:
        o = orders.withColumnRenamed(status_col, "__status_id")
    st = F.col("__status_id")
    done = (st == R.DELIVERED_STATUS) & F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()
    return (o.withColumn("status_id", st.cast("int"))
            .withColumn("delivery_date_key", F.when(done, cal.key_of(F.col("delivered_at"))))
            .withColumn("actual_hours", F.when(done, hours_between(F.col("shipped_at"), F.col("delivered_at"))))
            .drop("__status_id"))


def delivery_milestones(orders: DataFrame, cal: Calendar) -> DataFrame:
    """Status id, delivery day and actual hours per shipment order (accumulating snapshot)."""
    return with_milestones(orders, cal).select(
        F.col("id").alias("shipment_id"), "status_id", "delivery_date_key", "actual_hours")


def carrier_of(order_id: Column) -> Column:
    """Carrier assigned to a shipment order by rule."""
    return order_id % F.lit(R.CARRIER_COUNT) + F.lit(1)


def is_express(method: Column) -> Column:
    return F.coalesce(ci_equal(method, R.EXPRESS_METHOD), F.lit(False))


def tariff(method: Column, est_hours: Column, express: Column | None = None) -> Column:
    """Shipping cost of one order on one route; ``express`` may be precomputed per method."""
    per_h, base = R.EXPRESS_TARIFF
    s_per_h, s_base = R.STANDARD_TARIFF
    express = is_express(method) if express is None else express
    cost = F.when(express, est_hours * per_h + base).otherwise(est_hours * s_per_h + s_base)
    return cost.cast(MONEY)


def shipping_cost(orders: DataFrame, routes: DataFrame) -> DataFrame:
    o = map_distinct(orders, "method", {"__express": is_express}).select(
        F.col("id").alias("shipment_id"), "method", "__express", carrier_of(F.col("id")).alias("carrier_key"))
    r = bounded_broadcast(routes.select(F.col("id").alias("route_id"), "carrier_id", "est_hours"))
    j = o.join(r, F.col("carrier_key") == F.col("carrier_id"))
    return j.select("shipment_id", "route_id", "carrier_id", "method", "est_hours",
                    tariff(F.col("method"), F.col("est_hours"), F.col("__express")).alias("cost"))


def repaired_est_hours(h: Column) -> Column:
    return replace_outliers(h, [(h > R.EST_HOURS_CEILING, R.EST_HOURS_VALUE)]).cast("int")


def repaired_actual_hours(actual: Column, est_repaired: Column) -> Column:
    bad = actual.isNotNull() & ((actual < R.ACTUAL_HOURS_MIN) | (actual > R.ACTUAL_HOURS_MAX))
    return F.when(bad, est_repaired).otherwise(actual).cast("int")


SHIPMENT_COLUMNS = ("shipment_fact_id", "ship_date_key", "est_date_key", "delivery_date_key",
                    "product_id", "customer_id", "carrier_id", "origin_id", "destination_id",
                    "status_id", "method", "est_hours", "actual_hours", "cost",
                    "source_shipment_id", "source_detail_id", "source_route_id", "source_line_id",
                    "loaded_at")


def with_route_values(rows: DataFrame, cal: Calendar) -> DataFrame:
    """Add what follows from a shipment's route: estimated day, hours and cost. The day must be a calendar day."""
    est_ts = F.timestamp_add("HOUR", F.col("est_hours"), F.col("shipped_at"))
    est_fixed = repaired_est_hours(F.col("est_hours"))
    return (rows.filter(cal.contains(est_ts)).withColumns({
        "est_date_key": date_key(F.to_date(est_ts)),
        "cost": tariff(F.col("method"), F.col("est_hours"), F.col("__express")),
        "actual_hours": repaired_actual_hours(F.col("actual_hours"), est_fixed),
        "est_hours": est_fixed}).drop("shipped_at", "__express"))


def fanned_out(shipped: DataFrame, routes: DataFrame, destinations: DataFrame, cal: Calendar) -> DataFrame:
    """``shipped`` on every route and origin of its carrier and to every location of its city.

    Each carrier's routes and each city's locations are gathered once, so a row takes them along and is
    sorted by its ship day before it multiplies. ``place`` numbers the rows made from one.
    """
    ways = routes.groupBy(F.col("carrier_id").alias("way_carrier")).agg(F.array_sort(F.collect_list(
        F.struct("source_route_id", "origin_id", "carrier_id", "est_hours"))).alias("ways"))
    ends = destinations.groupBy("d_city").agg(F.array_sort(F.collect_list("destination_id")).alias("ends"))
    rows = (shipped.join(bounded_broadcast(ways), F.col("carrier_key") == F.col("way_carrier"))
            .join(bounded_broadcast(ends), F.col("detail_city") == F.col("d_city"))
            .drop("carrier_key", "way_carrier", "detail_city", "d_city")
            .sortWithinPartitions("ship_date_key"))
    kept = [c for c in rows.columns if c != "ways"]
    rows = with_route_values(rows.select(*kept, F.posexplode("ways").alias("way_place", "way")).select("*", "way.*"), cal)
    kept = [c for c in rows.columns if c not in ("ends", "way", "way_place")]
    return (rows.select(*kept, (F.col("way_place") * F.size("ends")).alias("first"),
                        F.posexplode("ends").alias("end_place", "destination_id"))
            .withColumn("place", F.col("first") + F.col("end_place")))


def fact_shipments(orders: DataFrame, details: DataFrame, invoices: DataFrame, lines: DataFrame,
                   routes: DataFrame, cal: Calendar, d_product: DataFrame, d_customer: DataFrame,
                   d_carrier: DataFrame, d_location: DataFrame, as_of: datetime,
                   unique: bool = False, require_known: bool = True) -> DataFrame:
    """Shipment fact over orders, invoice lines, destinations, carrier routes and locations.

    By default every route of the order's carrier and every location of each city gives a row,
    so an order fans out. With ``unique`` each (order, line, detail) keeps its lowest qualifying
    route, and each city resolves to its lowest location id.

    The shuffled joins run first on narrow rows (destinations with orders on the order id, then
    invoices and lines on the invoice id). Routes and locations, which are small lookup tables,
    fan rows out last: see :func:`fanned_out`. The unique variant picks its route before, so no
    row multiplies. Without ``require_known`` the product and the customer need not exist in
    their dimensions.
    """
    # Status and method rules run once per distinct (status, method) pair.
    o = map_distinct(orders.filter(cal.contains(F.col("shipped_at"))), ["status", "method"],
                     {"__sid": lambda st, m: status_id(st), "__express": lambda st, m: is_express(m)})
    o = with_milestones(o, cal, status_col="__sid").select(
        F.col("id").alias("source_shipment_id"), "sale_id", "shipped_at", "method", "__express",
        carrier_of(F.col("id")).alias("carrier_key"), "status_id", "delivery_date_key", "actual_hours")

    # Locations by folded city; the unique variant keeps the lowest location id per city.
    locs = d_location.select("location_id", fold("city").alias("city_key"))
    if unique:
        locs = locs.groupBy("city_key").agg(F.min("location_id").alias("location_id"))

    # Routes of known carriers whose origin city has a location, with the origin locations.
    r = keep_existing(routes, "carrier_id", d_carrier, "carrier_id").select(
        F.col("id").alias("source_route_id"), "carrier_id", "origin", "est_hours")
    route_origins = r.join(locs, fold("origin") == F.col("city_key")).select(
        F.col("source_route_id").alias("o_route_id"), F.col("location_id").alias("origin_id"))
    r = bounded_broadcast(r.join(route_origins.select(F.col("o_route_id").alias("source_route_id")).distinct(),
                                 "source_route_id", "left_semi").drop("origin"))

    if unique:
        # A route qualifies when the estimated day is a calendar day.
        est_ts = F.timestamp_add("HOUR", F.col("est_hours"), F.col("shipped_at"))
        orders_routes = (o.join(r, F.col("carrier_key") == F.col("carrier_id"))
                         .filter(cal.contains(est_ts)).drop("carrier_key"))
        order_cols = [c for c in orders_routes.columns if c not in ("source_route_id", "carrier_id", "est_hours")]
        best = orders_routes.groupBy(*order_cols).agg(
            F.min(F.struct("source_route_id", "carrier_id", "est_hours")).alias("__r"))
        o = best.select(*order_cols, "__r.source_route_id", "__r.carrier_id", "__r.est_hours")

    heads = invoices.select(F.col("id").alias("invoice_id"), "customer_id")
    body = lines.select("id", "invoice_id", "product_id")
    if require_known:
        heads = keep_existing(heads, "customer_id", d_customer, "customer_id")
        body = keep_existing(body, "product_id", d_product, "product_id")
    body = one_per_key(body, "id", near="invoice_id", rows=lines.count())
    sale = body.join(heads, "invoice_id").withColumnRenamed("id", "source_line_id")

    # Destination locations per raw detail city, resolved once per distinct city.
    city_map = (details.select(F.col("city").alias("d_city")).filter(F.col("d_city").isNotNull()).distinct()
                .join(locs, fold("d_city") == F.col("city_key"))
                .select("d_city", F.col("location_id").alias("destination_id")))
    dests = details.select(F.col("id").alias("source_detail_id"),
                           F.col("shipment_id").alias("detail_shipment_id"),
                           F.col("city").alias("detail_city"))
    dests = dests.join(city_map.select("d_city").distinct(), F.col("detail_city") == F.col("d_city"),
                       "left_semi")

    sent = o.join(dests, F.col("source_shipment_id") == F.col("detail_shipment_id")).drop("detail_shipment_id")
    rows = sale.join(sent, F.col("sale_id") == F.col("invoice_id")).drop("sale_id", "invoice_id")
    rows = rows.withColumn("ship_date_key", date_key(F.to_date("shipped_at")))
    if unique:
        rows = (rows.join(bounded_broadcast(route_origins), F.col("source_route_id") == F.col("o_route_id"))
                    .join(bounded_broadcast(city_map), F.col("detail_city") == F.col("d_city")))
        rows = with_route_values(rows, cal)
        fact_id = stable_id("source_shipment_id", "source_line_id", "source_detail_id", "source_route_id",
                            "origin_id", "destination_id")
    else:
        ways = r.join(route_origins, F.col("source_route_id") == F.col("o_route_id"))
        rows = fanned_out(rows, ways, city_map, cal)
        fact_id = member_id("place", "source_shipment_id", "source_line_id", "source_detail_id")

    return rows.select(fact_id.alias("shipment_fact_id"),
                       *[c for c in SHIPMENT_COLUMNS if c not in ("shipment_fact_id", "loaded_at")],
                       _as_of(as_of).alias("loaded_at"))
