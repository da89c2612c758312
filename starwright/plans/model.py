"""Declared specs of the warehouse tables: columns and types, key, references, grain.

The specs drive schema conformance, the column catalog and the referential checks, so the
model is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES = {"int": IntegerType(), "bigint": LongType(), "string": StringType(),
                 "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType()}


def parse_type(text: str) -> DataType:
    """Spark type of a declared type name such as ``bigint`` or ``decimal(18,2)``."""
    if text.startswith("decimal("):
        p, s = text[len("decimal("):-1].split(",")
        return DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[text]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    description: str | None = None
    grain: str | None = None
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, parse_type(t), True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def dependencies(self) -> list[str]:
        return sorted({t for t, _ in self.references.values()})


AUDIT = (("created_at", "timestamp_ntz"), ("modified_at", "timestamp_ntz"), ("is_active", "boolean"))
MONEY = "decimal(18,2)"

_DATE_FK = ("dim_date", "date_key")

SPECS: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("dim_date", (
        ("date_key", "int"), ("date", "date"), ("year", "int"), ("quarter", "int"), ("month", "int"),
        ("month_name", "string"), ("week", "int"), ("day", "int"), ("weekday", "int"),
        ("weekday_name", "string"), ("is_holiday", "boolean"), ("quarter_name", "string")),
        ("date_key",), "Calendario diario con jerarquía año, trimestre, mes, semana y día", "Un día"),
    TableSpec("dim_product", (
        ("product_id", "bigint"), ("product_key", "string"), ("product_name", "string"),
        ("description", "string"), ("category", "string"), ("price", MONEY)) + AUDIT,
        ("product_id",), "Productos con categoría estandarizada y precio de lista", "Un producto",
        not_null=("product_name", "category", "price"),
        lengths={"product_name": 255, "category": 100}),
    TableSpec("dim_customer", (
        ("customer_id", "bigint"), ("customer_key", "string"), ("customer_name", "string"),
        ("email", "string"), ("phone", "string"), ("address", "string"), ("city", "string"),
        ("postal_code", "string"), ("country", "string")) + AUDIT,
        ("customer_id",), "Clientes con correo, teléfono y ciudad normalizados", "Un cliente",
        not_null=("customer_name",),
        lengths={"customer_name": 255, "email": 255, "phone": 50, "city": 100, "postal_code": 20}),
    TableSpec("dim_employee", (
        ("employee_id", "bigint"), ("employee_key", "string"), ("employee_name", "string"),
        ("job_title", "string"), ("email", "string"), ("phone", "string"),
        ("hired_at", "timestamp_ntz")) + AUDIT,
        ("employee_id",), "Empleados y vendedores", "Un empleado",
        not_null=("employee_name", "job_title")),
    TableSpec("dim_supplier", (
        ("supplier_id", "bigint"), ("supplier_key", "string"), ("supplier_name", "string"),
        ("contact", "string"), ("phone", "string"), ("address", "string")) + AUDIT,
        ("supplier_id",), "Proveedores", "Un proveedor", not_null=("supplier_name",)),
    TableSpec("dim_carrier", (
        ("carrier_id", "bigint"), ("carrier_key", "string"), ("carrier_name", "string"),
        ("contact", "string"), ("phone", "string"), ("email", "string")) + AUDIT,
        ("carrier_id",), "Empresas de transporte", "Un transportista", not_null=("carrier_name",)),
    TableSpec("dim_location", (
        ("location_id", "bigint"), ("city", "string"), ("postal_code", "string"),
        ("country", "string"), ("region", "string")) + AUDIT,
        ("location_id",), "Ciudades y códigos postales de destino y de rutas", "Ciudad y código postal"),
    TableSpec("dim_ship_status", (
        ("status_id", "int"), ("status_name", "string"), ("description", "string"),
        ("created_at", "timestamp_ntz"), ("modified_at", "timestamp_ntz")),
        ("status_id",), "Estados posibles de un envío", "Un estado"),
    TableSpec("fact_sales", (
        ("sales_fact_id", "bigint"), ("date_key", "int"), ("product_id", "bigint"),
        ("customer_id", "bigint"), ("employee_id", "bigint"), ("quantity", "int"),
        ("unit_price", MONEY), ("discount", MONEY), ("total", MONEY),
        ("source_sale_id", "bigint"), ("source_line_id", "bigint"), ("loaded_at", "timestamp_ntz")),
        ("source_line_id",), "Ventas al nivel de línea de factura", "Una línea de venta",
        references={"date_key": _DATE_FK, "product_id": ("dim_product", "product_id"),
                    "customer_id": ("dim_customer", "customer_id"),
                    "employee_id": ("dim_employee", "employee_id")},
        not_null=("quantity", "unit_price", "total")),
    TableSpec("fact_inventory", (
        ("inventory_fact_id", "bigint"), ("date_key", "int"), ("product_id", "bigint"),
        ("quantity", "int"), ("source_inventory_id", "bigint"), ("loaded_at", "timestamp_ntz")),
        ("source_inventory_id",), "Lecturas de existencias por producto", "Una lectura de inventario",
        references={"date_key": _DATE_FK, "product_id": ("dim_product", "product_id")},
        not_null=("quantity",)),
    TableSpec("fact_shipments", (
        ("shipment_fact_id", "bigint"), ("ship_date_key", "int"), ("est_date_key", "int"),
        ("delivery_date_key", "int"), ("product_id", "bigint"), ("customer_id", "bigint"),
        ("carrier_id", "bigint"), ("origin_id", "bigint"), ("destination_id", "bigint"),
        ("status_id", "int"), ("method", "string"), ("est_hours", "int"), ("actual_hours", "int"),
        ("cost", MONEY), ("source_shipment_id", "bigint"), ("source_detail_id", "bigint"),
        ("source_route_id", "bigint"), ("source_line_id", "bigint"), ("loaded_at", "timestamp_ntz")),
        ("source_shipment_id", "source_line_id", "source_detail_id", "source_route_id"),
        "Envíos por orden, línea, destino y ruta", "Orden de envío, línea, detalle y ruta",
        references={"ship_date_key": _DATE_FK, "est_date_key": _DATE_FK,
                    "delivery_date_key": _DATE_FK, "product_id": ("dim_product", "product_id"),
                    "customer_id": ("dim_customer", "customer_id"),
                    "carrier_id": ("dim_carrier", "carrier_id"),
                    "origin_id": ("dim_location", "location_id"),
                    "destination_id": ("dim_location", "location_id"),
                    "status_id": ("dim_ship_status", "status_id")}),
    TableSpec("load_control", (
        ("table_name", "string"), ("last_loaded_at", "timestamp_ntz"), ("last_id", "bigint"),
        ("rows_inserted", "bigint"), ("rows_updated", "bigint"), ("run_at", "timestamp_ntz")),
        ("table_name",), "Marcas de carga incremental", "Una tabla destino"),
    TableSpec("dq_results", (
        ("checked_at", "timestamp_ntz"), ("category", "string"), ("table_name", "string"),
        ("column_name", "string"), ("check_type", "string"), ("status", "string"),
        ("description", "string"), ("affected_rows", "bigint"), ("detail", "string")),
        (), "Resultados de validación", "Un resultado de verificación"),
]}

SPECS["fact_shipments_unique"] = replace(
    SPECS["fact_shipments"], name="fact_shipments_unique", key=("source_shipment_id", "source_line_id", "source_detail_id"),
    description="Envíos sin repetición por rutas ni ubicaciones", grain="Orden de envío, línea y detalle")

DIMENSIONS = ("dim_date", "dim_product", "dim_customer", "dim_employee", "dim_supplier",
              "dim_carrier", "dim_location", "dim_ship_status")
FACTS = ("fact_sales", "fact_inventory", "fact_shipments")
MODEL_TABLES = DIMENSIONS + FACTS


def table_kind(name: str) -> str:
    """Kind of a table from its name prefix."""
    if name.startswith("dim_"):
        return "Dimensión"
    if name.startswith("fact_"):
        return "Hecho"
    return "Otra"
