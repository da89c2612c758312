"""Rules of the retail warehouse: labels, cleansing patterns, thresholds and tariffs.

These values define the model's semantics; the operators receive them as parameters.
"""

from __future__ import annotations

from decimal import Decimal

# Spanish month names, January first.
MONTH_NAMES = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
               "septiembre", "octubre", "noviembre", "diciembre")
# Spanish weekday names, Sunday first (weekday 1 = Sunday).
WEEKDAY_NAMES = ("domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado")
# National holidays flagged in the calendar, as (month, day): New Year, Labour Day,
# Independence Day and Christmas.
HOLIDAYS = ((1, 1), (5, 1), (7, 20), (12, 25))
# Calendar window around the load time, in years before and after.
CALENDAR_YEARS_BEFORE = 1
CALENDAR_YEARS_AFTER = 4

# Shipment statuses with fixed ids, names and descriptions.
SHIP_STATUSES = (
    (1, "En preparación", "El pedido está siendo preparado para su envío"),
    (2, "En tránsito", "El pedido se encuentra en ruta hacia su destino"),
    (3, "Entregado", "El pedido ha sido entregado satisfactoriamente al cliente"),
    (4, "Retrasado", "El envío está experimentando demoras"),
    (5, "Cancelado", "El envío ha sido cancelado"),
)
# Status text to status id when loading shipments; anything else loads as 1.
STATUS_ENCODING = ((("En preparación",), 1), (("En tránsito",), 2), (("Entregado",), 3))
STATUS_DEFAULT = 1
DELIVERED_STATUS = 3

# Category standardization: ordered (substrings, category); the first match wins.
CATEGORY_RULES = (
    (("lectron",), "Electrónicos"),
    (("lectrod",), "Electrodomésticos"),
    (("mueb", "mobil"), "Muebles"),
    (("celul", "movil", "móvil", "phone"), "Celulares"),
    (("comp", "laptop", "pc"), "Computadores"),
)

# City standardization: ordered (substrings, city), plus a whole-value rule for Cali that is
# tried third, before the substring rule for Santiago de Cali.
CITY_RULES = (
    (("bogot", "bta"), "Bogotá"),
    (("medell",), "Medellín"),
    (("santiago de cali",), "Cali"),
    (("barranq",), "Barranquilla"),
    (("cartag",), "Cartagena"),
)
CITY_EQUAL_RULES = ((2, "cali", "Cali"),)

# Region of a city; any other city, NULL included, is in region Otra.
REGIONS = ((("Bogotá", "Medellín"), "Andina"), (("Cali",), "Pacífica"),
           (("Barranquilla", "Cartagena"), "Caribe"))
REGION_DEFAULT = "Otra"
COUNTRY = "Colombia"

# Characters removed from phone numbers.
PHONE_STRIP = " -()."

# Price repair: below the floor in Electrónicos, and above the ceiling in any category.
PRICE_FLOOR = Decimal("1000")
PRICE_FLOOR_CATEGORY = "Electrónicos"
PRICE_FLOOR_VALUE = Decimal("50000.00")
PRICE_CEILING = Decimal("10000000")
PRICE_CEILING_VALUE = Decimal("5000000.00")

# Stock repair: negative readings become 0, readings above the ceiling become the value given.
STOCK_CEILING = 1000
STOCK_CEILING_VALUE = 100

# Duration repair in hours: estimates above the ceiling, actuals outside the band.
EST_HOURS_CEILING = 168
EST_HOURS_VALUE = 72
ACTUAL_HOURS_MIN = 1
ACTUAL_HOURS_MAX = 240

# Shipping tariff per method: cost = est_hours * per_hour + base.
EXPRESS_METHOD = "Express"
EXPRESS_TARIFF = (1000, 20000)
STANDARD_TARIFF = (500, 10000)

# Carrier assignment: shipment order id mod CARRIER_COUNT plus one.
CARRIER_COUNT = 50

# Business-key prefixes of the dimensions.
KEY_PREFIX = {"product": "P-", "customer": "C-", "employee": "E-", "supplier": "PR-",
              "carrier": "T-"}

# Plausible range of the mean sale line total.
MEAN_TOTAL_BOUNDS = (Decimal("10000"), Decimal("10000000"))

# Check statuses and their order in the summary.
STATUS_ERROR = "Error"
STATUS_WARNING = "Advertencia"
STATUS_INFO = "Informativo"
STATUS_PASS = "Éxito"
STATUS_RANK = ((STATUS_ERROR, 1), (STATUS_WARNING, 2), (STATUS_INFO, 3))
STATUS_RANK_OTHER = 4

# Change tags of the product change detection.
CHANGE_NEW = "NUEVO"
CHANGE_UPDATED = "ACTUALIZADO"

DEFAULT_DESCRIPTION = "Descripción pendiente"
