"""Schema definitions for sale lines. The Spanish column names match the shops' source files.

``fecha`` is the date, ``id_cliente`` the customer, ``id_producto`` and ``nombre_producto`` the
product, ``unidades`` the units, ``precio_unitario`` the unit price and ``importe`` the amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.parsing import PRICE_TYPE, UNITS_TYPE

# Lines have no order ID, so date, customer and product form the natural key of a sale.
SALE_KEY = ("fecha", "id_cliente", "id_producto")
MEASURES = ("unidades", "precio_unitario")
SALE_VALUES = (*SALE_KEY, *MEASURES)
SALE_RAW_COLUMNS = (*SALE_KEY, "nombre_producto", *MEASURES)
LINEAGE = ("_ingest_ts", "_source_file", "_batch_id")

AMOUNT_TYPE = "decimal(27,7)"
AMOUNT_SUM_TYPE = "decimal(37,7)"
UNITS_SUM_TYPE = "decimal(22,3)"

SALE_VALUES_DDL = (
    "fecha date, id_cliente string, id_producto string, "
    f"unidades {UNITS_TYPE}, precio_unitario {PRICE_TYPE}"
)
SALE_RAW_DDL = ", ".join(f"{name} string" for name in SALE_RAW_COLUMNS)
LINEAGE_DDL = "_ingest_ts timestamp, _source_file string, _batch_id string"


def amount() -> Column:
    """Return the exact line amount, or null if units or unit price is null."""
    return F.col("unidades") * F.col("precio_unitario")
