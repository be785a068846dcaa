"""DuckDB SQL equivalents of the load and merge queries."""

from tillhouse.queries.inputs_sql import (
    AMOUNT,
    BRONZE,
    CATALOG,
    DIMENSION,
    FACT,
    KEY,
    PASSES_BASIC,
    PASSES_FIRST_FAILURE,
    PASSES_STRICT,
    PASSES_WAREHOUSE,
    SILVER,
    STORED_LINES,
    VALUES,
    validate_rows,
    upsert_stored_sales,
    latest_valid_rows,
)

SALES_ETL_BASIC_RULES = f"""
SELECT {VALUES}, importe, row_id, _ingest_ts FROM {latest_valid_rows(BRONZE, PASSES_BASIC)}"""

QUARANTINE_TABLE = f"""
SELECT row_id, strict_reason AS _reason,
       len(string_split(strict_reason, ';'))::INT AS reason_count,
       json_merge_patch('{{}}', to_json(
           struct_pack({KEY}, nombre_producto, unidades, precio_unitario)))::VARCHAR AS _row,
       _ingest_ts, _source_file, _batch_id
FROM raw_ventas JOIN (SELECT row_id, strict_reason FROM {BRONZE}) USING (row_id)
WHERE NOT {PASSES_STRICT}"""

_STANDARDIZED = """(
    SELECT * REPLACE (upper(strip_accents(id_cliente)) AS id_cliente,
                      upper(strip_accents(id_producto)) AS id_producto)
    FROM raw_ventas)"""

QUARANTINE_REPLAY = f"""
WITH repaired AS {validate_rows(_STANDARDIZED)}
SELECT row_id,
       CASE WHEN NOT {PASSES_STRICT} THEN 'rejected'
            WHEN row_id NOT IN (SELECT row_id FROM {latest_valid_rows("repaired", PASSES_STRICT)})
                 THEN 'superseded'
            WHEN had_key THEN 'replaced' ELSE 'inserted' END AS outcome,
       strict_reason AS _reason
FROM repaired LEFT JOIN (SELECT {KEY}, true AS had_key FROM {SILVER}) USING ({KEY})
WHERE row_id IN (SELECT row_id FROM {BRONZE} WHERE NOT {PASSES_STRICT})"""

CLEAN_FULL_REFRESH = f"""
SELECT row_id, {VALUES}, importe AS importe_total,
       year(fecha)::INT AS year, month(fecha)::INT AS month
FROM {latest_valid_rows(BRONZE, PASSES_FIRST_FAILURE)}"""

PRODUCT_DIMENSION = f"SELECT * FROM {DIMENSION}"

WAREHOUSE_LOAD = f"SELECT * FROM {FACT}"

REPLACE_BY_KEY = f"""
WITH batch AS {FACT}
SELECT {VALUES}, importe, _ingest_ts, if(had_key, 'replaced', 'inserted') AS action
FROM batch LEFT JOIN (SELECT {KEY}, true AS had_key FROM stored_ventas) USING ({KEY})
UNION ALL
SELECT {VALUES}, amount, _ingest_ts, 'kept' FROM {STORED_LINES} ANTI JOIN batch USING ({KEY})"""

UPSERT_NEWER = upsert_stored_sales(SILVER)

INCREMENTAL_BY_DATE = upsert_stored_sales(
    f"{SILVER} WHERE coalesce(fecha >= (SELECT max(fecha) FROM stored_ventas), true)"
)

APPLY_SALES_CHANGES = f"""
WITH deciding AS (
    SELECT * FROM ventas_changes
    WHERE op IN ('add', 'change', 'delete')
      AND fecha IS NOT NULL AND id_cliente IS NOT NULL AND id_producto IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY _ingest_ts DESC, change_id DESC) = 1)
SELECT {VALUES}, _ingest_ts, if(had_key, 'updated', 'inserted') AS action
FROM deciding LEFT JOIN (SELECT {KEY}, true AS had_key FROM stored_ventas) USING ({KEY})
WHERE op != 'delete'
UNION ALL
SELECT {VALUES}, _ingest_ts, 'kept' FROM stored_ventas ANTI JOIN deciding USING ({KEY})"""

_DAILY_TOTALS_SELECT = (
    f"SELECT fecha, sum({AMOUNT}) AS importe_total, count(*) AS lineas"
)

REFRESH_DAILY_GOLD = f"""
SELECT later.*, later.lineas - coalesce(earlier.lineas, 0) AS lineas_delta,
       lineas_delta != 0 OR later.importe_total IS DISTINCT FROM earlier.importe_total AS changed
FROM ({_DAILY_TOTALS_SELECT} FROM ({APPLY_SALES_CHANGES}) GROUP BY fecha) later
LEFT JOIN ({_DAILY_TOTALS_SELECT} FROM stored_ventas GROUP BY fecha) earlier USING (fecha)"""

READ_LATEST_MONTH = f"""
SELECT {VALUES}, _ingest_ts, year(fecha)::INT AS year, month(fecha)::INT AS month
FROM stored_ventas
WHERE fecha >= (SELECT date_trunc('month', max(fecha)) FROM stored_ventas)"""


def _sale_status(catalog_filter: str) -> str:
    return f"""(
    SELECT row_id, id_producto, importe,
           CASE WHEN NOT {PASSES_WAREHOUSE} THEN 'invalid'
                WHEN id_producto NOT IN (
                    SELECT id_producto FROM {CATALOG}
                    WHERE id_producto IS NOT NULL AND precio_lista >= 0 AND {catalog_filter})
                    THEN 'unknown_product'
                WHEN row_number() OVER (PARTITION BY {KEY}, {PASSES_WAREHOUSE}
                                        ORDER BY _ingest_ts DESC, row_id DESC) = 1 THEN 'fact'
                ELSE 'superseded' END AS status
    FROM {BRONZE})"""


WAREHOUSE_CATALOG_REFRESH = f"""
SELECT row_id, earlier.status AS status_before, later.status, nombre, categoria,
       if(later.status = 'fact', later.importe, NULL) AS importe
FROM {_sale_status("_ingest_ts = (SELECT min(_ingest_ts) FROM raw_productos)")} earlier
JOIN {_sale_status("true")} later USING (row_id)
LEFT JOIN {DIMENSION} d ON d.id_producto = if(later.status = 'fact', later.id_producto, NULL)"""
