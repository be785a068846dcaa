"""DuckDB SQL equivalents of the report queries."""

from tillhouse.queries.analytics_sql import PRODUCT_WEEK_OVER_WEEK, TOP_PRODUCTS_CAPPED
from tillhouse.queries.inputs_sql import (
    BRONZE,
    FACT,
    PASSES_MASK,
    PASSES_STRICT,
    SILVER,
    STORED_LINES,
    format_money,
    format_percent,
    latest_valid_rows,
)
from tillhouse.queries.quality_sql import QUARANTINE_REASON_COUNTS


def _unpivot_section(section: str, single_row_table: str) -> str:
    return f"""
    SELECT '{section}' AS section, label, value
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '—') FROM {single_row_table})
          ON COLUMNS(*) INTO NAME label VALUE value)"""


def _format_thousands(number: str) -> str:
    text = f"({number})::VARCHAR"
    return rf"""regexp_extract({text}, '^-')
        || format('{{:,}}', abs(trunc({text}::DECIMAL(18, 2)))::BIGINT)
        || regexp_extract({text}, '\.\d+')"""


SALES_REPORT = f"""
WITH silver AS {SILVER},
products AS ({TOP_PRODUCTS_CAPPED}),
days AS (
    SELECT fecha, sum(importe) AS importe, count(*) AS lines
    FROM silver WHERE precio_unitario <= 150 GROUP BY fecha ORDER BY fecha DESC LIMIT 20),
kpis AS (
    SELECT {format_money("sum(importe)")} AS ingresos, count(*) AS transacciones,
           {format_money("sum(importe)", "count(*)")} AS ticket_medio,
           min(fecha) AS periodo_ini, max(fecha) AS periodo_fin,
           count(*) FILTER (precio_unitario > 150) AS sobre_tope,
           (SELECT concat(id_producto, ' (' || nombre_producto || ')') FROM products WHERE pos = 1)
               AS producto_lider
    FROM silver),
layers AS (
    SELECT count(*) AS bronce, (SELECT count(*) FROM silver) AS plata,
           count(*) FILTER (NOT {PASSES_STRICT}) AS cuarentena
    FROM {BRONZE})
{_unpivot_section("kpi", "kpis")}
UNION ALL {_unpivot_section("calidad", "layers")}
UNION ALL SELECT 'producto', pos || ' ' || id_producto, {format_money("importe")} FROM products
UNION ALL SELECT 'dia_importe', fecha::VARCHAR, {format_money("importe")} FROM days
UNION ALL SELECT 'dia_transacciones', fecha::VARCHAR, lines::VARCHAR FROM days
UNION ALL SELECT 'motivo', reason, filas::VARCHAR
          FROM ({QUARANTINE_REASON_COUNTS}) WHERE pos <= 3"""

SALES_ETL_MASK_RULES = f"""
WITH silver AS {latest_valid_rows(BRONZE, PASSES_MASK)}
SELECT 'producto' AS section, id_producto AS label, sum(importe) AS importe,
       count(*) AS transacciones, {format_percent("sum(importe)", "sum(sum(importe)) OVER ()")} AS pct
FROM silver GROUP BY id_producto
UNION ALL
SELECT 'dia', fecha::VARCHAR, sum(importe), count(*), NULL FROM silver GROUP BY fecha"""

OVERVIEW_REPORT = f"""
WITH lines AS {STORED_LINES},
kpis AS (
    SELECT '€' || {_format_thousands(format_money("sum(amount)"))} AS total_ventas,
           '€' || {_format_thousands(format_money("sum(amount)", "count(amount)"))} AS ticket_promedio,
           {_format_thousands("count(*)")} AS num_transacciones,
           {_format_thousands("count(DISTINCT id_cliente)")} AS clientes_unicos,
           {_format_thousands("count(DISTINCT id_producto)")} AS productos_unicos
    FROM lines),
span AS (SELECT min(fecha) AS inicio, max(fecha) AS fin FROM lines),
products AS (
    SELECT id_producto, sum(earned) AS importe, sum(unidades) AS unidades
    FROM lines GROUP BY id_producto ORDER BY importe DESC, id_producto LIMIT 5),
days AS (
    SELECT fecha, sum(earned) AS importe, count(DISTINCT id_cliente) AS customers
    FROM lines GROUP BY fecha)
{_unpivot_section("kpi", "kpis")}
UNION ALL {_unpivot_section("periodo", "span")}
UNION ALL SELECT 'top_importe', id_producto, {format_money("importe")} FROM products
UNION ALL SELECT 'top_unidades', id_producto, {format_money("unidades")} FROM products
UNION ALL SELECT 'dia_importe', fecha::VARCHAR, {format_money("importe")} FROM days
UNION ALL SELECT 'dia_clientes', fecha::VARCHAR, customers::VARCHAR FROM days"""

WAREHOUSE_REPORT = f"""
SELECT ['dia_categoria', 'dia', 'categoria', 'total'][grouping(fecha, categoria) + 1] AS nivel,
       fecha, categoria, coalesce(sum(importe), 0) AS importe,
       coalesce(sum(unidades), 0) AS unidades, count(*) AS transacciones,
       coalesce(avg(importe), 0) AS ticket_medio
FROM {FACT} GROUP BY CUBE (fecha, categoria)"""

WEEKLY_EXECUTIVE_REPORT = f"""
WITH moves AS (
    SELECT *, importe - coalesce(importe_previo, 0) AS moved FROM ({PRODUCT_WEEK_OVER_WEEK})),
weeks AS (
    SELECT semana, sum(importe) AS importe, lag(sum(importe)) OVER (ORDER BY semana) AS earlier,
           first(id_producto ORDER BY moved DESC, id_producto) AS riser,
           first(id_producto ORDER BY moved, id_producto) AS faller
    FROM moves GROUP BY semana),
lines AS (
    SELECT date_trunc('week', fecha)::DATE AS semana, count(*) AS n FROM stored_ventas GROUP BY 1)
SELECT semana, importe, coalesce(n, 0) AS transacciones,
       coalesce(importe::DOUBLE / n, 0) AS ticket_medio, importe - earlier AS cambio,
       100 * cambio::DOUBLE / nullif(earlier, 0) AS cambio_pct,
       CASE WHEN cambio > 0 THEN riser WHEN cambio < 0 THEN faller END AS producto_motor
FROM weeks LEFT JOIN lines USING (semana)"""
