"""DuckDB SQL equivalents of the analytics queries."""

from tillhouse.queries.inputs_sql import (
    CATALOG,
    DIMENSION,
    SILVER,
    STORED_LINES,
    format_percent,
)

TOP_PRODUCTS_CAPPED = f"""
SELECT *, {format_percent("importe", "sum(importe) OVER ()")} AS pct
FROM (SELECT (row_number() OVER (
                  ORDER BY sum(importe) DESC, id_producto, nombre_producto NULLS LAST))::INT AS pos,
             id_producto, nombre_producto, sum(importe) AS importe
      FROM {SILVER} WHERE precio_unitario <= 150 GROUP BY id_producto, nombre_producto)
WHERE pos <= 5"""

SALES_KPIS = f"""
SELECT coalesce(sum(earned), 0) AS ingresos, coalesce(sum(unidades), 0) AS unidades,
       count(*) AS transacciones, coalesce(avg(earned), 0) AS ticket_medio,
       count(DISTINCT id_cliente) AS clientes_unicos,
       count(DISTINCT id_producto) AS productos_unicos,
       min(fecha) AS periodo_ini, max(fecha) AS periodo_fin,
       count(*) FILTER (precio_unitario > 150) AS sobre_tope
FROM {STORED_LINES}"""

PRODUCT_RANKING = f"""
SELECT id_producto, row_number() OVER (ORDER BY importe DESC, id_producto) AS pos,
       importe, unidades, lineas,
       100 * importe::DOUBLE / coalesce(nullif(sum(importe) OVER (), 0), 1) AS share,
       {format_percent("importe", "sum(importe) OVER ()")} AS pct
FROM (SELECT id_producto, sum(earned) AS importe, coalesce(sum(unidades), 0) AS unidades,
             count(*) AS lineas
      FROM {STORED_LINES} GROUP BY id_producto)"""

DAILY_SALES_VIEW = f"""
SELECT fecha, sum(amount) AS importe_total, count(*) AS lineas,
       count(DISTINCT id_cliente) AS clientes_unicos
FROM {STORED_LINES} GROUP BY fecha"""

DAILY_PRODUCT_VIEW = f"""
SELECT fecha, id_producto, sum(earned) AS importe, coalesce(sum(unidades), 0) AS unidades,
       count(*) AS lineas, avg(earned) AS ticket_medio
FROM {STORED_LINES} GROUP BY fecha, id_producto"""

MONTHLY_SUMMARY = f"""
SELECT date_trunc('month', fecha)::DATE AS mes, sum(earned) AS importe,
       coalesce(sum(unidades), 0) AS unidades, count(*) AS transacciones,
       avg(earned) AS ticket_medio, count(DISTINCT id_cliente) AS clientes_unicos,
       count(DISTINCT id_producto) AS productos_unicos
FROM {STORED_LINES} GROUP BY mes"""

CUSTOMER_AVERAGE = f"""
SELECT id_cliente, sum(earned) AS importe, count(*) AS lineas, avg(earned) AS venta_media,
       count(DISTINCT fecha) AS dias_activos,
       min(fecha) AS primera_compra, max(fecha) AS ultima_compra
FROM {STORED_LINES} GROUP BY id_cliente"""

PRODUCT_WEEK_OVER_WEEK = f"""
WITH sold AS (
    SELECT id_producto, date_trunc('week', fecha)::DATE AS semana, sum(earned) AS earned
    FROM {STORED_LINES} GROUP BY ALL),
weeks AS (
    SELECT id_producto,
           unnest(generate_series(min(semana), (SELECT max(semana) FROM sold), INTERVAL 7 DAY))
               ::DATE AS semana
    FROM sold GROUP BY id_producto)
SELECT id_producto, semana, coalesce(earned, 0) AS importe,
       lag(importe) OVER (PARTITION BY id_producto ORDER BY semana) AS importe_previo,
       100 * (importe - importe_previo)::DOUBLE / nullif(importe_previo, 0) AS cambio_pct
FROM weeks LEFT JOIN sold USING (id_producto, semana)"""

DAILY_PEAKS = f"""
SELECT fecha, importe,
       lag(importe) OVER (ORDER BY fecha) AS importe_anterior,
       lead(importe) OVER (ORDER BY fecha) AS importe_siguiente,
       CASE sign(importe - importe_anterior) + sign(importe - importe_siguiente)
            WHEN 2 THEN 'peak' WHEN -2 THEN 'trough' ELSE 'none' END AS kind
FROM (SELECT fecha, sum(earned) AS importe FROM {STORED_LINES} GROUP BY fecha)"""

CATEGORY_MONTHLY_LEADERS = f"""
SELECT mes, id_producto, categoria, nombre,
       (row_number() OVER (shelf ORDER BY importe DESC, id_producto))::INT AS pos, importe,
       100 * importe::DOUBLE / coalesce(nullif(sum(importe) OVER shelf, 0), 1) AS share
FROM (SELECT date_trunc('month', fecha)::DATE AS mes, id_producto, categoria, nombre,
             sum(earned) AS importe
      FROM {STORED_LINES} JOIN {DIMENSION} USING (id_producto) GROUP BY ALL)
WINDOW shelf AS (PARTITION BY mes, categoria)
QUALIFY pos <= 5"""

EXPECTED_VOLUME_MODEL = """
WITH days AS (
    SELECT fecha, fecha - max(fecha) OVER () AS x, count(*) AS y FROM stored_ventas GROUP BY fecha),
weekdays AS (
    SELECT dayofweek(fecha) AS weekday, avg(x) AS mean_x, avg(y) AS mean_y,
           sum(regr_sxy(y, x)) OVER () / nullif(sum(regr_sxx(y, x)) OVER (), 0) AS slope
    FROM days WHERE x <= -28 GROUP BY 1),
held_out AS (
    SELECT x, (SELECT max(fecha) FROM days) + x::INT AS fecha FROM range(-27, 1) offsets(x))
SELECT fecha, coalesce(y, 0) AS lineas, mean_y + slope * (held_out.x - mean_x) AS esperadas
FROM held_out LEFT JOIN days USING (fecha) LEFT JOIN weekdays ON weekday = dayofweek(fecha)
WHERE fecha IS NOT NULL"""

PRODUCT_REVENUE_TREND = f"""
WITH sold AS (
    SELECT id_producto, fecha - min(fecha) OVER () AS x, sum(earned)::DOUBLE AS earned
    FROM {STORED_LINES} GROUP BY id_producto, fecha),
series AS (
    SELECT id_producto, x, coalesce(earned, 0) AS y
    FROM (SELECT id_producto, unnest(generate_series(0, (SELECT max(x) FROM sold))) AS x
          FROM sold GROUP BY id_producto)
    LEFT JOIN sold USING (id_producto, x))
SELECT id_producto, avg(y) AS media_diaria,
       CASE WHEN max(x) > 0 THEN regr_slope(y, x) END AS pendiente,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM series GROUP BY id_producto"""

LIST_PRICE_DISCOUNTS = f"""
WITH prices AS (
    SELECT id_producto, make_timestamp(epoch_us(_ingest_ts))::DATE AS since, precio_lista
    FROM {CATALOG} WHERE id_producto IS NOT NULL AND precio_lista >= 0
    QUALIFY row_number()
        OVER (PARTITION BY id_producto, since ORDER BY _ingest_ts DESC, row_id DESC) = 1)
SELECT s.id_producto, date_trunc('month', fecha)::DATE AS mes, count(*) AS lineas,
       sum(amount) AS importe, sum(unidades::DECIMAL(20, 3) * precio_lista) AS importe_lista,
       100 * (importe_lista - importe) / nullif(importe_lista, 0) AS descuento_pct
FROM {STORED_LINES} s ASOF JOIN prices p ON s.id_producto = p.id_producto AND fecha >= since
WHERE amount IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT id_cliente, earned, date_trunc('month', fecha)::DATE AS mes,
           min(mes) OVER (PARTITION BY id_cliente) AS cohorte
    FROM {STORED_LINES}),
calendar AS (
    SELECT cohorte, clientes, unnest(range(date_diff('month', cohorte, ultimo) + 1))::INT AS meses
    FROM (SELECT cohorte, count(DISTINCT id_cliente) AS clientes FROM purchases GROUP BY ALL),
         (SELECT max(mes) AS ultimo FROM purchases))
SELECT cohorte, mes, meses, clientes, count(DISTINCT id_cliente) AS activos,
       100 * activos / clientes AS retencion_pct, coalesce(sum(earned), 0) AS importe
FROM (SELECT *, (cohorte + to_months(meses))::DATE AS mes FROM calendar)
LEFT JOIN purchases USING (cohorte, mes)
GROUP BY cohorte, mes, meses, clientes"""
