"""DuckDB SQL equivalents of the data quality queries."""

from tillhouse.queries.inputs_sql import (
    BRONZE,
    KEY,
    PASSES_BASIC,
    PASSES_FIRST_FAILURE,
    PASSES_MASK,
    PASSES_STRICT,
    SILVER,
    STORED_LINES,
    VALUES,
)

LIST_DROP_FILES = r"""
SELECT path AS _source_file,
       split_part(path, '.', -1) AS format,
       strlen(content) AS size_bytes,
       mtime,
       row_number() OVER (ORDER BY list_position(['csv', 'ndjson', 'jsonl'], format), path)
           AS load_order,
       md5(concat_ws('/', path, size_bytes, epoch_us(mtime))) AS _batch_id
FROM drop_files WHERE path ~ '^[^/]*\.(csv|ndjson|jsonl)$'"""

DROP_FILE_STATUS = f"""
SELECT _source_file,
       CASE WHEN f.mtime IS NULL THEN 'gone'
            WHEN loaded_at IS NULL THEN 'new'
            WHEN EXISTS (FROM load_ledger l WHERE l._source_file = f._source_file
                         AND l.size_bytes = f.size_bytes AND l.mtime = f.mtime) THEN 'loaded'
            ELSE 'changed' END AS status,
       size_bytes, mtime, loaded_at
FROM ({LIST_DROP_FILES}) f
FULL JOIN (SELECT _source_file, max(loaded_at) AS loaded_at FROM load_ledger GROUP BY ALL)
    USING (_source_file)"""

REPEATED_LOADS = f"""
SELECT _source_file, _batch_id, _ingest_ts, len(lines) AS filas,
       first(_source_file) OVER copies AS first_file, first(_batch_id) OVER copies AS first_batch_id
FROM (SELECT _source_file, _batch_id, min(_ingest_ts) AS _ingest_ts,
             list_sort(list(json_array({VALUES}, nombre_producto)::VARCHAR)) AS lines
      FROM raw_ventas GROUP BY ALL)
WINDOW copies AS (PARTITION BY lines ORDER BY _ingest_ts, _source_file, _batch_id)
QUALIFY row_number() OVER copies > 1"""

ARRIVAL_DELAYS = f"""
SELECT *, 100 * sum(lineas) OVER (ORDER BY dias_retraso) / sum(lineas) OVER () AS pct_acumulado
FROM (SELECT make_timestamp(epoch_us(_ingest_ts))::DATE - fecha AS dias_retraso,
             count(*) AS lineas, sum(importe) AS importe
      FROM {SILVER} GROUP BY 1)"""

COMPARE_RULE_PROFILES = f"""
SELECT {PASSES_STRICT} AS strict_ok, {PASSES_BASIC} AS basic_ok, {PASSES_MASK} AS mask_ok,
       {PASSES_FIRST_FAILURE} AS first_failure_ok,
       count(*) AS filas, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {BRONZE} GROUP BY 1, 2, 3, 4"""

QUARANTINE_REASON_COUNTS = f"""
SELECT reason, count(*) AS filas, count(DISTINCT _source_file) AS ficheros,
       (row_number() OVER (ORDER BY count(*) DESC, reason))::INT AS pos
FROM (SELECT unnest(string_split(strict_reason, '; ')) AS reason, _source_file
      FROM {BRONZE} WHERE NOT {PASSES_STRICT})
GROUP BY reason"""

LAYER_RECONCILIATION = f"""
SELECT _source_file, _batch_id, count(*) AS bronce, count(won) AS plata,
       count(*) FILTER (NOT {PASSES_STRICT}) AS cuarentena,
       count(*) FILTER ({PASSES_STRICT} AND won IS NULL) AS superadas
FROM {BRONZE} LEFT JOIN (SELECT row_id, true AS won FROM {SILVER}) USING (row_id)
GROUP BY ALL"""

QUARANTINE_RATE_BY_LOAD_DAY = f"""
SELECT *, 100 * cuarentena / filas AS pct,
       100 * sum(cuarentena) OVER so_far / sum(filas) OVER so_far AS pct_acumulado
FROM (SELECT make_timestamp(epoch_us(_ingest_ts))::DATE AS dia, count(*) AS filas,
             count(*) FILTER (NOT {PASSES_STRICT}) AS cuarentena
      FROM {BRONZE} GROUP BY ALL)
WINDOW so_far AS (ORDER BY dia)"""

DAILY_VOLUME_CHECK = f"""
SELECT fecha, coalesce(counted, 0) AS lineas, esperadas,
       lineas - esperadas AS diferencia, lineas / nullif(esperadas, 0) AS ratio,
       CASE WHEN esperadas IS NULL THEN 'unplanned'
            WHEN esperadas > 0 AND lineas = 0 THEN 'missing' ELSE 'compared' END AS status
FROM (SELECT fecha, count(*) AS counted FROM {SILVER} GROUP BY fecha)
FULL JOIN (SELECT fecha, sum(lineas_esperadas)::BIGINT AS esperadas
           FROM (SELECT DISTINCT * FROM expected_volume) GROUP BY fecha) USING (fecha)"""

PROFILE_MEASURES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(*) AS row_count, count(x) AS filled,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM {STORED_LINES})"""
    for measure, column in [
        ("unidades", "unidades"),
        ("precio_unitario", "precio_unitario"),
        ("importe", "amount"),
    ]
)

SUSPICIOUS_PRICES = f"""
SELECT {KEY}, precio_unitario, middle::DOUBLE AS mediana,
       if(precio_unitario > middle, 'high', 'low') AS direction
FROM stored_ventas
JOIN (SELECT id_producto, quantile_cont(precio_unitario::DECIMAL(16, 6), 0.5) AS middle
      FROM stored_ventas GROUP BY ALL) USING (id_producto)
WHERE middle > 0 AND (precio_unitario > middle * 5 OR precio_unitario * 5 < middle)"""

APPROX_FREQUENT_IDS = f"""
SELECT field, value, count(*) AS filas
FROM (UNPIVOT (SELECT {KEY} FROM raw_ventas) ON {KEY} INTO NAME field VALUE value)
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_ventas)"""

SHOP_MISSING_FILES = r"""
WITH named AS (
    SELECT *, regexp_extract(_source_file, '^ventas_(.+)_(\d{4}-\d\d-\d\d)\.(csv|ndjson|jsonl)$',
                             ['shop', 'day'], 's') AS named_by,
           date_trunc('week', try_strptime(named_by['day'], '%Y-%m-%d'))::DATE AS semana
    FROM raw_ventas),
arrived AS (
    SELECT if(semana IS NULL, NULL, named_by['shop']) AS tienda, semana, count(*) AS n,
           count(DISTINCT (_source_file, _batch_id)) AS loads, min(_ingest_ts) AS primera_carga
    FROM named GROUP BY ALL),
planned AS (
    SELECT tienda, date_trunc('week', fecha)::DATE AS semana,
           sum(lineas_esperadas)::BIGINT AS esperadas
    FROM (SELECT DISTINCT * FROM expected_volume) GROUP BY ALL)
SELECT tienda, semana, esperadas, coalesce(n, 0) AS filas, coalesce(loads, 0) AS cargas,
       primera_carga,
       CASE WHEN n > 0 THEN 'delivered' WHEN esperadas > 0 THEN 'missing' ELSE 'not_due' END
           AS status
FROM arrived FULL JOIN planned USING (tienda, semana)"""
