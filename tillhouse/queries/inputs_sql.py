"""Shared DuckDB SQL fragments for parsing, validation and deduplication."""

KEY = "fecha, id_cliente, id_producto"
VALUES = f"{KEY}, unidades, precio_unitario"

_SPACE = r"[\t-\r\x85\pZ]"


def trim_to_null(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def parse_number(expr: str, precision: int, scale: int) -> str:
    text = trim_to_null(expr)
    return rf"""
    CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 18)), {scale})
                       AS DECIMAL({precision}, {scale})) END"""


def parse_price(expr: str) -> str:
    return parse_number(f"replace({expr}, ',', '.')", 14, 4)


def parse_date(expr: str) -> str:
    text = trim_to_null(expr)
    return rf"""
    CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){{2}}Z?)?')
              THEN try_strptime(left({text}, 10), '%Y-%m-%d')
         WHEN regexp_full_match({text}, '\d{{8}}') THEN try_strptime({text}, '%Y%m%d')
         WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}')
              THEN coalesce(try_strptime({text}, '%m/%d/%Y'), try_strptime({text}, '%d/%m/%Y'))
    END::DATE"""


def hundredths(numerator: str, denominator: str) -> str:
    """Return SQL that rounds 100 * numerator / denominator half to even using integer math."""
    dividend = f"(abs({numerator})::DECIMAL(28, 7) * 1000000000)::HUGEINT"
    divisor = f"(abs({denominator})::DECIMAL(28, 7) * 10000000)::HUGEINT"
    return f"""(sign({numerator}) * sign({denominator}) * ({dividend} // {divisor}
        + (2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor})::INT))"""


def format_percent(part: str, total: str) -> str:
    return f"{hundredths(part, f'coalesce(nullif({total}, 0), 1)')} || '%'"


def format_money(total: str, count: str = "1") -> str:
    cents = hundredths(f"coalesce({total}, 0)", f"greatest({count}, 1)")
    return f"({cents}::DECIMAL(30, 0) * 0.01)::VARCHAR"


AMOUNT = "(unidades::DECIMAL(20, 3) * precio_unitario)::DECIMAL(27, 7)"


def validate_rows(source: str) -> str:
    """Return SQL that parses raw rows and adds the amount and each rule set's validation result."""
    return rf"""(
    SELECT *, {AMOUNT} AS importe,
        concat_ws('; ',
            CASE WHEN fecha IS NULL THEN 'fecha inválida o faltante'
                 WHEN fecha NOT BETWEEN '2025-01-01' AND '2026-12-31'
                     THEN 'fecha fuera de rango' END,
            CASE WHEN id_cliente IS NULL THEN 'id_cliente faltante'
                 WHEN id_cliente !~ '^C\d\d\d$' THEN 'id_cliente formato inválido' END,
            CASE WHEN id_producto IS NULL THEN 'id_producto faltante'
                 WHEN id_producto !~ '^P\d\d\d$' THEN 'id_producto formato inválido' END,
            CASE WHEN unidades IS NULL THEN 'unidades no numéricas'
                 WHEN unidades < 0 THEN 'unidades negativas'
                 WHEN unidades = 0 THEN 'unidades cero'
                 WHEN unidades > 100 THEN 'unidades fuera de rango' END,
            CASE WHEN precio_unitario IS NULL THEN 'precio no numérico o faltante'
                 WHEN precio_unitario < 0 THEN 'precio negativo'
                 WHEN precio_unitario > 1000 THEN 'precio fuera de rango' END
        ) AS strict_reason,
        CASE WHEN has_date AND fecha IS NULL THEN 'fecha inválida o faltante'
             WHEN unidades IS NULL THEN 'unidades no numéricas'
             WHEN precio_unitario IS NULL OR has_comma THEN 'precio no numérico o faltante'
             WHEN unidades <= 0 THEN 'unidades debe ser positivo'
             WHEN precio_unitario <= 0 THEN 'precio debe ser positivo' END AS first_reason,
        fecha IS NOT NULL AND id_cliente IS NOT NULL AND id_producto IS NOT NULL
            AND coalesce(unidades >= 0 AND precio_unitario >= 0, false) AS complete
    FROM (
        SELECT * REPLACE (
                {parse_date("r.fecha")} AS fecha,
                {trim_to_null("r.id_cliente")} AS id_cliente,
                {trim_to_null("r.id_producto")} AS id_producto,
                {parse_number("r.unidades", 12, 3)} AS unidades,
                {parse_price("r.precio_unitario")} AS precio_unitario),
            {trim_to_null("r.fecha")} IS NOT NULL AS has_date,
            contains(r.precio_unitario, ',') AS has_comma
        FROM {source} r))"""


def latest_valid_rows(
    source: str, condition: str, order_by: str = "_ingest_ts DESC, row_id DESC"
) -> str:
    return f"""(
    SELECT * FROM {source} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"""


PASSES_STRICT = "strict_reason = ''"
PASSES_BASIC = "(complete AND unidades > 0)"
PASSES_MASK = "strict_reason IN ('', 'unidades cero')"
PASSES_FIRST_FAILURE = "first_reason IS NULL"
PASSES_WAREHOUSE = "(complete AND unidades = floor(unidades))"

BRONZE = validate_rows("raw_ventas")
SILVER = latest_valid_rows(BRONZE, PASSES_STRICT)

STORED_LINES = f"""(
    SELECT *, {AMOUNT} AS amount, coalesce({AMOUNT}, 0) AS earned FROM stored_ventas)"""

CATALOG = f"""(
    SELECT row_id, _ingest_ts, {trim_to_null("id_producto")} AS id_producto,
           {trim_to_null("nombre")} AS nombre, {trim_to_null("categoria")} AS categoria,
           {parse_price("precio_lista")} AS precio_lista
    FROM raw_productos)"""

DIMENSION = f"""(
    SELECT id_producto, nombre, categoria, precio_lista, _ingest_ts
    FROM {CATALOG} WHERE id_producto IS NOT NULL AND precio_lista >= 0
    QUALIFY row_number()
        OVER (PARTITION BY id_producto ORDER BY _ingest_ts DESC, row_id DESC) = 1)"""

FACT = f"""(
    SELECT {KEY}, nombre, categoria, unidades, precio_unitario, importe, s._ingest_ts
    FROM {latest_valid_rows(BRONZE, PASSES_WAREHOUSE)} s JOIN {DIMENSION} USING (id_producto))"""


def upsert_stored_sales(updates: str) -> str:
    """Return SQL for stored sales after an upsert where only strictly newer rows overwrite."""
    return f"""
    SELECT {VALUES}, _ingest_ts,
           CASE WHEN NOT incoming THEN 'kept'
                WHEN count(*) OVER (PARTITION BY {KEY}) = 1 THEN 'inserted'
                ELSE 'updated' END AS action
    FROM (SELECT {VALUES}, _ingest_ts, false AS incoming FROM stored_ventas
          UNION ALL SELECT {VALUES}, _ingest_ts, true FROM {updates})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY _ingest_ts DESC, incoming) = 1"""
