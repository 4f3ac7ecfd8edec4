"""Reference SQL for the jobs, for checking them against an independent engine (DuckDB).

Each constant states in plain SQL what the job of the same name in
:mod:`tablescrub.plans.jobs` returns, over views named after the exports.
The SQL is written for DuckDB: ``regexp_full_match``, ``try_strptime``,
``quantile_cont`` and ``QUALIFY``. Helper functions build the repeated parts
(the time-parsing rule, per-column audit rows) from the export layouts, so the
constants are plain text once the module is imported.
"""

from __future__ import annotations

from .reports import REQUIRED_COLUMNS
from .tables import (
    CATEGORY_NAMES,
    CUSTOMERS,
    EXPORT_LAYOUTS,
    GEOLOCATION,
    ORDER_LINES,
    ORDER_TIME_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEW_TIME_COLUMNS,
    REVIEWS,
    SELLERS,
)

# The accepted time shape, as a full-match regular expression.
TIME_SHAPE_SQL = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"


def parsed(c: str) -> str:
    """SQL for the parsed timestamp of text column ``c`` (NULL unless it parses)."""
    return (
        f"CASE WHEN regexp_full_match({c}, '{TIME_SHAPE_SQL}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def clean_text(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S')"


def _columns(table: str) -> list[str]:
    return [c for c, _ in EXPORT_LAYOUTS[table]]


def _is_double(table: str, c: str) -> bool:
    return dict(EXPORT_LAYOUTS[table])[c] == "double"


def comparable(table: str, c: str) -> str:
    """SQL for the comparable value: NaN read as NULL in double columns."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if _is_double(table, c) else c


def missing(table: str, c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _is_double(table, c) else f"({c} IS NULL)"


def normalized(table: str) -> str:
    """SELECT of the table with NaN read as NULL, column names kept."""
    cols = ", ".join(f"{comparable(table, c)} AS {c}" for c in _columns(table))
    return f"SELECT {cols} FROM {table}"


def _null_cells(table: str) -> str:
    return " + ".join(f"CAST({missing(table, c)} AS BIGINT)" for c in _columns(table))


def _distinct_rows(table: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({normalized(table)})))"


def _numeric_summary(table: str, c: str, count_name: str) -> str:
    v = f"CAST({comparable(table, c)} AS DOUBLE)"
    return (
        f"count({v}) AS {count_name}, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max"
    )


_NO_SUMMARY = (
    "CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, "
    "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, "
    "CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max"
)


def _audit_rows(table: str, summarised: set[str]) -> str:
    parts = []
    for i, (c, t) in enumerate(EXPORT_LAYOUTS[table]):
        summary = _numeric_summary(table, c, "n") if c in summarised else _NO_SUMMARY
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
            f"CAST(count(*) - sum(CAST({missing(table, c)} AS BIGINT)) AS BIGINT) AS n_non_null, "
            f"{summary} FROM {table}"
        )
    return " UNION ALL ".join(parts)


def _table_counts(table: str) -> str:
    return (
        f"SELECT count(*) AS n_rows, CAST(coalesce(sum({_null_cells(table)}), 0) AS BIGINT) AS n_null, "
        f"{_distinct_rows(table)} AS n_distinct FROM {table}"
    )


def _audit_numeric(table: str, summarised: set[str], repeats_style: bool) -> str:
    if repeats_style:
        counts = "t.n_rows, t.n_distinct AS n_distinct_rows, t.n_rows - t.n_distinct AS n_repeats"
    else:
        counts = (
            f"t.n_rows, CAST({len(EXPORT_LAYOUTS[table])} AS INTEGER) AS n_columns, t.n_null, "
            "t.n_rows - t.n_distinct AS n_duplicate"
        )
    return (
        f"WITH c AS ({_audit_rows(table, summarised)}), t AS ({_table_counts(table)}) "
        f"SELECT c.position, c.column_name, c.data_type, c.n_non_null, {counts}, "
        "c.n, c.mean, c.std, c.min, c.p25, c.p50, c.p75, c.max FROM c, t"
    )


def _text_summary_rows(table: str, names: tuple[str, str, str, str]) -> str:
    count_name, unique_name, top_name, freq_name = names
    parts = []
    for i, c in enumerate(_columns(table)):
        parts.append(
            f"SELECT {i} AS position, '{c}' AS column_name, "
            f"(SELECT count({c}) FROM {table}) AS {count_name}, "
            f"(SELECT count(DISTINCT {c}) FROM {table}) AS {unique_name}, "
            f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1) AS {top_name}, "
            f"(SELECT count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC LIMIT 1) AS {freq_name}"
        )
    return " UNION ALL ".join(parts)


def _time_select(table: str, times: tuple[str, ...]) -> str:
    cols = []
    for c in _columns(table):
        cols.append(f"{parsed(c)} AS {c}" if c in times else c)
    return ", ".join(cols)


def _clean_orders_body() -> str:
    clean = ", ".join(f"{clean_text(c)} AS {c}_clean" for c in ORDER_TIME_COLUMNS)
    return (
        f"WITH d AS (SELECT DISTINCT * FROM {ORDERS}), "
        f"p AS (SELECT {_time_select(ORDERS, ORDER_TIME_COLUMNS)} FROM d) "
        f"SELECT *, {clean} FROM p WHERE order_purchase_timestamp IS NOT NULL"
    )


def _clean_reviews_body() -> str:
    cols = []
    for c in _columns(REVIEWS):
        if c in ("review_comment_title", "review_comment_message"):
            continue
        if c in REVIEW_TIME_COLUMNS:
            cols.append(f"{parsed(c)} AS {c}")
        elif c == "review_score":
            cols.append("CAST(trunc(review_score) AS BIGINT) AS review_score")
        else:
            cols.append(c)
    return (
        f"SELECT {', '.join(cols)} FROM {REVIEWS} "
        "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1"
    )


def _stage(table: str, stage: str, source: str, columns: list[str], doubles: set[str]) -> str:
    def miss(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in doubles else f"({c} IS NULL)"

    def comp(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in doubles else c

    cells = " + ".join(f"CAST({miss(c)} AS BIGINT)" for c in columns)
    distinct = ", ".join(f"{comp(c)} AS {c}" for c in columns)
    return (
        f"SELECT '{table}' AS table_name, '{stage}' AS stage, count(*) AS n_rows, "
        f"CAST({len(columns)} AS INTEGER) AS n_columns, "
        f"CAST(coalesce(sum({cells}), 0) AS BIGINT) AS n_null, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {distinct} FROM ({source}))) "
        f"AS n_duplicate FROM ({source})"
    )


def _quality(tables: tuple[str, ...]) -> str:
    parts = []
    for t in tables:
        cols = _columns(t)
        doubles = {c for c in cols if _is_double(t, c)}
        parts.append(_stage(t, "raw", f"SELECT * FROM {t}", cols, doubles))
        if t in (PRODUCTS, SELLERS):
            complete = " AND ".join(f"NOT {missing(t, c)}" for c in cols)
            no_nulls = f"SELECT * FROM {t} WHERE {complete}"
            parts.append(_stage(t, "no_nulls", no_nulls, cols, doubles))
            parts.append(_stage(t, "deduplicated", f"SELECT DISTINCT * FROM ({no_nulls})", cols, doubles))
        elif t == ORDERS:
            parts.append(_stage(t, "deduplicated", f"SELECT DISTINCT * FROM {t}", cols, doubles))
            clean_cols = cols + [f"{c}_clean" for c in ORDER_TIME_COLUMNS]
            parts.append(_stage(t, "cleaned", _clean_orders_body(), clean_cols, set()))
        elif t == REVIEWS:
            clean_cols = [c for c in cols if c not in ("review_comment_title", "review_comment_message")]
            parts.append(_stage(t, "cleaned", _clean_reviews_body(), clean_cols, set()))
    return " UNION ALL ".join(parts)


def _describe_all() -> str:
    parts = []
    for t in RAW_TABLES:
        for c, typ in EXPORT_LAYOUTS[t]:
            if typ in ("bigint", "double"):
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                    f"{_numeric_summary(t, c, 'count')} FROM {t}"
                )
    return " UNION ALL ".join(parts)


def _null_profile() -> str:
    parts = []
    for t in (*RAW_TABLES, CATEGORY_NAMES):
        for c in _columns(t):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"CAST(coalesce(sum(CAST({missing(t, c)} AS BIGINT)), 0) AS BIGINT) AS n_null, "
                f"CASE WHEN count(*) > 0 THEN coalesce(sum(CAST({missing(t, c)} AS BIGINT)), 0) "
                f"/ count(*) END AS null_fraction FROM {t}"
            )
    return " UNION ALL ".join(parts)


def _time_counts() -> str:
    parts = []
    for t, cols in ((ORDERS, ORDER_TIME_COLUMNS), (REVIEWS, REVIEW_TIME_COLUMNS),
                    (ORDER_LINES, ("shipping_limit_date",))):
        for c in cols:
            ok = f"({parsed(c)}) IS NOT NULL"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_null, "
                f"count({c}) - CAST(coalesce(sum(CAST({ok} AS BIGINT)), 0) AS BIGINT) AS n_unparsed, "
                f"CAST(coalesce(sum(CAST({ok} AS BIGINT)), 0) AS BIGINT) AS n_parsed FROM {t}"
            )
    return " UNION ALL ".join(parts)


def _numeric_describe(table: str, count_name: str, only: tuple[str, ...] | None = None) -> str:
    parts = []
    for c, typ in EXPORT_LAYOUTS[table]:
        if typ in ("bigint", "double") and (only is None or c in only):
            parts.append(f"SELECT '{c}' AS column_name, {_numeric_summary(table, c, count_name)} FROM {table}")
    return " UNION ALL ".join(parts)


_GEO_COLS = ", ".join(_columns(GEOLOCATION))
_GEO_NORM = normalized(GEOLOCATION)

# -------------------------------------------------------------- row operators

DROP_COMMENT_COLUMNS = (
    "SELECT review_id, order_id, review_score, review_creation_date, "
    f"review_answer_timestamp, src_line FROM {REVIEWS}"
)
COMPLETE_PRODUCTS = (
    f"SELECT * FROM {PRODUCTS} WHERE "
    + " AND ".join(f"NOT {missing(PRODUCTS, c)}" for c in _columns(PRODUCTS))
)
ORDERS_WITH_PURCHASE_TEXT = f"SELECT * FROM {ORDERS} WHERE order_purchase_timestamp IS NOT NULL"
FLAGGED_GEOLOCATION_COPIES = (
    f"SELECT {_GEO_COLS}, row_number() OVER (PARTITION BY "
    + ", ".join(comparable(GEOLOCATION, c) for c in _columns(GEOLOCATION))
    + f") > 1 AS is_duplicate FROM {GEOLOCATION}"
)
DISTINCT_SELLERS = f"SELECT DISTINCT * FROM {SELLERS}"
FIRST_REVIEW_PER_ID = (
    f"SELECT * FROM {REVIEWS} QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1"
)
DROPPED_REVIEW_REPEATS = (
    f"SELECT * FROM (SELECT *, min(src_line) OVER (PARTITION BY review_id) AS kept_src_line "
    f"FROM {REVIEWS}) WHERE src_line <> kept_src_line"
)
REPEATED_GEOLOCATION_ROWS = (
    f"SELECT {_GEO_COLS}, count(*) AS n_copies FROM ({_GEO_NORM}) "
    f"GROUP BY ALL HAVING count(*) > 1"
)
FIRST_FIVE_REVIEWS = f"SELECT * FROM {REVIEWS} ORDER BY src_line LIMIT 5"
REVIEWS_BY_SCORE = (
    f"SELECT * FROM {REVIEWS} ORDER BY CASE WHEN isnan(review_score) THEN NULL ELSE review_score END "
    "DESC NULLS LAST, src_line"
)

# ---------------------------------------------------------------- conversions

FREIGHT_VALUES = f"SELECT freight_value FROM {ORDER_LINES}"
ORDERS_WITH_PARSED_TIMES = f"SELECT {_time_select(ORDERS, ORDER_TIME_COLUMNS)} FROM {ORDERS}"
PARSED_REVIEW_DATES = f"SELECT {_time_select(REVIEWS, REVIEW_TIME_COLUMNS)} FROM {REVIEWS}"
ORDERS_WITH_CLEAN_TEXT = (
    f"SELECT *, "
    + ", ".join(f"{clean_text(parsed(c))} AS {c}_clean" for c in ORDER_TIME_COLUMNS)
    + f" FROM {ORDERS}"
)
REVIEWS_WITH_INTEGER_SCORE = (
    "SELECT review_id, order_id, CAST(trunc(review_score) AS BIGINT) AS review_score, "
    "review_comment_title, review_comment_message, review_creation_date, "
    f"review_answer_timestamp, src_line FROM {REVIEWS}"
)
SCORE_CAST_CHECK = (
    "SELECT count(*) AS n_rows, "
    "CAST(count(*) FILTER (WHERE review_score IS NULL OR isnan(review_score)) AS BIGINT) AS n_missing, "
    "CAST(count(*) FILTER (WHERE isinf(review_score)) AS BIGINT) AS n_infinite, "
    "CAST(count(*) FILTER (WHERE NOT isnan(review_score) AND NOT isinf(review_score) "
    "AND review_score <> floor(review_score)) AS BIGINT) AS n_fractional, "
    "count(*) FILTER (WHERE review_score IS NULL OR isnan(review_score) OR isinf(review_score)) = 0 "
    f"AS valid FROM {REVIEWS}"
)
TIME_PARSE_COUNTS = _time_counts()

# -------------------------------------------------------------------- profiles

GEOLOCATION_SHAPE = (
    f"SELECT count(*) AS n_rows, CAST({len(_columns(GEOLOCATION))} AS INTEGER) AS n_columns "
    f"FROM {GEOLOCATION}"
)
ORDER_COLUMN_INFO = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS n_non_null FROM {ORDERS}"
    for i, (c, t) in enumerate(EXPORT_LAYOUTS[ORDERS])
)
ORDER_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM {ORDERS}"
    for c in _columns(ORDERS)
)
GEOLOCATION_NULL_CELLS = (
    f"SELECT CAST(coalesce(sum({_null_cells(GEOLOCATION)}), 0) AS BIGINT) AS n_null FROM {GEOLOCATION}"
)
CUSTOMER_NULL_MASK = (
    "SELECT " + ", ".join(f"{c} IS NULL AS {c}" for c in _columns(CUSTOMERS)) + f" FROM {CUSTOMERS}"
)
CUSTOMER_DUPLICATES = f"SELECT count(*) - {_distinct_rows(CUSTOMERS)} AS n_duplicate FROM {CUSTOMERS}"
ORDER_LINE_COPY_HISTOGRAM = (
    f"WITH t AS (SELECT count(*) AS n_rows, {_distinct_rows(ORDER_LINES)} AS d FROM {ORDER_LINES}) "
    "SELECT * FROM (SELECT false AS is_duplicate, d AS n FROM t UNION ALL "
    "SELECT true, n_rows - d FROM t) WHERE n > 0 ORDER BY n DESC"
)
PRODUCT_NUMERIC_SUMMARY = _numeric_describe(PRODUCTS, "count")
FREIGHT_SUMMARY = _numeric_describe(ORDER_LINES, "n", ("freight_value",))
CUSTOMER_TEXT_SUMMARY = (
    "SELECT column_name, count, \"unique\", top, freq FROM ("
    + _text_summary_rows(CUSTOMERS, ("count", '"unique"', "top", "freq"))
    + ")"
)
ALL_TABLES_NUMERIC_SUMMARY = _describe_all()
ALL_TABLES_NULL_PROFILE = _null_profile()

# ---------------------------------------------------------------------- audits

GEOLOCATION_AUDIT = _audit_numeric(GEOLOCATION, {"geolocation_lat", "geolocation_lng"}, False)
ORDER_LINES_AUDIT = _audit_numeric(ORDER_LINES, {"freight_value"}, True)
PAYMENTS_AUDIT = (
    f"WITH c AS ({_audit_rows(PAYMENTS, set())}), t AS ({_table_counts(PAYMENTS)}) "
    "SELECT c.position, c.column_name, c.data_type, c.n_non_null, t.n_rows, "
    "t.n_distinct AS n_distinct_rows, t.n_rows - t.n_distinct AS n_repeats FROM c, t"
)
CUSTOMERS_AUDIT = (
    f"WITH c AS ({_audit_rows(CUSTOMERS, set())}), t AS ({_table_counts(CUSTOMERS)}), "
    f"s AS ({_text_summary_rows(CUSTOMERS, ('_count', 'n_unique', 'top', 'top_freq'))}) "
    "SELECT c.position, c.column_name, c.data_type, c.n_non_null, t.n_rows, "
    f"CAST({len(_columns(CUSTOMERS))} AS INTEGER) AS n_columns, t.n_null, "
    "t.n_rows - t.n_distinct AS n_duplicate, s.n_unique, s.top, s.top_freq "
    "FROM c JOIN s USING (column_name), t"
)

# -------------------------------------------------------------------- cleaning

CLEAN_PRODUCTS = f"SELECT DISTINCT * FROM ({COMPLETE_PRODUCTS})"
CLEAN_SELLERS = (
    f"SELECT DISTINCT * FROM {SELLERS} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _columns(SELLERS))
)
CLEAN_ORDERS = _clean_orders_body()
ORDER_REJECTS = (
    f"SELECT *, CASE WHEN order_purchase_timestamp IS NULL THEN 'missing' ELSE 'unparseable' END "
    f"AS reason FROM (SELECT DISTINCT * FROM {ORDERS}) "
    f"WHERE ({parsed('order_purchase_timestamp')}) IS NULL"
)
ORDER_COPIES_AFTER_PARSING = (
    "SELECT order_id, n_copies FROM (SELECT *, count(*) AS n_copies FROM "
    f"({CLEAN_ORDERS}) GROUP BY ALL HAVING count(*) > 1)"
)
CLEAN_REVIEWS = _clean_reviews_body() + " ORDER BY review_score DESC, src_line"
TOP_FIVE_CLEAN_REVIEWS = _clean_reviews_body() + " ORDER BY review_score DESC, src_line LIMIT 5"
CLEAN_REVIEW_SCORE_COUNTS = (
    f"SELECT review_score, count(*) AS n_reviews FROM ({_clean_reviews_body()}) GROUP BY review_score"
)
PRODUCTS_WITH_ENGLISH_CATEGORY = (
    f"SELECT p.*, c.product_category_name_english FROM {PRODUCTS} p "
    f"LEFT JOIN {CATEGORY_NAMES} c ON p.product_category_name = c.product_category_name"
)
QUALITY_STAGE_COUNTS = _quality((GEOLOCATION, CUSTOMERS, ORDER_LINES, PAYMENTS, PRODUCTS, SELLERS, ORDERS, REVIEWS))
SIX_TABLE_STAGE_COUNTS = _quality((GEOLOCATION, CUSTOMERS, ORDER_LINES, PAYMENTS, PRODUCTS, SELLERS))

def _schema_check() -> str:
    required = ", ".join(f"('{t}', '{c}', '{k}')" for t, c, k in REQUIRED_COLUMNS)
    spark_names = (
        "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' "
        "WHEN 'FLOAT' THEN 'float' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
        "WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'BOOLEAN' THEN 'boolean' "
        "ELSE lower(data_type) END"
    )
    numeric = (
        "c.actual_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') "
        "OR c.actual_type LIKE 'decimal%'"
    )
    return (
        f"WITH req(table_name, column_name, required_type) AS (VALUES {required}), "
        f"cols AS (SELECT table_name, column_name, {spark_names} AS actual_type "
        "FROM information_schema.columns) "
        "SELECT r.table_name, r.column_name, r.required_type, c.actual_type, "
        "coalesce(CASE WHEN r.required_type = 'string' THEN c.actual_type = 'string' "
        f"ELSE ({numeric}) END, false) AS ok "
        "FROM req r LEFT JOIN cols c ON r.table_name = c.table_name AND r.column_name = c.column_name"
    )


EXPORT_SCHEMA_CHECK = _schema_check()

_COMPLETE_PRODUCT_IDS = (
    f"SELECT product_id FROM {PRODUCTS} WHERE "
    + " AND ".join(f"NOT {missing(PRODUCTS, c)}" for c in _columns(PRODUCTS))
)
_COMPLETE_SELLER_IDS = (
    f"SELECT seller_id FROM {SELLERS} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _columns(SELLERS))
)
_PARSED_ORDER_IDS = (
    f"SELECT order_id FROM {ORDERS} WHERE ({parsed('order_purchase_timestamp')}) IS NOT NULL"
)
ORDER_LINE_ORPHANS = (
    "SELECT * FROM (SELECT l.*, "
    f"l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM ({_PARSED_ORDER_IDS}) "
    "WHERE order_id IS NOT NULL) AS missing_order, "
    f"l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM ({_COMPLETE_PRODUCT_IDS})) "
    "AS missing_product, "
    f"l.seller_id IS NULL OR l.seller_id NOT IN (SELECT seller_id FROM ({_COMPLETE_SELLER_IDS})) "
    f"AS missing_seller FROM {ORDER_LINES} l) "
    "WHERE missing_order OR missing_product OR missing_seller"
)

# Accented letters and the plain letters they fold to (as in the text functions).
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"


def _place_key(c: str) -> str:
    folded = f"lower(translate({c}, '{_ACCENTED}', '{_PLAIN}'))"
    spaced = f"trim(regexp_replace({folded}, '\\s+', ' ', 'g'))"
    return f"trim(regexp_replace({spaced}, '\\s*/\\s*[a-z]{{2}}$', ''))"


CITY_SPELLING_VARIANTS = (
    "WITH names AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {s} AS state, {_place_key(c)} AS city_key, {c} AS spelling "
        f"FROM {t} WHERE {c} IS NOT NULL"
        for t, (c, s) in (
            (GEOLOCATION, ("geolocation_city", "geolocation_state")),
            (CUSTOMERS, ("customer_city", "customer_state")),
            (SELLERS, ("seller_city", "seller_state")),
        )
    )
    + "), counted AS (SELECT table_name, state, city_key, spelling, count(*) AS n_rows "
    "FROM names GROUP BY ALL) "
    "SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY table_name, state, city_key) AS n_spellings "
    "FROM counted) WHERE n_spellings > 1"
)

ORDERS_PER_PERSON = (
    "WITH people AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers "
    "WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL), "
    f"orders_ AS (SELECT DISTINCT order_id, customer_id FROM {ORDERS} "
    f"WHERE ({parsed('order_purchase_timestamp')}) IS NOT NULL AND order_id IS NOT NULL), "
    "ids AS (SELECT customer_unique_id, count(*) AS n_customer_ids FROM people GROUP BY 1), "
    "placed AS (SELECT p.customer_unique_id, count(DISTINCT o.order_id) AS n_orders "
    "FROM orders_ o JOIN people p USING (customer_id) GROUP BY 1) "
    "SELECT ids.customer_unique_id, ids.n_customer_ids, CAST(coalesce(placed.n_orders, 0) AS BIGINT) "
    "AS n_orders FROM ids LEFT JOIN placed USING (customer_unique_id)"
)
_DELAYS = (
    "SELECT review_score, date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0 "
    f"AS h FROM ({_clean_reviews_body()}) WHERE review_creation_date IS NOT NULL "
    "AND review_answer_timestamp IS NOT NULL"
)
REVIEW_ANSWER_DELAY = (
    "SELECT review_score, count(h) AS n, avg(h) AS mean, stddev_samp(h) AS std, min(h) AS min, "
    "quantile_cont(h, 0.25) AS p25, quantile_cont(h, 0.5) AS p50, quantile_cont(h, 0.75) AS p75, "
    f"max(h) AS max FROM ({_DELAYS}) GROUP BY review_score"
)

PAYMENT_RECONCILIATION = (
    "WITH lines AS (SELECT order_id, count(*) AS n_lines, "
    "sum(price + coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0)) "
    f"AS billed FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM {ORDER_LINES}) "
    "GROUP BY order_id), "
    "paid AS (SELECT order_id, count(*) AS n_payments, sum(payment_value) AS paid FROM "
    f"(SELECT DISTINCT ON (order_id, payment_sequential) * FROM {PAYMENTS}) GROUP BY order_id), "
    "both_ AS (SELECT coalesce(l.order_id, p.order_id) AS order_id, "
    "CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines, coalesce(l.billed, 0.0) AS billed, "
    "CAST(coalesce(p.n_payments, 0) AS BIGINT) AS n_payments, coalesce(p.paid, 0.0) AS paid "
    "FROM lines l FULL OUTER JOIN paid p ON l.order_id = p.order_id) "
    "SELECT *, paid - billed AS difference FROM both_ WHERE abs(paid - billed) > 0.005"
)

_DURATIONS = (
    "SELECT order_status, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, m.measure, "
    "date_diff('second', order_purchase_timestamp, CASE m.measure WHEN 'to_carrier' "
    "THEN order_delivered_carrier_date ELSE order_delivered_customer_date END) / 3600.0 AS h "
    "FROM (SELECT DISTINCT order_id, order_status, order_purchase_timestamp, "
    f"order_delivered_carrier_date, order_delivered_customer_date FROM ({_clean_orders_body()})) o, "
    "(VALUES ('to_carrier'), ('to_customer')) m(measure)"
)
DELIVERY_DURATIONS = (
    "SELECT order_status, purchase_month, measure, count(h) AS n, avg(h) AS mean, min(h) AS min, "
    "quantile_cont(h, 0.25) AS p25, quantile_cont(h, 0.5) AS p50, quantile_cont(h, 0.75) AS p75, "
    f"max(h) AS max FROM ({_DURATIONS}) WHERE h IS NOT NULL GROUP BY ALL"
)

# Job name -> the reference SQL of what it returns.
BY_JOB = {
    "drop_columns": DROP_COMMENT_COLUMNS,
    "drop_nulls_any": COMPLETE_PRODUCTS,
    "drop_nulls_subset": ORDERS_WITH_PURCHASE_TEXT,
    "duplicate_flag": FLAGGED_GEOLOCATION_COPIES,
    "dedup_rows": DISTINCT_SELLERS,
    "dedup_by_key": FIRST_REVIEW_PER_ID,
    "dedup_by_key_dropped": DROPPED_REVIEW_REPEATS,
    "duplicate_groups": REPEATED_GEOLOCATION_ROWS,
    "head": FIRST_FIVE_REVIEWS,
    "sort_rows": REVIEWS_BY_SCORE,
    "select_column": FREIGHT_VALUES,
    "assign_columns": ORDERS_WITH_PARSED_TIMES,
    "parse_timestamps": PARSED_REVIEW_DATES,
    "format_timestamps": ORDERS_WITH_CLEAN_TEXT,
    "cast_int_strict": REVIEWS_WITH_INTEGER_SCORE,
    "review_score_validation": SCORE_CAST_CHECK,
    "timestamp_parse_failures": TIME_PARSE_COUNTS,
    "table_shape": GEOLOCATION_SHAPE,
    "column_info": ORDER_COLUMN_INFO,
    "null_counts": ORDER_NULL_COUNTS,
    "null_total": GEOLOCATION_NULL_CELLS,
    "null_mask": CUSTOMER_NULL_MASK,
    "duplicate_count": CUSTOMER_DUPLICATES,
    "duplicate_histogram": ORDER_LINE_COPY_HISTOGRAM,
    "describe_table": PRODUCT_NUMERIC_SUMMARY,
    "describe_column": FREIGHT_SUMMARY,
    "describe_text_columns": CUSTOMER_TEXT_SUMMARY,
    "describe_all_tables": ALL_TABLES_NUMERIC_SUMMARY,
    "null_profile_all_tables": ALL_TABLES_NULL_PROFILE,
    "audit_geolocation": GEOLOCATION_AUDIT,
    "audit_customers": CUSTOMERS_AUDIT,
    "audit_order_items": ORDER_LINES_AUDIT,
    "audit_payments": PAYMENTS_AUDIT,
    "clean_products": CLEAN_PRODUCTS,
    "clean_sellers": CLEAN_SELLERS,
    "clean_orders": CLEAN_ORDERS,
    "clean_orders_rejects": ORDER_REJECTS,
    "orders_duplicates_after_parsing": ORDER_COPIES_AFTER_PARSING,
    "clean_reviews": CLEAN_REVIEWS,
    "top_k": TOP_FIVE_CLEAN_REVIEWS,
    "review_score_counts": CLEAN_REVIEW_SCORE_COUNTS,
    "translate_categories": PRODUCTS_WITH_ENGLISH_CATEGORY,
    "export_schema_check": EXPORT_SCHEMA_CHECK,
    "order_lines_orphans": ORDER_LINE_ORPHANS,
    "city_spelling_variants": CITY_SPELLING_VARIANTS,
    "orders_per_customer_person": ORDERS_PER_PERSON,
    "review_answer_delay": REVIEW_ANSWER_DELAY,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "delivery_durations": DELIVERY_DURATIONS,
    "quality_report": QUALITY_STAGE_COUNTS,
    "quality_report_six_tables": SIX_TABLE_STAGE_COUNTS,
}


def shape_counts_sql(table: str) -> str:
    """SQL for one row of ``table``'s rows, columns, missing cells and duplicate rows."""
    return (
        f"SELECT count(*) AS n_rows, CAST({len(_columns(table))} AS INTEGER) AS n_columns, "
        f"CAST(coalesce(sum({_null_cells(table)}), 0) AS BIGINT) AS n_null, "
        f"count(*) - {_distinct_rows(table)} AS n_duplicate FROM {table}"
    )


# The cleaned reviews without their ordering, for results compared as a set.
CLEAN_REVIEW_ROWS = _clean_reviews_body()
