"""Independent SQL statements of what the example jobs return, for DuckDB.

They restate the jobs' rules in plain SQL over the landing tables
(registered as views under their table names) so tests can compare a
Spark job with a second, separately written computation.  Shared pieces are
built from the same declared column lists; each query's statement is a
module-level constant named for what it computes.
"""

from __future__ import annotations

RUN_DATE = "DATE '2025-07-01'"
TIME_TEXT = "[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"


def sql_int(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '^([+-]?[0-9]+)(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def sql_double(c: str) -> str:
    t = f"trim({c})"
    v = (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def sql_date(c: str) -> str:
    t = f"trim({c})"
    head = f"regexp_extract({t}, '^([0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}})?)?)', 1)"
    full = (f"CASE WHEN length({head}) = 4 THEN {head} || '-01-01' "
            f"WHEN length({head}) = 7 THEN {head} || '-01' ELSE {head} END")
    ok = (f"(regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_TEXT})?$') "
          f"OR regexp_matches({t}, '^[0-9]{{4}}(-[0-9]{{2}})?$'))")
    return f"CASE WHEN {ok} THEN TRY_CAST({full} AS DATE) END"


def sql_timestamp(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


def exact_round_ratio(num: str, den: str, places: int, scale_num: int = 1, num_decimals: int = 0) -> str:
    """round(scale_num * num / den, places), half away from zero, in exact integer arithmetic.

    ``num`` may be a decimal with ``num_decimals`` fractional digits; it is
    scaled to an integer first, so no binary floating point is involved.
    """
    unit = 10 ** num_decimals
    n = f"CAST(({num}) * {unit} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT) * {unit}"
    p10 = 10 ** places
    q = f"((abs({n}) * {scale_num * p10 * 2} + {d}) // (2 * {d}))"
    return f"CASE WHEN ({den}) > 0 THEN CAST(sign({n}) * {q} AS DOUBLE) / {p10} END"


CASTS = {"int": sql_int, "double": sql_double, "date": sql_date, "timestamp": sql_timestamp,
         "string": lambda c: c}

DATASETS = {
    "products": {
        "raw": "raw_products", "row": "line_no", "key": "product_id",
        "columns": [("product_id", "int"), ("department_id", "int"), ("department", "string"),
                    ("product_name", "string")],
        "rules": [("product_id IS NULL OR product_name IS NULL", "null_required_field")],
    },
    "orders": {
        "raw": "raw_orders", "row": "sheet_row", "key": "order_id",
        "columns": [("order_num", "int"), ("order_id", "int"), ("user_id", "int"),
                    ("order_timestamp", "timestamp"), ("total_amount", "double"), ("date", "date")],
        "rules": [("order_id IS NULL OR user_id IS NULL OR date IS NULL", "null_required_field"),
                  ("total_amount < 0", "negative_total_amount"),
                  (f"date > {RUN_DATE}", "future_order_date")],
    },
    "order_items": {
        "raw": "raw_order_items", "row": "sheet_row", "key": "id",
        "columns": [("id", "int"), ("order_id", "int"), ("user_id", "int"),
                    ("days_since_prior_order", "int"), ("product_id", "int"),
                    ("add_to_cart_order", "int"), ("reordered", "int"),
                    ("order_timestamp", "timestamp"), ("date", "date")],
        "rules": [("id IS NULL OR order_id IS NULL OR product_id IS NULL", "null_required_field")],
    },
}

UPLOADS_CTE = """uploads AS (
  SELECT file_id, path, dataset, size_bytes, modified_at FROM landed_files
  WHERE NOT ends_with(path, '/')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$')
    AND ((dataset = 'products' AND ends_with(lower(path), '.csv'))
      OR (dataset IN ('orders', 'order_items') AND ends_with(lower(path), '.xlsx')))
)"""


def names(ds: str) -> list[str]:
    return [c for c, _ in DATASETS[ds]["columns"]]


def raw_names(ds: str) -> list[str]:
    """All text cells of a landed row, the undeclared ``channel`` of some order files included."""
    return names(ds) + ["channel"] * (ds == "orders")


def cast_cte(ds: str, name: str | None = None) -> str:
    d = DATASETS[ds]
    cols = ",\n    ".join(f"{CASTS[t](f'r.{c}')} AS {c}" for c, t in d["columns"])
    return f"""{name or ds + '_cast'} AS (
  SELECT r.file_id, r.{d['row']}, u.modified_at,
    {cols}
  FROM {d['raw']} r JOIN uploads u ON r.file_id = u.file_id AND u.dataset = '{ds}'
)"""


def dedupe_cte(ds: str) -> str:
    d = DATASETS[ds]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in names(ds) if c != d["key"])
    return f"""{ds}_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN {d['key']} IS NULL THEN 1 ELSE row_number() OVER (
      PARTITION BY file_id, {d['key']} ORDER BY {order}, {d['row']}) END AS rn
    FROM {ds}_cast)
  WHERE rn = 1
)"""


def tag_cte(ds: str, extra: list[tuple[str, str]] = ()) -> str:
    d = DATASETS[ds]
    whens = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in [*d["rules"], *extra])
    return f"""{ds}_tagged AS (
  SELECT *, CASE {whens} END AS _rejection_reason FROM {ds}_kept
)"""


def final_cte(ds: str) -> str:
    d = DATASETS[ds]
    return f"""{ds}_final AS (
  SELECT {', '.join(names(ds))} FROM (
    SELECT *, row_number() OVER (PARTITION BY {d['key']} ORDER BY modified_at DESC, file_id DESC) AS k
    FROM {ds}_tagged WHERE _rejection_reason IS NULL)
  WHERE k = 1
)"""


ITEM_FK = [
    ("order_id NOT IN (SELECT order_id FROM orders_final)", "orphan_order_id"),
    ("product_id NOT IN (SELECT product_id FROM products_final)", "orphan_product_id"),
]


def chain(ds: str, with_final: bool = True) -> list[str]:
    """CTEs producing ``{ds}_tagged`` (and ``{ds}_final``), with the parents order_items needs."""
    parts: list[str] = []
    needed = ["products", "orders", "order_items"] if ds == "order_items" else [ds]
    for name in needed:
        parts += [cast_cte(name), dedupe_cte(name),
                  tag_cte(name, ITEM_FK if name == "order_items" else [])]
        if with_final or name != ds:
            parts.append(final_cte(name))
    return parts


def with_ctes(parts: list[str], select: str) -> str:
    return "WITH " + ",\n".join([UPLOADS_CTE, *parts]) + "\n" + select


def rejects_select(ds: str) -> str:
    d = DATASETS[ds]
    return (f"SELECT file_id, {d['row']}, {', '.join(names(ds))}, _rejection_reason "
            f"FROM {ds}_tagged WHERE _rejection_reason IS NOT NULL")


LOAD_PRODUCTS_SQL = with_ctes(chain("products"), "SELECT * FROM products_final")
LOAD_ORDERS_SQL = with_ctes(chain("orders"), "SELECT * FROM orders_final")
LOAD_ORDER_ITEMS_SQL = with_ctes(chain("order_items"), "SELECT * FROM order_items_final")
PRODUCTS_REJECTS_SQL = with_ctes(chain("products", False), rejects_select("products"))
ORDERS_REJECTS_SQL = with_ctes(chain("orders", False), rejects_select("orders"))
ORDER_ITEMS_REJECTS_SQL = with_ctes(chain("order_items", False), rejects_select("order_items"))


# --- upload listing checks ----------------------------------------------------

DISCOVER_FILES_SQL = with_ctes([], "SELECT file_id, path, dataset, size_bytes, modified_at FROM uploads")

PENDING_FILES_SQL = with_ctes([], """SELECT u.file_id, u.path, u.dataset, u.modified_at FROM uploads u
WHERE NOT EXISTS (SELECT 1 FROM processed_files p
  WHERE p.path = u.path AND p.size_bytes = u.size_bytes AND p.modified_at = u.modified_at)""")

ARCHIVE_PROCESSED_SQL = with_ctes([], """SELECT file_id, path, archive_path,
  count(DISTINCT path) OVER (PARTITION BY archive_path) > 1 AS collides
FROM (SELECT u.file_id, u.path,
        'archived/2025-07-01/' || regexp_extract(u.path, '[^/]*$') AS archive_path
      FROM uploads u
      WHERE NOT EXISTS (SELECT 1 FROM processed_files p
        WHERE p.path = u.path AND p.size_bytes = u.size_bytes AND p.modified_at = u.modified_at))""")

VOLUME_DROP_ALERT_SQL = with_ctes([], """SELECT file_id, path, size_bytes, previous_size_bytes,
  size_bytes < 0.5 * previous_size_bytes AS alert
FROM (SELECT *, lag(size_bytes) OVER (PARTITION BY regexp_extract(path, '^(.*)/[^/]*$', 1)
                                      ORDER BY modified_at, file_id) AS previous_size_bytes
      FROM uploads)
WHERE previous_size_bytes IS NOT NULL""")

TRUNCATED_UPLOAD_CHECK_SQL = with_ctes([], """SELECT u.file_id, u.path, u.size_bytes, l.declared_size_bytes
FROM uploads u JOIN landed_files l USING (file_id)
WHERE l.declared_size_bytes IS NOT NULL AND l.declared_size_bytes <> u.size_bytes""")

PROCESSING_AUDIT_SQL = """SELECT m.run_date, l.dataset, count(DISTINCT m.file_id) AS uploads,
  CAST(sum(m.size_bytes) AS BIGINT) AS bytes, list_sort(list(DISTINCT m.path)) AS paths
FROM (SELECT DISTINCT ON (file_id, run_date) file_id, run_date, path, size_bytes FROM processed_files) m
JOIN landed_files l USING (file_id)
GROUP BY m.run_date, l.dataset"""

ARRIVAL_LAG_SQL = f"""SELECT dataset, lag_days, count(*) AS row_count FROM (
  SELECT 'orders' AS dataset,
         CAST(date_diff('day', {sql_date('r.date')}, CAST(l.modified_at AS DATE)) AS INTEGER) AS lag_days
  FROM raw_orders r JOIN landed_files l USING (file_id) WHERE {sql_date('r.date')} IS NOT NULL
  UNION ALL
  SELECT 'order_items', CAST(date_diff('day', {sql_date('r.date')}, CAST(l.modified_at AS DATE)) AS INTEGER)
  FROM raw_order_items r JOIN landed_files l USING (file_id) WHERE {sql_date('r.date')} IS NOT NULL)
GROUP BY dataset, lag_days"""


def _cast_failures(ds: str) -> str:
    d = DATASETS[ds]
    parts = []
    for c, t in d["columns"]:
        if t == "string":
            continue
        failed = f"{c} IS NOT NULL AND trim({c}) <> '' AND ({CASTS[t](c)}) IS NULL"
        parts.append(f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count(*) AS failures, "
                     f"min({c}) AS sample_text FROM {d['raw']} WHERE {failed}")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURE_REPORT_SQL = ("SELECT dataset, column_name, failures, sample_text FROM (\n"
                           + "\nUNION ALL\n".join(_cast_failures(ds) for ds in DATASETS)
                           + ") WHERE failures > 0")

CONFLICTING_DUPLICATES_SQL = f"""SELECT file_id, order_id, count(*) AS copies,
  count(DISTINCT (order_num, user_id, order_timestamp, total_amount, date)) AS variants
FROM (SELECT file_id, {sql_int('order_id')} AS order_id, {sql_int('order_num')} AS order_num,
        {sql_int('user_id')} AS user_id, {sql_timestamp('order_timestamp')} AS order_timestamp,
        {sql_double('total_amount')} AS total_amount, {sql_date('date')} AS date FROM raw_orders)
WHERE order_id IS NOT NULL
GROUP BY file_id, order_id HAVING count(*) > 1"""

CAST_SCHEMA_SQL = ("SELECT file_id, sheet_row, "
                   + ", ".join(f"{CASTS[t](c)} AS {c}" for c, t in DATASETS["order_items"]["columns"])
                   + " FROM raw_order_items")

DEDUPE_BY_KEY_SQL = with_ctes(
    [cast_cte("orders").replace("JOIN uploads u ON r.file_id = u.file_id AND u.dataset = 'orders'",
                                "LEFT JOIN uploads u ON r.file_id = u.file_id"), dedupe_cte("orders")],
    "SELECT file_id, sheet_row, " + ", ".join(names("orders")) + " FROM orders_kept")

# --- reports over the curated tables -----------------------------------------

def _report(ds_chain: str, select: str) -> str:
    return with_ctes(chain(ds_chain), select)


REVENUE_SUMMARY_SQL = _report("orders", f"""SELECT count(*) AS order_count,
  CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(38,12))), 0), 2) AS DOUBLE) AS total_revenue,
  {exact_round_ratio("sum(CAST(total_amount AS DECIMAL(38,12)))", "count(total_amount)", 2, num_decimals=12)} AS avg_order_value
FROM orders_final""")

PRODUCTS_PER_DEPARTMENT_SQL = _report("products", """SELECT department, count(*) AS product_count
FROM products_final GROUP BY department""")

ITEMS_BY_DEPARTMENT_SQL = _report("order_items", """SELECT p.department, count(*) AS items_sold
FROM order_items_final i JOIN products_final p USING (product_id) GROUP BY p.department""")

AVG_BASKET_SIZE_SQL = _report("order_items", f"""SELECT {exact_round_ratio("sum(n)", "count(*)", 1)} AS avg_items_per_order
FROM (SELECT order_id, count(*) AS n FROM order_items_final GROUP BY order_id)""")

TOP_ORDERS_FOR_DATE_SQL = _report("orders", """SELECT order_id, user_id, total_amount, order_timestamp
FROM orders_final WHERE date = DATE '2025-04-01'
ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10""")

DAILY_REVENUE_SQL = _report("orders", f"""SELECT date, count(*) AS order_count,
  CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(38,12))), 0), 2) AS DOUBLE) AS revenue,
  {exact_round_ratio("sum(CAST(total_amount AS DECIMAL(38,12)))", "count(total_amount)", 2, num_decimals=12)} AS avg_order_value
FROM orders_final GROUP BY date""")

TOP_ORDERS_PER_DATE_SQL = _report("orders", """SELECT date, CAST(rank AS INTEGER) AS rank, order_id, user_id,
  total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_amount DESC NULLS LAST, order_id) AS rank
  FROM orders_final) WHERE rank <= 10""")

FILTER_PARTITION_SQL = _report("orders", "SELECT * FROM orders_final WHERE date = DATE '2025-04-01'")

SCAN_TABLE_SQL = _report("orders", "SELECT order_id FROM orders_final")

DISTINCT_KEYS_SQL = _report("products", "SELECT DISTINCT product_id FROM products_final")

JOIN_ITEMS_PRODUCTS_SQL = _report("order_items", """SELECT i.id, i.order_id, i.product_id, i.reordered,
  p.product_name, p.department FROM order_items_final i JOIN products_final p USING (product_id)""")

_PCT = exact_round_ratio("sum(reordered)", "count(reordered)", 1, scale_num=100)

REORDER_RATE_BY_DEPARTMENT_SQL = _report("order_items", f"""SELECT p.department, {_PCT} AS reorder_pct
FROM order_items_final i JOIN products_final p USING (product_id) GROUP BY p.department""")

REORDER_RATE_BY_PRODUCT_SQL = _report("order_items", f"""SELECT product_id, count(*) AS lines, {_PCT} AS reorder_pct
FROM order_items_final GROUP BY product_id""")

TOP_PRODUCTS_SQL = _report("order_items", """SELECT p.product_name, p.department, count(*) AS times_ordered
FROM order_items_final i JOIN products_final p USING (product_id)
GROUP BY p.product_name, p.department
ORDER BY times_ordered DESC, p.product_name NULLS LAST, p.department NULLS LAST LIMIT 10""")

TOP_PRODUCTS_PER_DEPARTMENT_SQL = _report("order_items", """SELECT department, CAST(rank AS INTEGER) AS rank,
  product_id, product_name, times_ordered FROM (
  SELECT p.department, i.product_id, p.product_name, count(*) AS times_ordered,
    row_number() OVER (PARTITION BY p.department ORDER BY count(*) DESC, i.product_id) AS rank
  FROM order_items_final i JOIN products_final p USING (product_id)
  GROUP BY p.department, i.product_id, p.product_name) WHERE rank <= 10""")

BASKET_SIZE_HISTOGRAM_SQL = _report("order_items", """SELECT n AS basket_size, count(*) AS orders
FROM (SELECT order_id, count(*) AS n FROM order_items_final GROUP BY order_id) GROUP BY n""")

ORDERS_WITHOUT_ITEMS_SQL = _report("order_items", """SELECT o.order_id, o.user_id, o.date, o.total_amount
FROM orders_final o WHERE NOT EXISTS (SELECT 1 FROM order_items_final i WHERE i.order_id = o.order_id)""")

REJECTS_BY_REASON_SQL = with_ctes(chain("order_items", False), """SELECT _rejection_reason, count(*) AS row_count
FROM order_items_tagged WHERE _rejection_reason IS NOT NULL GROUP BY _rejection_reason""")

_ALL_TAGGED = [part for part in chain("order_items", True)]


def _rejects_union(select_each: str) -> str:
    return "\nUNION ALL\n".join(select_each.format(ds=ds) for ds in ("products", "orders", "order_items"))


REJECTS_BY_DATASET_REASON_SQL = with_ctes(_ALL_TAGGED, "SELECT * FROM (" + _rejects_union(
    "SELECT '{ds}' AS dataset, _rejection_reason, count(*) AS row_count FROM {ds}_tagged "
    "WHERE _rejection_reason IS NOT NULL GROUP BY _rejection_reason") + ")")

COUNT_REJECTS_SQL = with_ctes(_ALL_TAGGED, "SELECT dataset, reject_count, reject_count > 0 AS written FROM (" + _rejects_union(
    "SELECT '{ds}' AS dataset, count(_rejection_reason) AS reject_count FROM {ds}_tagged") + ")")

LOAD_ALL_SQL = with_ctes(_ALL_TAGGED, "SELECT * FROM (" + _rejects_union(
    "SELECT '{ds}' AS dataset, 'loaded' AS outcome, count(*) AS row_count FROM {ds}_final "
    "UNION ALL SELECT '{ds}', _rejection_reason, count(*) FROM {ds}_tagged "
    "WHERE _rejection_reason IS NOT NULL GROUP BY _rejection_reason") + ") WHERE row_count > 0")

UNION_REJECTS_SQL = with_ctes(_ALL_TAGGED, """SELECT 'orders' AS dataset, file_id, sheet_row, order_num, order_id,
  user_id, order_timestamp, total_amount, date, CAST(NULL AS INTEGER) AS id,
  CAST(NULL AS INTEGER) AS days_since_prior_order, CAST(NULL AS INTEGER) AS product_id,
  CAST(NULL AS INTEGER) AS add_to_cart_order, CAST(NULL AS INTEGER) AS reordered, _rejection_reason
FROM orders_tagged WHERE _rejection_reason IS NOT NULL
UNION ALL
SELECT 'order_items', file_id, sheet_row, CAST(NULL AS INTEGER), order_id, user_id, order_timestamp,
  CAST(NULL AS DOUBLE), date, id, days_since_prior_order, product_id, add_to_cart_order, reordered,
  _rejection_reason
FROM order_items_tagged WHERE _rejection_reason IS NOT NULL""")

# --- single steps over every raw order row -------------------------------------

_RAW_ORDERS = ("SELECT file_id, sheet_row, " + ", ".join(f"{CASTS[t](c)} AS {c}" for c, t in DATASETS["orders"]["columns"])
               + " FROM raw_orders")

RULE_ANY_NULL_SQL = f"SELECT file_id, sheet_row, (order_id IS NULL OR user_id IS NULL OR date IS NULL) AS failed FROM ({_RAW_ORDERS})"
RULE_NEGATIVE_SQL = f"SELECT file_id, sheet_row, coalesce(total_amount < 0, false) AS failed FROM ({_RAW_ORDERS})"
RULE_FUTURE_DATE_SQL = f"SELECT file_id, sheet_row, coalesce(date > {RUN_DATE}, false) AS failed FROM ({_RAW_ORDERS})"
NORMALIZE_MISSING_SQL = f"SELECT file_id, sheet_row, total_amount FROM ({_RAW_ORDERS})"
RULE_NULL_IN_SQL = ("SELECT file_id, sheet_row, (id IS NULL OR order_id IS NULL OR product_id IS NULL) AS failed "
                    f"FROM ({CAST_SCHEMA_SQL})")

_ORDER_RULES = " ".join(f"WHEN {c} THEN '{r}'" for c, r in DATASETS["orders"]["rules"])
TAG_FIRST_FAILURE_SQL = DEDUPE_BY_KEY_SQL.replace(
    "SELECT file_id, sheet_row, " + ", ".join(names("orders")) + " FROM orders_kept",
    f"SELECT file_id, sheet_row, CASE {_ORDER_RULES} END AS _rejection_reason FROM orders_kept")
SPLIT_VALID_REJECTED_SQL = DEDUPE_BY_KEY_SQL.replace(
    "SELECT file_id, sheet_row, " + ", ".join(names("orders")) + " FROM orders_kept",
    f"""SELECT file_id, count(*) FILTER (WHERE r IS NULL) AS valid_rows,
  count(r) AS rejected_rows FROM (SELECT file_id, CASE {_ORDER_RULES} END AS r FROM orders_kept) GROUP BY file_id""")

# --- foreign keys ------------------------------------------------------------------

_LINES_PASSING_RULES = "(SELECT * FROM order_items_kept WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL)"
FK_SEMI_SQL = with_ctes(_ALL_TAGGED, f"""SELECT file_id, sheet_row, id, order_id FROM {_LINES_PASSING_RULES} l
WHERE EXISTS (SELECT 1 FROM orders_final o WHERE o.order_id = l.order_id)""")
FK_ANTI_SQL = with_ctes(_ALL_TAGGED, f"""SELECT file_id, sheet_row, id, order_id, 'orphan_order_id' AS _rejection_reason
FROM {_LINES_PASSING_RULES} l WHERE NOT EXISTS (SELECT 1 FROM orders_final o WHERE o.order_id = l.order_id)""")
FK_CHAIN_SQL = with_ctes(_ALL_TAGGED, f"""SELECT file_id, sheet_row, id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM orders_final o WHERE o.order_id = l.order_id) THEN 'orphan_order_id'
       WHEN NOT EXISTS (SELECT 1 FROM products_final p WHERE p.product_id = l.product_id) THEN 'orphan_product_id'
  END AS _rejection_reason
FROM {_LINES_PASSING_RULES} l""")

# --- multi-upload provenance and the incremental merge ------------------------------

LOAD_MULTI_FILE_SQL = with_ctes(chain("orders"), """SELECT order_id, CAST(file_id AS BIGINT) AS file_id, uploads_seen FROM (
  SELECT order_id, file_id, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, file_id DESC) AS k
  FROM orders_tagged WHERE _rejection_reason IS NULL) v
JOIN (SELECT order_id, count(*) AS uploads_seen FROM orders_tagged WHERE order_id IS NOT NULL GROUP BY order_id) s
USING (order_id) WHERE k = 1""")


def _orders_of(uploads_filter: str, name: str) -> list[str]:
    """CTEs ``{name}_final``: orders as loaded from the uploads passing ``uploads_filter``."""
    d = DATASETS["orders"]
    cols = ",\n    ".join(f"{CASTS[t](f'r.{c}')} AS {c}" for c, t in d["columns"])
    order = ", ".join(f"{c} ASC NULLS LAST" for c in names("orders") if c != "order_id")
    whens = " ".join(f"WHEN {c} THEN '{r}'" for c, r in d["rules"])
    return [f"""{name}_final AS (
  SELECT {', '.join(names('orders'))} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, file_id DESC) AS k FROM (
      SELECT *, CASE {whens} END AS reason FROM (
        SELECT *, CASE WHEN order_id IS NULL THEN 1 ELSE row_number() OVER (
          PARTITION BY file_id, order_id ORDER BY {order}, sheet_row) END AS rn FROM (
          SELECT r.file_id, r.sheet_row, u.modified_at, {cols}
          FROM raw_orders r JOIN uploads u ON r.file_id = u.file_id AND u.dataset = 'orders'
          WHERE {uploads_filter})) WHERE rn = 1) WHERE reason IS NULL) WHERE k = 1)"""]


_RECORDED = ("EXISTS (SELECT 1 FROM processed_files p WHERE p.path = u.path AND p.size_bytes = u.size_bytes "
             "AND p.modified_at = u.modified_at)")
_MERGE_CTES = _orders_of(_RECORDED, "target") + _orders_of(f"NOT {_RECORDED}", "source")

UPSERT_SQL = with_ctes(_MERGE_CTES, """SELECT * FROM target_final t
WHERE NOT EXISTS (SELECT 1 FROM source_final s WHERE s.order_id = t.order_id)
UNION ALL SELECT * FROM source_final""")

MERGE_CHANGE_SUMMARY_SQL = with_ctes(_MERGE_CTES, """SELECT change, count(*) AS row_count FROM (
  SELECT CASE WHEN t.order_id IS NULL THEN 'inserted'
    WHEN s.order_num IS NOT DISTINCT FROM t.order_num AND s.user_id IS NOT DISTINCT FROM t.user_id
     AND s.order_timestamp IS NOT DISTINCT FROM t.order_timestamp
     AND s.total_amount IS NOT DISTINCT FROM t.total_amount AND s.date IS NOT DISTINCT FROM t.date
    THEN 'unchanged' ELSE 'updated' END AS change
  FROM source_final s LEFT JOIN target_final t USING (order_id)) GROUP BY change""")

PARTITION_MOVES_SQL = with_ctes(_MERGE_CTES, """SELECT s.order_id, t.date AS old_date, s.date AS new_date
FROM source_final s JOIN target_final t USING (order_id) WHERE s.date IS DISTINCT FROM t.date""")

WRITE_PARTITIONED_SQL = _report("orders", "SELECT date, count(*) AS row_count FROM orders_final GROUP BY date")

def _file_metrics(ds: str) -> str:
    raw = DATASETS[ds]["raw"]
    return f"""SELECT u.file_id, u.dataset, coalesce(r.n, 0) AS rows_read,
  coalesce(r.n, 0) - coalesce(t.n, 0) AS duplicates_dropped, coalesce(t.valid, 0) AS rows_valid,
  coalesce(t.rejected, 0) AS rows_rejected
FROM uploads u
LEFT JOIN (SELECT file_id, count(*) AS n FROM {raw} GROUP BY file_id) r USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE _rejection_reason IS NULL) AS valid,
             count(_rejection_reason) AS rejected FROM {ds}_tagged GROUP BY file_id) t USING (file_id)
WHERE u.dataset = '{ds}'"""


FILE_LOAD_METRICS_SQL = with_ctes(_ALL_TAGGED, "SELECT * FROM (" + "\nUNION ALL\n".join(
    _file_metrics(ds) for ds in ("products", "orders", "order_items")) + ")")

ITEMS_PER_DAY_SQL = _report("order_items", "SELECT date, count(*) AS lines FROM order_items_final GROUP BY date")

RUN_METRICS_SQL = with_ctes(_ALL_TAGGED, """SELECT dataset, count(*) AS uploads, sum(rows_read) AS rows_read,
  sum(rows_valid) AS rows_valid, sum(rows_rejected) AS rows_rejected FROM (""" + "\nUNION ALL\n".join(
    _file_metrics(ds) for ds in ("products", "orders", "order_items")) + """) m
WHERE NOT EXISTS (SELECT 1 FROM landed_files l JOIN processed_files p
  ON p.path = l.path AND p.size_bytes = l.size_bytes AND p.modified_at = l.modified_at WHERE l.file_id = m.file_id)
GROUP BY dataset""")

# --- schema drift, registration, reruns, restart and replay --------------------------

_DECLARED = {ds: "[" + ", ".join(f"'{c}'" for c in names(ds)) + "]" for ds in DATASETS}
_DECLARED_CASE = "CASE u.dataset " + " ".join(f"WHEN '{ds}' THEN {lst}" for ds, lst in _DECLARED.items()) + " END"

SCHEMA_DRIFT_CHECK_SQL = with_ctes([], f"""SELECT file_id,
  list_sort(list_filter(d, lambda x: NOT list_contains(h, x))) AS missing,
  list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains(d, x)))) AS extra,
  list_filter(h, lambda x: list_contains(d, x)) <> list_filter(d, lambda x: list_contains(h, x)) AS reordered
FROM (SELECT u.file_id, {_DECLARED_CASE} AS d, coalesce(l.header, []::VARCHAR[]) AS h
      FROM uploads u JOIN landed_files l USING (file_id))""")

REGISTER_TABLES_SQL = with_ctes(_ALL_TAGGED, """SELECT 'products' AS table_name, CAST(NULL AS DATE) AS date,
  count(*) AS row_count FROM products_final
UNION ALL SELECT 'orders', date, count(*) FROM orders_final GROUP BY date
UNION ALL SELECT 'order_items', date, count(*) FROM order_items_final GROUP BY date""")

RERUN_IS_NOOP_SQL = with_ctes(_ALL_TAGGED, "SELECT * FROM (" + _rejects_union(
    "SELECT '{ds}' AS dataset, CAST(0 AS BIGINT) AS pending_uploads, count(*) AS table_rows, "
    "CAST(0 AS BIGINT) AS changed_rows FROM {ds}_final") + ")")

RESUME_AFTER_STOP_SQL = with_ctes([], f"""SELECT u.file_id, u.path,
  coalesce((SELECT min(p.run_date) FROM processed_files p
            WHERE p.path = u.path AND p.size_bytes = u.size_bytes AND p.modified_at = u.modified_at),
           {RUN_DATE}) AS run_date
FROM uploads u""")


def _replay_tagged(ds: str) -> str:
    d = DATASETS[ds]
    rules = [(cond.replace(RUN_DATE, "run_day"), reason) for cond, reason in d["rules"]]
    if ds == "order_items":
        rules += [("NOT coalesce((SELECT min(o.first_day) FROM orders_first o WHERE o.order_id = k.order_id) <= run_day, false)",
                   "orphan_order_id"),
                  ("NOT coalesce((SELECT min(p.first_day) FROM products_first p WHERE p.product_id = k.product_id) <= run_day, false)",
                   "orphan_product_id")]
    whens = " ".join(f"WHEN {c} THEN '{r}'" for c, r in rules)
    return f"""{ds}_replayed AS (
  SELECT *, CASE {whens} END AS _rejection_reason FROM
    (SELECT *, CAST(modified_at AS DATE) AS run_day FROM {ds}_kept) k
)"""


def _first_day(ds: str) -> str:
    key = DATASETS[ds]["key"]
    return f"""{ds}_first AS (
  SELECT {key}, min(run_day) AS first_day FROM {ds}_replayed WHERE _rejection_reason IS NULL GROUP BY {key}
)"""


REPLAY_CTES = [
    cast_cte("products"), dedupe_cte("products"), _replay_tagged("products"), _first_day("products"),
    cast_cte("orders"), dedupe_cte("orders"), _replay_tagged("orders"), _first_day("orders"),
    cast_cte("order_items"), dedupe_cte("order_items"), _replay_tagged("order_items")]

REPLAY_DAILY_RUNS_SQL = with_ctes(
    REPLAY_CTES,
    """SELECT CAST(u.modified_at AS DATE) AS run_day, u.dataset, count(*) AS uploads,
  coalesce(max(c.rows_loaded), 0) AS rows_loaded, coalesce(max(c.rows_rejected), 0) AS rows_rejected
FROM uploads u LEFT JOIN (""" + "\nUNION ALL\n".join(
        f"SELECT run_day, '{ds}' AS dataset, count(*) FILTER (WHERE _rejection_reason IS NULL) AS rows_loaded, "
        f"count(_rejection_reason) AS rows_rejected FROM {ds}_replayed GROUP BY run_day"
        for ds in ("products", "orders", "order_items")) + """) c
  ON c.run_day = CAST(u.modified_at AS DATE) AND c.dataset = u.dataset
GROUP BY CAST(u.modified_at AS DATE), u.dataset""")

# revenue_pct = round(100 * rev / month revenue, 2), half away from zero, in integer arithmetic on
# both sums scaled to 10^-12 units.
TOP_USERS_BY_REVENUE_SQL = _report("orders", """SELECT month, CAST(rank AS INTEGER) AS rank, user_id, orders,
  CAST(round(rev, 2) AS DOUBLE) AS revenue,
  CASE WHEN month_units <> 0 THEN CAST(sign(rev_units) * ((abs(rev_units) * 20000 + abs(month_units))
       // (2 * abs(month_units))) AS DOUBLE) / 100 END AS revenue_pct
FROM (SELECT *, CAST(rev * 1000000000000 AS HUGEINT) AS rev_units,
        CAST(sum(rev) OVER (PARTITION BY month) * 1000000000000 AS HUGEINT) AS month_units,
        row_number() OVER (PARTITION BY month ORDER BY rev DESC, user_id) AS rank
      FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, user_id, count(*) AS orders,
              sum(CAST(total_amount AS DECIMAL(38,12))) AS rev
            FROM orders_final WHERE total_amount IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10""")


DUPLICATE_COPY_RATE_SQL = with_ctes([], "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT r.file_id, u.dataset, count(*) AS rows_read,
  count(*) - count(DISTINCT ({', '.join('r.' + c for c in raw_names(ds))})) AS exact_repeats,
  {exact_round_ratio(f"count(*) - count(DISTINCT ({', '.join('r.' + c for c in raw_names(ds))}))", "count(*)", 2, scale_num=100)}
    AS repeat_pct
FROM {DATASETS[ds]['raw']} r JOIN uploads u ON r.file_id = u.file_id AND u.dataset = '{ds}'
GROUP BY r.file_id, u.dataset""" for ds in ("products", "orders", "order_items")) + ")")


# --- history, customers and baskets -------------------------------------------

USER_RETENTION_SQL = _report("orders", f"""SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
  users, cohort_size, {exact_round_ratio("users", "cohort_size", 1, 100)} AS retention_pct
FROM (SELECT f.cohort_month, m.month, count(DISTINCT m.user_id) AS users,
        (SELECT count(*) FROM first_months s WHERE s.cohort_month = f.cohort_month) AS cohort_size
      FROM (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM orders_final) m
      JOIN first_months f USING (user_id) GROUP BY f.cohort_month, m.month)""").replace(
    "\nSELECT cohort_month", """,
first_months AS (SELECT user_id, CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month FROM orders_final GROUP BY user_id)
SELECT cohort_month""", 1)

BOUGHT_TOGETHER_SQL = _report("order_items", """SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together,
  orders_together * CAST((SELECT count(DISTINCT order_id) FROM order_items_final) AS DOUBLE)
    / ((SELECT count(DISTINCT order_id) FROM order_items_final i WHERE i.product_id = t.product_id)
       * CAST((SELECT count(DISTINCT order_id) FROM order_items_final i WHERE i.product_id = t.companion_id) AS DOUBLE)) AS lift
FROM (SELECT a.product_id, b.product_id AS companion_id, count(DISTINCT a.order_id) AS orders_together,
        row_number() OVER (PARTITION BY a.product_id ORDER BY count(DISTINCT a.order_id) DESC, b.product_id) AS rank
      FROM order_items_final a JOIN order_items_final b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY a.product_id, b.product_id) t
WHERE rank <= 10""")

LINES_OFF_ORDER_DATE_SQL = _report("order_items", """SELECT i.id, i.order_id, i.date AS line_date, o.date AS order_date
FROM order_items_final i JOIN orders_final o USING (order_id) WHERE i.date IS DISTINCT FROM o.date""")

PRODUCT_HISTORY_SQL = with_ctes(chain("products", False), """SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version,
  modified_at AS valid_from, lead(modified_at) OVER w AS valid_to, department_id, department, product_name
FROM (SELECT *, lag(struct_pack(a := department_id, b := department, c := product_name)) OVER w
          IS DISTINCT FROM struct_pack(a := department_id, b := department, c := product_name) AS begins
      FROM products_tagged WHERE _rejection_reason IS NULL
      WINDOW w AS (PARTITION BY product_id ORDER BY modified_at, file_id))
WHERE begins WINDOW w AS (PARTITION BY product_id ORDER BY modified_at, file_id)""")

REVENUE_RESTATEMENTS_SQL = with_ctes(chain("orders", False), """SELECT reported_month, CAST(date_trunc('month', date) AS DATE) AS order_month,
  count(*) AS order_count, CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(38,12))), 0), 2) AS DOUBLE) AS revenue
FROM (SELECT m.reported_month, t.*, row_number() OVER (
        PARTITION BY m.reported_month, order_id ORDER BY modified_at DESC, file_id DESC) AS k
      FROM (SELECT DISTINCT CAST(date_trunc('month', modified_at) AS DATE) AS reported_month FROM uploads WHERE dataset = 'orders') m
      JOIN orders_tagged t ON date_trunc('month', t.modified_at) <= m.reported_month
      WHERE _rejection_reason IS NULL)
WHERE k = 1 GROUP BY ALL""")


# --- corrections -----------------------------------------------------------------

BACKFILL_ORDERS_SQL = with_ctes(chain("orders"), """SELECT f.order_id, CASE WHEN EXISTS (
    SELECT 1 FROM orders_tagged t WHERE t.order_id = f.order_id AND _rejection_reason IS NULL AND modified_at >= TIMESTAMP '2025-04-01')
  THEN 'superseded' ELSE 'inserted' END AS outcome, order_num, user_id, order_timestamp, total_amount, date
FROM orders_final f WHERE order_id IN (
  SELECT order_id FROM orders_tagged WHERE _rejection_reason IS NULL AND modified_at < TIMESTAMP '2025-04-01')""")


def without_truncated(sql: str) -> str:
    """The statement as if truncated uploads had never arrived."""
    return sql.replace("FROM landed_files\n", """FROM landed_files
  WHERE (declared_size_bytes IS NULL OR declared_size_bytes = size_bytes) AND file_id IN (SELECT file_id FROM landed_files
""", 1).replace("ends_with(lower(path), '.xlsx')))\n)", "ends_with(lower(path), '.xlsx'))))\n)", 1)


RETRACT_TRUNCATED_UPLOADS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ds}' AS dataset, b.{DATASETS[ds]['key']} AS row_key,
  CASE WHEN a.{DATASETS[ds]['key']} IS NULL THEN 'removed' ELSE 'restored' END AS change
FROM ({before}) b LEFT JOIN ({without_truncated(before)}) a ON a.{DATASETS[ds]['key']} = b.{DATASETS[ds]['key']}
WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in names(ds))}"""
    for ds, before in (("products", LOAD_PRODUCTS_SQL), ("orders", LOAD_ORDERS_SQL), ("order_items", LOAD_ORDER_ITEMS_SQL)))

RETRY_ORPHANS_SQL = with_ctes(
    REPLAY_CTES, f"""SELECT {', '.join(names("order_items"))}, run_day, _rejection_reason
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_id DESC) AS k
      FROM order_items_replayed
      WHERE _rejection_reason IS NULL OR (_rejection_reason LIKE 'orphan%'
        AND order_id IN (SELECT order_id FROM orders_first) AND product_id IN (SELECT product_id FROM products_first)))
WHERE k = 1 AND _rejection_reason IS NOT NULL""")

LINES_WITH_CONTEXT_SQL = _report("order_items", """SELECT i.id, i.order_id, i.product_id, i.reordered, i.order_timestamp, i.date,
  o.total_amount, p.product_name, p.department
FROM order_items_final i JOIN orders_final o USING (order_id) JOIN products_final p USING (product_id)""")

FALSE_FIRST_PURCHASES_SQL = _report("order_items", """SELECT i.id, i.order_id, o.user_id, i.product_id, o.date AS order_date,
  (SELECT min(o2.date) FROM order_items_final i2 JOIN orders_final o2 USING (order_id)
   WHERE o2.user_id = o.user_id AND i2.product_id = i.product_id) AS first_bought
FROM order_items_final i JOIN orders_final o USING (order_id)
WHERE i.reordered = 0 AND EXISTS (SELECT 1 FROM order_items_final i3 JOIN orders_final o3 USING (order_id)
  WHERE o3.user_id = o.user_id AND i3.product_id = i.product_id AND o3.date < o.date)""")


def _copies(ds: str) -> str:
    d = DATASETS[ds]
    cells = ", ".join(f"{CASTS[t](c)} AS {c}" for c, t in d["columns"])
    return f"""SELECT u.file_id, u.dataset, count(k.n) AS key_count, count(*) FILTER (WHERE n > 1 AND v = 1) AS repeated_keys,
  count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM uploads u LEFT JOIN (SELECT file_id, count(*) AS n, count(DISTINCT ({', '.join(names(ds))})) AS v
  FROM (SELECT file_id, {cells} FROM {d['raw']}) WHERE {d['key']} IS NOT NULL GROUP BY file_id, {d['key']}) k USING (file_id)
WHERE u.dataset = '{ds}' GROUP BY u.file_id, u.dataset"""


CONFLICTING_COPY_RATE_SQL = with_ctes([], """SELECT *, CASE WHEN key_count > 0 THEN repeated_keys / key_count END AS repeated_share,
  CASE WHEN key_count > 0 THEN conflicting_keys / key_count END AS conflicting_share FROM (
""" + "\nUNION ALL\n".join(_copies(ds) for ds in DATASETS) + ")")

ERASE_CUSTOMER_SQL = with_ctes([*_ALL_TAGGED, """erased AS (
  SELECT order_id FROM orders_final WHERE user_id = 777
  UNION SELECT order_id FROM orders_tagged WHERE _rejection_reason IS NOT NULL AND user_id = 777
    AND order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_final))""", """places AS (
  SELECT 'orders' AS place, date, order_id, user_id FROM orders_final
  UNION ALL SELECT 'order_items', date, order_id, user_id FROM order_items_final
  UNION ALL SELECT 'orders_rejects', date, order_id, user_id FROM orders_tagged WHERE _rejection_reason IS NOT NULL
  UNION ALL SELECT 'order_items_rejects', date, order_id, user_id FROM order_items_tagged WHERE _rejection_reason IS NOT NULL)"""],
    """SELECT place, date, count(*) FILTER (WHERE theirs) AS rows_erased, count(*) FILTER (WHERE NOT theirs) AS rows_left
FROM (SELECT *, coalesce(user_id = 777, false) OR coalesce(order_id IN (SELECT order_id FROM erased), false) AS theirs FROM places)
GROUP BY place, date HAVING count(*) FILTER (WHERE theirs) > 0""")
