"""Property tests: the one-plan load equals applying uploads one by one, in plain Python."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.plans import load
from quarry.plans.retail import ORDERS

AS_OF = dt.date(2025, 7, 1)

# Cell vocabularies made up for the test, including the odd shapes landed files carry.
ORDER_IDS = [None, "1", "2", "3", " 2 ", "2.0", "x"]
USERS = [None, "7", "8", "8.0"]
AMOUNTS = [None, "5.00", "-1.50", "0", "N/A", "12.5", "1,000.00"]
DATES = [None, "2025-01-02", "2025-07-02", "02/01/2025", "2025-01-03 00:00:00", "2025"]
NUMS = [None, "1", "2"]
STAMPS = [None, "2025-01-02 10:00:00", "2025-01-02T09:00:00"]

RAW_SCHEMA = StructType([StructField("file_id", LongType()), StructField("sheet_row", IntegerType())]
                        + [StructField(c, StringType()) for c in ORDERS.column_names])
UPLOAD_SCHEMA = StructType([StructField("file_id", LongType()), StructField("path", StringType()),
                            StructField("dataset", StringType()), StructField("size_bytes", LongType()),
                            StructField("modified_at", TimestampNTZType())])

row = st.tuples(st.sampled_from(NUMS), st.sampled_from(ORDER_IDS), st.sampled_from(USERS),
                st.sampled_from(STAMPS), st.sampled_from(AMOUNTS), st.sampled_from(DATES))
upload = st.tuples(st.integers(0, 3), st.lists(row, min_size=0, max_size=6))


def py_int(t):
    if t is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", t.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def py_double(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t.strip(" ")):
        return None
    return float(t.strip(" "))


def py_date(t):
    if t is None:
        return None
    s = t.strip(" ")
    full = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?", s)
    short = re.fullmatch(r"([0-9]{4})(-([0-9]{2}))?", s)
    try:
        if full:
            return dt.date(int(full.group(1)), int(full.group(2)), int(full.group(3)))
        if short:
            return dt.date(int(short.group(1)), int(short.group(3) or 1), 1)
    except ValueError:
        return None
    return None


def py_stamp(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", t.strip(" ")):
        return None
    return dt.datetime.fromisoformat(t.strip(" ").replace("T", " "))


def cast_row(r):
    num, oid, user, stamp, amount, date = r
    return (py_int(num), py_int(oid), py_int(user), py_stamp(stamp), py_double(amount), py_date(date))


def reason(r):
    _num, oid, user, _stamp, amount, date = r
    if oid is None or user is None or date is None:
        return "null_required_field"
    if amount is not None and amount < 0:
        return "negative_total_amount"
    if date > AS_OF:
        return "future_order_date"
    return None


def nulls_last(values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def sequential(uploads):
    """Apply uploads one by one, in (modified_at, file_id) order, keeping per-key state."""
    state, rejects = {}, []
    for file_id, minute, rows in sorted(uploads, key=lambda u: (u[1], u[0])):
        cast = [(i + 2, cast_row(r)) for i, r in enumerate(rows)]
        kept = {}
        survivors = []
        for pos, c in cast:
            if c[1] is None:
                survivors.append((pos, c))
                continue
            k = nulls_last([c[0], c[2], c[3], c[4], c[5]]) + ((False, pos),)
            if c[1] not in kept or k < kept[c[1]][0]:
                kept[c[1]] = (k, pos, c)
        survivors += [(pos, c) for _k, pos, c in kept.values()]
        for pos, c in survivors:
            why = reason(c)
            if why is None:
                state[c[1]] = c
            else:
                rejects.append((file_id, pos, *c, why))
    return sorted(map(repr, state.values())), sorted(map(repr, rejects))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(upload, min_size=1, max_size=4), st.integers(1, 5))
def test_one_plan_load_equals_sequential_apply(spark, uploads, partitions):
    files = [(i + 1, minute, rows) for i, (minute, rows) in enumerate(uploads)]
    raw = [(fid, i + 2, *r) for fid, _m, rows in files for i, r in enumerate(rows)]
    listing = [(fid, f"raw/orders/o{fid}.xlsx", "orders", 100, dt.datetime(2025, 5, 1, 0, minute))
               for fid, minute, _rows in files]
    raw_df = spark.createDataFrame(raw, RAW_SCHEMA).repartition(partitions)
    up_df = spark.createDataFrame(listing, UPLOAD_SCHEMA)
    tagged = load.tagged_rows(raw_df, up_df, ORDERS, AS_OF)
    table = sorted(repr(tuple(r)) for r in load.curated_rows(tagged, ORDERS).collect())
    rejected = sorted(repr(tuple(r)) for r in load.reject_rows(tagged, ORDERS).collect())
    want_table, want_rejects = sequential(files)
    assert table == want_table
    assert rejected == want_rejects
    # Every surviving row is either loaded in its upload or rejected, never both.
    assert tagged.count() == tagged.where("_rejection_reason IS NULL").count() + len(rejected)


def test_load_plan_has_no_python_stage(spark):
    raw_df = spark.createDataFrame([(1, 2, "1", "1", "7", None, "5.0", "2025-01-02")], RAW_SCHEMA)
    up_df = spark.createDataFrame([(1, "raw/orders/a.xlsx", "orders", 1, dt.datetime(2025, 1, 1))], UPLOAD_SCHEMA)
    plan = load.curated_rows(load.tagged_rows(raw_df, up_df, ORDERS, AS_OF), ORDERS) \
        ._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan
