"""Casts, rules, rule tagging and foreign-key flags on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import casts, rules
from quarry.operators import joins, quality
from quarry.plans import reports
from quarry.spec import DatasetSpec, ForeignKey
from quarry.functions.rules import Rule, not_after_today, not_negative, required


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_int_cast(spark):
    values = [" 7 ", "12.0", "1.9", "1.5", "-1.9", "+5", "1e3", "abc", "3000000000", "SKU-13", "", None,
              "13.", "2147483647", "-2147483648"]
    assert one_column(spark, values, casts.to_int) == [
        7, 12, 1, 1, -1, 5, None, None, None, None, None, None, None, 2147483647, -2147483648]


def test_double_cast_and_missing_values(spark):
    values = ["1084.27", " 12.50 ", "-3", "1e3", ".5", "N/A", "1,084.27", "NaN", "Infinity", "-inf", "1e999", None]
    got = one_column(spark, values, casts.to_double)
    assert got == [1084.27, 12.5, -3.0, 1000.0, 0.5, None, None, None, None, None, None, None]
    assert not any(isinstance(x, float) and (math.isnan(x) or math.isinf(x)) for x in got)


def test_date_cast(spark):
    values = ["2025-04-01", "2025-01-16 00:00:00", "2025-04-01T10:00:00", "2025", "2025-03", " 2025-05-02 ",
              "14/03/2025", "2025-02-30", "2025-4-1", "", None, "2025-04-01 junk", "2025-04-01 9:30Z"]
    d = dt.date
    assert one_column(spark, values, casts.to_date) == [
        d(2025, 4, 1), d(2025, 1, 16), d(2025, 4, 1), d(2025, 1, 1), d(2025, 3, 1), d(2025, 5, 2),
        None, None, None, None, None, None, d(2025, 4, 1)]


def test_timestamp_cast_is_wall_clock(spark):
    values = ["2025-01-20T09:56:01", "2025-01-20 09:56:01", "2025-01-20", "20/01/2025 09:56:01",
              "2025-01-20 9:56", None]
    t = dt.datetime
    assert one_column(spark, values, casts.to_timestamp) == [
        t(2025, 1, 20, 9, 56, 1), t(2025, 1, 20, 9, 56, 1), t(2025, 1, 20), None, None, None]


def test_no_cast_accepts_a_final_line_break(spark):
    for text, cast in (("12", casts.to_int), ("12", casts.to_long), ("1.5", casts.to_double), ("2025-04-01", casts.to_date),
                       ("2025-04", casts.to_date), ("2025-04-01 10:00:00", casts.to_timestamp)):
        got = one_column(spark, [text, f"{text}\n", f"{text}\r\n", f"\n{text}"], cast)
        assert got[0] is not None and got[1:] == [None] * 3


def test_huge_amount_does_not_stop_revenue_reports(spark):
    day = dt.date(2025, 3, 1)
    rows = [(1, 7, day, 0.1), (2, 7, day, 0.2), (3, 8, day, None), (4, 8, dt.date(2025, 4, 1), 1e30), (5, 9, dt.date(2025, 4, 1), 2.5)]
    orders = spark.createDataFrame(rows, "order_id int, user_id int, date date, total_amount double")
    assert tuple(reports.revenue_summary(orders).first()) == (5, 1e30, 2.5e29)
    daily = {r.date: tuple(r)[1:] for r in reports.daily_revenue(orders).collect()}
    assert daily == {day: (3, 0.3, 0.15), dt.date(2025, 4, 1): (2, 1e30, 5e29)}
    top = {(r.month.month, r.rank): (r.user_id, r.revenue, r.revenue_pct) for r in reports.top_users_by_revenue(orders).collect()}
    assert top == {(3, 1): (7, 0.3, 100.0), (4, 1): (8, 1e30, 100.0), (4, 2): (9, 2.5, 0.0)}


def test_cast_failed_flags_only_nonblank_lost_cells(spark):
    from pyspark.sql.types import IntegerType

    got = one_column(spark, ["12", "x1", "  ", "", None, "1.0"], lambda c: casts.cast_failed(c, IntegerType()))
    assert got == [False, True, False, False, False, False]


def test_cast_columns_binds_by_name_and_reports_missing(spark):
    from pyspark.sql.types import IntegerType, StringType

    df = spark.createDataFrame([("b", "1")], "name string, id string")
    out = casts.cast_columns(df, [("id", IntegerType()), ("name", StringType())])
    assert out.collect()[0].asDict() == {"id": 1, "name": "b"}
    with pytest.raises(ValueError, match="price"):
        casts.cast_columns(df, [("price", IntegerType())])


def test_null_rules(spark):
    """Every combination of present and missing cells over two columns, with both forms of the rule."""
    cells = [("k7", 3.5), ("k7", None), (None, 3.5), (None, None), ("", 0.0)]
    df = spark.createDataFrame(cells, "sku string, weight double")
    for rule in (rules.any_null, rules.null_in):
        assert [r[0] for r in df.select(rule("sku", "weight")).collect()] == [None in c for c in cells]
    assert [r[0] for r in df.select(rules.any_null("weight")).collect()] == [c[1] is None for c in cells]
    assert not any(r[0] for r in df.select(rules.any_null()).collect())


def test_negative_rule_boundaries(spark):
    expected = {-1e-300: True, float("-inf"): True, -0.0: False, 1e-300: False, float("inf"): False}
    df = spark.createDataFrame([(v,) for v in expected], "balance double")
    assert [r[0] for r in df.select(rules.negative("balance")).collect()] == list(expected.values())
    unknown = spark.createDataFrame([(None,), (float("nan"),)], "balance double")
    assert not any(r[0] for r in unknown.select(rules.negative("balance")).collect())


def test_future_rule(spark):
    as_of = dt.date(2025, 7, 1)
    df = spark.createDataFrame([(dt.date(2025, 7, 2),), (as_of,), (dt.date(2025, 6, 30),), (None,)], "d date")
    assert [r[0] for r in df.select(rules.after("d", as_of)).collect()] == [True, False, False, False]
    today = dt.date.today()
    df2 = spark.createDataFrame([(today + dt.timedelta(days=1),), (today - dt.timedelta(days=1),)], "d date")
    assert [r[0] for r in df2.select(rules.after("d")).collect()] == [True, False]


def test_first_failure_in_rule_order(spark):
    """A row that breaks several rules carries the reason of the earliest, for every set of broken rules."""
    spec = DatasetSpec(
        name="parcels", columns=(), key="tag", row_column="row", file_suffixes=(".csv",),
        rules=(not_after_today("not_sent_yet", "sent"), required("no_tag", "tag"), not_negative("weightless", "grams")))
    rows, expected = [], {}
    for n, (late, untagged, light) in enumerate(itertools.product([True, False], repeat=3)):
        rows.append((n, None if untagged else "T", -9.0 if light else 9.0, dt.date(2031 if late else 2019, 5, 17)))
        broken = [r for r, hit in (("not_sent_yet", late), ("no_tag", untagged), ("weightless", light)) if hit]
        expected[n] = broken[0] if broken else None
    tagged = quality.tag_rows(spark.createDataFrame(rows, "n int, tag string, grams double, sent date"), spec,
                              dt.date(2024, 2, 29))
    assert {r.n: r[quality.REASON] for r in tagged.collect()} == expected
    valid, rejected = quality.split_valid_rejected(tagged)
    assert [r.n for r in valid.collect()] == [7] and quality.REASON not in valid.columns
    assert rejected.count() == 7 and quality.REASON in rejected.columns


def test_empty_rule_list_tags_nothing(spark):
    df = spark.createDataFrame([(None,), (1,)], "id int")
    bare = DatasetSpec(name="x", columns=(), key="id", row_column="row", file_suffixes=())
    assert [r[quality.REASON] for r in quality.tag_rows(df, bare, None).collect()] == [None, None]


def test_rule_that_cannot_be_evaluated_does_not_fire(spark):
    df = spark.createDataFrame([(None,)], "price double")
    odd = DatasetSpec(name="x", columns=(), key="price", row_column="row", file_suffixes=(),
                      rules=(Rule("raw_compare", lambda _a: F.col("price") < 0),))
    assert quality.tag_rows(df, odd, None).collect()[0][quality.REASON] is None


def test_foreign_key_flags_never_multiply_rows(spark):
    """Parents listed three times over, a child key nobody has and a missing one: one flag per child."""
    known = ["oslo", "lima", "cairo"]
    child = spark.createDataFrame(list(enumerate([*known, "atlantis", None, "lima"])), "trip int, city string")
    parent = spark.createDataFrame([(c,) for c in known * 3] + [(None,)], "name string")
    flags = joins.existence_flag(child, parent, "city", "name", "found", parent_unique=False)
    assert dict(flags.select("trip", "found").collect()) == {0: True, 1: True, 2: True, 3: False, 4: False, 5: True}
    assert flags.count() == 6
    assert {r.trip for r in joins.semi(child, parent.distinct(), "city", "name").collect()} == {0, 1, 2, 5}
    assert {r.trip for r in joins.anti(child, parent, "city", "name").collect()} == {3, 4}


def test_foreign_keys_checked_in_order_after_rules(spark):
    spec = DatasetSpec(
        name="lines", columns=(), key="id", row_column="row", file_suffixes=(),
        rules=(required("null_required_field", "id", "order_id", "product_id"),),
        foreign_keys=(ForeignKey("order_id", "orders", "order_id", "orphan_order_id"),
                      ForeignKey("product_id", "products", "product_id", "orphan_product_id")),
    )
    lines = spark.createDataFrame(
        [(1, 100, 10), (2, 999, 888), (3, 100, 888), (4, None, 888), (5, 999, 10)],
        "id int, order_id int, product_id int")
    parents = {"orders": spark.createDataFrame([(100,)], "order_id int"),
               "products": spark.createDataFrame([(10,)], "product_id int")}
    tagged = quality.tag_rows(lines, spec, None, parents)
    assert sorted((r.id, r[quality.REASON]) for r in tagged.collect()) == [
        (1, None), (2, "orphan_order_id"), (3, "orphan_product_id"), (4, "null_required_field"),
        (5, "orphan_order_id")]


def test_checked_broadcast_respects_bound(spark):
    small = spark.range(5)
    hinted = joins.checked_broadcast(small, 5)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    unhinted = joins.checked_broadcast(small, 4)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unhinted.lower()


def test_existence_flag_strategies_agree(spark):
    parent = spark.createDataFrame([(k,) for k in range(10)], "k int")
    few = spark.createDataFrame([(1, 3), (2, 3), (3, 42), (4, None)], "id int, k int")
    many = spark.createDataFrame([(i, i) for i in range(8)] + [(99, 42)], "id int, k int")
    expected_few = [(1, True), (2, True), (3, False), (4, False)]
    expected_many = [(i, True) for i in range(8)] + [(99, False)]
    spark.conf.set("quarry.broadcast.maxRows", "3")
    try:
        # Parent too large to broadcast, batch keys few: parent cut down by the batch keys.
        flagged = joins.existence_flag(few, parent, "k", "k", "has")
        assert sorted((r.id, r.has) for r in flagged.collect()) == expected_few
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        # Both large: shuffle join.
        flagged = joins.existence_flag(many, parent, "k", "k", "has")
        assert sorted((r.id, r.has) for r in flagged.collect()) == expected_many
    finally:
        spark.conf.unset("quarry.broadcast.maxRows")
    flagged = joins.existence_flag(few, parent, "k", "k", "has")
    assert sorted((r.id, r.has) for r in flagged.collect()) == expected_few


def test_broadcast_is_bound_by_bytes_too(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name", "array('a', NULL) AS tags")
    assert joins.fits_broadcast(wide) and joins.fits_broadcast(wide.limit(0))
    spark.conf.set("quarry.broadcast.maxBytes", "5000")
    try:
        assert not joins.fits_broadcast(wide)
        assert joins.fits_broadcast(wide.select("id"))
    finally:
        spark.conf.unset("quarry.broadcast.maxBytes")
