"""Values over time: versions of a row, and tables as they stood after each month's uploads.

Both follow from one pass over the landed rows.  Every row of a key is valid from its upload until the
next one that counts, so no past state has to be loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quality import REASON
from quarry.plans.load import RECENCY
from quarry.plans.reports import exact_money, huge_money, money_total
from quarry.spec import DatasetSpec


def versions(tagged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every version of each key: the key, version, valid_from, valid_to and the other declared columns.

    ``tagged`` holds the rows of all uploads.  Rejected rows don't count.  A version begins where any column
    differs from the row before (NULL equals NULL) and ends where the next one begins.
    """
    in_order = Window.partitionBy(spec.key).orderBy(*RECENCY)
    same = F.lit(True)
    for c in spec.non_key_columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    valid = tagged.where(F.col(REASON).isNull() & F.col(spec.key).isNotNull())
    begins = (valid.withColumn("_same", same & (F.row_number().over(in_order) > 1)).where(~F.col("_same"))
              .select(spec.key, *RECENCY, *spec.non_key_columns))
    return begins.select(spec.key, F.row_number().over(in_order).alias("version"), F.col("modified_at").alias("valid_from"),
                         F.lead("modified_at").over(in_order).alias("valid_to"), *spec.non_key_columns)


def revenue_restatements(tagged: DataFrame, uploads: DataFrame) -> DataFrame:
    """Orders and revenue per month of order, as they stood after the uploads of each month.

    An order's last valid row in a month of uploads adds to that month's report and is taken out again where a
    later month brings another row.  Summed up per pair of months these changes are a small table, whose
    running totals are the reports: the orders are read once, however many months there are.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    valid = tagged.where(F.col(REASON).isNull()).withColumn("reported", month("modified_at"))
    latest = Window.partitionBy("order_id", "reported").orderBy(*[F.col(c).desc() for c in RECENCY])
    states = valid.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") == 1)
    following = F.lead("reported").over(Window.partitionBy("order_id").orderBy("reported"))
    states = states.select(F.col("reported").alias("since"), following.alias("until"), month("date").alias("order_month"), "total_amount")

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("changed"), F.lit(sign).alias("sign"))

    changes = (states.select("order_month", "total_amount", F.explode(F.array(change("since", 1), change("until", -1))).alias("c"))
               .where(F.col("c.changed").isNotNull()).groupBy("c.changed", "order_month")
               .agg(F.sum("c.sign").alias("_count"), F.sum(F.col("c.sign") * exact_money("total_amount")).alias("_sum"),
                    F.sum(F.col("c.sign") * huge_money("total_amount")).alias("_huge")))
    reports = uploads.select(month("modified_at").alias("reported_month")).distinct()
    totals = (changes.join(F.broadcast(reports), F.col("changed") <= F.col("reported_month"))  # a row per month at most
              .groupBy("reported_month", "order_month")
              .agg(F.sum("_count").alias("order_count"), F.sum("_sum").alias("_sum"), F.sum("_huge").alias("_huge")))
    return totals.where(F.col("order_count") > 0).select(
        "reported_month", "order_month", F.col("order_count").cast("bigint"), money_total().alias("revenue"))
