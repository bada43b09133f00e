"""What a card had done before each of its transactions, as inputs for training fraud models.

Only earlier transactions count, and labels are never read, so a model trained on these
features sees what it will see when it scores.

No card's whole history is brought together in one task, only what concerns one of its days.  Time
windows are put together from parts: the day so far, the whole days between, and the rest of the day
on which the window begins.  For the last part, that day's transactions are also counted ahead by the
window's length, onto the day they are needed on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.current import CURRENT_TRANSACTIONS_SQL

DAY_SECONDS = 24 * 3600
# Windows of activity by the ending of their columns' names, in days.
WINDOWS: dict[str, int] = {"24h": 1, "30d": 30}


def _day(time: Column) -> Column:
    """The second on which a time's day begins."""
    return time - F.pmod(time, F.lit(DAY_SECONDS))


def days_between(rows: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """For every card and day with a transaction: the card's last time before that day, and number
    and amount on the whole days between it and the day on which each window begins."""
    days = (rows.groupBy("cc_num", _day(F.col("unix_time")).alias("day"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amount"), F.max("unix_time").alias("last")))
    by_card = Window.partitionBy("cc_num").orderBy("day")
    between = [F.sum(c).over(by_card.rangeBetween((1 - length) * DAY_SECONDS, -1)).alias(f"{c}_between_{name}")
               for name, length in windows.items() for c in ("n", "amount") if length > 1]
    return days.select("cc_num", "day", F.lag("last").over(by_card).alias("last_before"), *between)


def card_history_features(current: DataFrame, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """Each current transaction with its card's earlier activity: seconds since the last one, number
    and amount within each window, and whether the card had been used at the merchant before (NULL
    without a merchant).

    Rows without a card or time are left out.  Transactions of one second do not count for each
    other.
    """
    rows = (current.where(F.col("cc_num").isNotNull() & F.col("unix_time").isNotNull())
                   .select("trans_num", "cc_num", "merchant", "unix_time", "is_fraud", "amt"))
    own = F.col("ahead") == 0
    counted = (rows.select("*", F.explode(F.array(*[F.lit(d) for d in (0, *windows.values())])).alias("ahead"))
                   .select("cc_num", (F.col("unix_time") + F.col("ahead") * DAY_SECONDS).alias("unix_time"), "ahead", "amt",
                           *[F.when(own, F.col(c)).alias(c) for c in ("trans_num", "merchant", "is_fraud")]))
    # A merchant's first use is marked on its day; on any other day the merchant is known.
    first_uses = (rows.where(F.col("merchant").isNotNull()).groupBy("cc_num", "merchant").agg(F.min("unix_time").alias("unix_time"))
                      .withColumn("first_use", F.col("unix_time")))
    by_day = Window.partitionBy("cc_num", "day")
    earlier = by_day.orderBy("unix_time").rangeBetween(Window.unboundedPreceding, -1)
    from_here = by_day.orderBy(F.desc("unix_time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {"last_today": F.max(F.when(own, F.col("unix_time"))).over(earlier)}
    for column, value in (("n", F.lit(1)), ("amount", F.col("amt"))):
        parts[f"{column}_today"] = F.sum(F.when(own, value)).over(earlier)
        parts |= {f"{column}_{name}": F.sum(F.when(F.col("ahead") == days, value)).over(from_here) for name, days in windows.items()}
    first_use = F.max("first_use").over(Window.partitionBy("cc_num", "day", "merchant"))
    today = (counted.unionByName(first_uses, allowMissingColumns=True)
                    .withColumn("day", _day(F.col("unix_time"))).repartition("cc_num", "day")
                    .withColumns(parts).where(own | F.col("first_use").isNotNull())
                    .withColumn("first_use", first_use).where(own))
    before = days_between(rows, windows)

    def total(column: str, name: str) -> Column:
        found = [f"{column}_today", f"{column}_{name}", *[c for c in before.columns if c == f"{column}_between_{name}"]]
        return sum((F.coalesce(F.col(c), F.lit(0)) for c in found), F.lit(0))

    return today.join(before, ["cc_num", "day"]).select(
        "trans_num", "cc_num", "unix_time", "is_fraud",
        (F.col("unix_time") - F.coalesce("last_today", "last_before")).alias("seconds_since_previous"),
        *[c for name in windows for c in (total("n", name).cast("bigint").alias(f"transactions_{name}"),
                                          F.round(total("amount", name).cast("double"), 2).alias(f"amount_{name}"))],
        F.when(F.col("merchant").isNotNull(), F.coalesce(F.col("first_use") < F.col("unix_time"), F.lit(True))).alias("known_merchant"))


# --- SQL statement of the same result over ``card_txns``, for DuckDB -----------------------

def _within(days: int) -> str:
    return f"FILTER (WHERE e.unix_time >= r.unix_time - {days * DAY_SECONDS})"


CARD_HISTORY_FEATURES_SQL = f"""
WITH rows AS (
  SELECT * FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL)
SELECT r.trans_num, any_value(r.cc_num) AS cc_num, any_value(r.unix_time) AS unix_time, any_value(r.is_fraud) AS is_fraud,
       any_value(r.unix_time) - max(e.unix_time) AS seconds_since_previous,
       {", ".join(f'''count(e.unix_time) {_within(days)} AS transactions_{name},
       round(coalesce(sum(e.amt) {_within(days)}, 0), 2) AS amount_{name}''' for name, days in WINDOWS.items())},
       CASE WHEN any_value(r.merchant) IS NOT NULL THEN coalesce(bool_or(e.merchant = r.merchant), false) END AS known_merchant
FROM rows r LEFT JOIN rows e ON e.cc_num = r.cc_num AND e.unix_time < r.unix_time
GROUP BY r.trans_num"""
