"""How many accounts are topped up: per day, per week and for the first time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.functions.timecode import day_number


def active_accounts(facts: DataFrame, account: str = "chargeNo", days: int = 7) -> DataFrame:
    """Per request day: accounts with a successful top-up, accounts with one within ``days`` days, and new accounts.

    Facts without an account are left out. All counts are exact. An account counts for a week through its latest
    active day in it, which lasts until its next active day, so each account and day is looked at once and no set of
    accounts is held for a week.
    """
    active = (
        facts.where((F.col("success_cnt") == 1) & (F.col(account) != ""))
        .select(F.col(account).alias("_account"), day_number(F.col("day")).alias("_day"))
        .distinct()
    )
    in_order = Window.partitionBy("_account").orderBy("_day")
    until_next = F.lead("_day").over(in_order) - F.col("_day")
    counted = (
        active.select(
            "_day",
            F.least(F.coalesce(until_next, F.lit(days)), F.lit(days)).alias("_lasts"),
            F.lag("_day").over(in_order).isNull().alias("_new"),
        )
        .groupBy("_day", "_lasts", "_new")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spread = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("_lasts") - 1)).alias("_later"))
    same_day = F.col("_later") == 0
    per_day = spread.groupBy((F.col("_day") + F.col("_later")).alias("_day")).agg(
        F.sum(F.when(same_day, F.col("_n")).otherwise(0)).alias("accounts"),
        F.sum("_n").alias("accounts_7d"),
        F.sum(F.when(same_day & F.col("_new"), F.col("_n")).otherwise(0)).alias("new_accounts"),
    )
    day = F.date_format(F.date_from_unix_date("_day"), "yyyyMMdd").alias("day")
    return per_day.where(F.col("accounts") > 0).select(day, "accounts", "accounts_7d", "new_accounts")
