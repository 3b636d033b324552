"""Data marts over the payments dataset, for use in place of the generic Gold summary.

All marts take Silver tables keyed by ``id`` and ``account_code``, and exclude rows with incomplete keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from lakesmelt.functions.columns import KEY_COMPLETE


def payments_by_region_and_day(payments: DataFrame) -> DataFrame:
    """Return the payment count, distinct accounts, and total and average amount by region and booking date."""
    by_region_day = payments.filter(KEY_COMPLETE).groupBy(
        "region", col("booked_at").cast("date").alias("booked_on")
    )
    return by_region_day.agg(
        count("*").alias("payments"),
        count_distinct("account_code").alias("accounts"),
        F.sum("amount").alias("amount_sum"),
        avg("amount").alias("amount_avg"),
    )


def payments_by_account(payments: DataFrame) -> DataFrame:
    """Return the payment count, total amount rounded to cents, and maximum amount by account."""
    by_account = payments.filter(KEY_COMPLETE).groupBy("account_code")
    return by_account.agg(
        count("*").alias("payments"),
        F.round(F.sum("amount"), 2).alias("amount_sum"),
        F.max("amount").alias("amount_max"),
    )


def payments_by_account_tier(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate payments by the paying account's tier and region; unmatched accounts form one group.

    Payments are pre-aggregated by account, so the join is one-to-one even for high-volume accounts.
    """
    totals = payments.filter(KEY_COMPLETE).groupBy("account_code")
    totals = totals.agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    account_lookup = accounts.filter(KEY_COMPLETE).select(
        "account_code", "tier", "region", lit(True).alias("known")
    )
    by_tier_region = totals.join(account_lookup, "account_code", "left").groupBy(
        col("known").isNotNull().alias("account_known"), "tier", "region"
    )
    return by_tier_region.agg(
        F.sum("payments").alias("payments"),
        count("account_code").alias("accounts"),
        F.sum("amount").alias("amount_sum"),
    )
