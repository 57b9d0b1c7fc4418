"""Payment records and daily prices: spend, usage and ranking reports.

Inputs are tables of payment records [phone, money, status, terminal,
province] and of prices [date, close].
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogkit.operators.relational import top_n_per_group

# Status of a completed payment.
PAID = "1"


def spend_by_user(payments: DataFrame) -> DataFrame:
    """[phone, total]: money summed over each phone's completed payments."""
    paid = payments.where(F.col("status") == PAID)
    return paid.groupBy("phone").agg(F.sum("money").alias("total"))


def usage_by_terminal(payments: DataFrame) -> DataFrame:
    """[terminal, n]: records with a phone number per terminal, any status."""
    return payments.groupBy("terminal").agg(F.count("phone").alias("n"))


def top_users_by_province(payments: DataFrame, n: int = 3) -> DataFrame:
    """[phone, province, n, rank]: the phones with most records per province."""
    counts = payments.groupBy("phone", "province").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("n"), F.asc("phone")], n)
    return ranked.select("phone", "province", "n", F.col("rank").cast("int"))


def weekly_avg_close(prices: DataFrame, year: int) -> DataFrame:
    """[week, avg_close]: mean close per ISO week number within one calendar year.

    Rows are grouped by week number alone, so the first days of January that
    belong to the previous year's last ISO week share its number.
    """
    in_year = prices.where(F.year("date") == year)
    return in_year.groupBy(F.weekofyear("date").cast("int").alias("week")).agg(
        F.avg("close").alias("avg_close")
    )
