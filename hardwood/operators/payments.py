"""Payment totals and the data-driven payment-method pivot."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def distinct_payment_methods(transactions: DataFrame) -> DataFrame:
    """Distinct method values, exact text, NULL once and last."""
    return (
        transactions.select("payment_method")
        .distinct()
        .orderBy(F.col("payment_method").asc_nulls_last())
    )


def payment_totals(transactions: DataFrame) -> DataFrame:
    """Sum of amounts per exact method text; exact repeated rows count once."""
    return (
        transactions.distinct()
        .groupBy("payment_method")
        .agg(F.sum("payment_amount").cast("long").alias("total_payment"))
    )


def payment_pivot(transactions: DataFrame) -> DataFrame:
    """Total per method, and the same sum in a map keyed by the method.

    The map takes the place of one column per method: it needs no list of the
    methods and keeps spellings that differ only in case apart.  NULL, which
    can't be a key, has an empty map.
    """
    total = F.col("total_payment")
    cell = F.when(F.col("payment_method").isNotNull(), F.create_map("payment_method", total))
    return payment_totals(transactions).withColumn(
        "payment_by_method", F.coalesce(cell, F.create_map().cast("map<string,bigint>"))
    )


def payment_columns(transactions: DataFrame, methods: list[str]) -> DataFrame:
    """Total per method with one column, named ``{method}_payment_method``, for each given method.

    Other characters than letters, digits and underscores become underscores.  A
    name that is taken, whatever its case, gets the method's number in the list.
    """
    columns: dict[str, Column] = {}
    taken = {"payment_method", "total_payment"}
    for number, method in enumerate(methods, 1):
        name = re.sub(r"[^0-9A-Za-z_]", "_", method) + "_payment_method"
        if name.lower() in taken:
            name = f"{name}_{number}"
        taken.add(name.lower())
        columns[name] = F.when(F.col("payment_method") == F.lit(method), F.col("total_payment"))
    return payment_totals(transactions).withColumns(columns)


# Expected results as independent DuckDB SQL (over the view transactions).

DISTINCT_PAYMENT_METHODS_SQL = """
SELECT DISTINCT payment_method FROM transactions ORDER BY payment_method NULLS LAST"""

PAYMENT_TOTALS_SQL = """
SELECT payment_method, CAST(sum(payment_amount) AS BIGINT) AS total_payment
FROM (SELECT DISTINCT * FROM transactions) GROUP BY payment_method"""
