"""Reports over the dimension tables of the order schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlogkit.operators.relational import cogroup
from adlogkit.sources.tables import read_table


def nation_cogroup(customer: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """For every nation key in any table: sorted customer keys, supplier keys and names."""
    out = cogroup(
        [
            (customer, "c_nationkey", "c_custkey", "customers"),
            (supplier, "s_nationkey", "s_suppkey", "suppliers"),
            (nation, "n_nationkey", "n_name", "names"),
        ],
        "nationkey",
    )
    return out.select("nationkey", "customers", "suppliers", "names")


def nation_cogroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every nation key: its customers, suppliers and nation names."""
    return nation_cogroup(
        read_table(spark, data_dir, "customer", "c_nationkey", "c_custkey"),
        read_table(spark, data_dir, "supplier", "s_nationkey", "s_suppkey"),
        read_table(spark, data_dir, "nation", "n_nationkey", "n_name"),
    )


NATION_COGROUP_SQL = """
WITH k AS (SELECT c_nationkey AS nk FROM customer UNION SELECT s_nationkey FROM supplier UNION SELECT n_nationkey FROM nation)
SELECT k.nk::INT AS nationkey,
  coalesce((SELECT list(c_custkey ORDER BY c_custkey) FROM customer WHERE c_nationkey = k.nk AND c_custkey IS NOT NULL), []) AS customers,
  coalesce((SELECT list(s_suppkey ORDER BY s_suppkey) FROM supplier WHERE s_nationkey = k.nk AND s_suppkey IS NOT NULL), []) AS suppliers,
  coalesce((SELECT list(n_name ORDER BY n_name) FROM nation WHERE n_nationkey = k.nk AND n_name IS NOT NULL), []) AS names
FROM k WHERE k.nk IS NOT NULL
"""
