"""Jobs over the customer register: `(spark, data_dir) -> DataFrame`, and the run that writes the merged register."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seedbed.operators import customers as ops
from seedbed.session import materialize
from seedbed.sources.tables import load_tables


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_customers(load_tables(spark, data_dir).customers)


def run_merge_customers(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the merged register, all contacts of each customer, and which entry became which customer."""
    register = load_tables(spark, data_dir).customers
    merged = materialize(ops.merge_customers(register), "merged-customers")
    for name, table in {"customers": ops.merged_register(register, merged), "contacts": ops.customer_contacts(register, merged),
                        "entries": merged}.items():
        table.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return out_dir
