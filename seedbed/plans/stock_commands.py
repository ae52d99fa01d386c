"""Runs of stock commands: `(spark, data_dir) -> DataFrame`, and the run that publishes the closing state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.operators import greenhouse as gh
from seedbed.operators import stock_commands as ops
from seedbed.session import materialize
from seedbed.sources.tables import load_tables, path_exists


def batch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of every transfer with its outcome and stock changes."""
    t = load_tables(spark, data_dir)
    return ops.run_transfers(t.stock_commands, t.seedling_inventory, t.seedling_batches, t.sites)


def _site_rows(t, commands: DataFrame, steps: DataFrame, stages: DataFrame, buckets: DataFrame) -> DataFrame:
    return ops.run_site_commands(commands.where("command = 'move'"), ops.greenhouse_bookings(steps, t.seedling_batches, t.sites), stages, buckets)


def move_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage move with its outcome, beside the closing stage and bucket stock; transfers are left out."""
    t = load_tables(spark, data_dir)
    journal = t.greenhouse_stage_log
    moves = t.stock_commands.where("command = 'move'")
    nothing = ops.run_transfers(moves, t.seedling_inventory, t.seedling_batches, t.sites)
    return _site_rows(t, moves, nothing, gh.stage_balances(journal), gh.bucket_stock(journal))


def run_stock_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage stock before and after all stock commands, with the sum of its buckets."""
    t = load_tables(spark, data_dir)
    journal = t.greenhouse_stage_log
    return ops.stage_totals(_site_rows(t, t.stock_commands, batch_transfers(spark, data_dir), gh.stage_balances(journal), gh.bucket_stock(journal)))


def publish_stock_commands(spark: SparkSession, data_dir: str, state_dir: str) -> str:
    """Apply the stock commands that no earlier run has decided, and write the closing state as the next run under `state_dir`.

    A run holds the tables transfers, inventory, stages, buckets, steps (of transfers), moves and postings. It opens with the state
    of the last finished run, or the nursery's tables. `finished` is written last, so a run that broke off is done again.
    """
    t = load_tables(spark, data_dir)
    n = 0
    while path_exists(spark, os.path.join(state_dir, f"run={n}", "finished")):
        n += 1

    def earlier(table: str, of: int) -> DataFrame:
        return spark.read.parquet(os.path.join(state_dir, f"run={of}", table))

    commands, inventory = t.stock_commands, t.seedling_inventory
    for done in range(n):
        decided = earlier("steps", done).select("command_id").union(earlier("moves", done).select("command_id"))
        commands = commands.join(decided.withColumnRenamed("command_id", "id"), "id", "left_anti")
    if n:
        inventory, stages, buckets = (earlier(table, n - 1) for table in ("inventory", "stages", "buckets"))
    else:
        stages, buckets = gh.stage_balances(t.greenhouse_stage_log), gh.bucket_stock(t.greenhouse_stage_log)
    transfers = earlier("transfers", n - 1) if n else None
    steps = materialize(ops.run_transfers(commands, inventory, t.seedling_batches, t.sites, transfers), "transfer-steps")
    rows = materialize(_site_rows(t, commands, steps, stages, buckets), "site-rows")
    settled = ops.transfers_after(steps)
    if n:  # those that this run did not touch stay as they are
        settled = settled.unionByName(transfers.join(settled, "transfer_id", "left_anti"))
    tables = {"transfers": settled, "inventory": ops.inventory_after(inventory, steps), "steps": steps, "postings": ops.transfer_postings(steps),
              "stages": rows.where("kind = 'stage'").select("location_id", "stage", "quantity"),
              "buckets": rows.where("kind = 'bucket'").select("location_id", "stage", *gh.BUCKET, "quantity"),
              "moves": rows.where("kind = 'move'").select("command_id", "location_id", "outcome", "quantity")}
    for name, table in (tables | {"finished": rows.select(F.count("*").alias("rows"))}).items():
        table.write.mode("overwrite").parquet(os.path.join(state_dir, f"run={n}", name))
    return os.path.join(state_dir, f"run={n}")
