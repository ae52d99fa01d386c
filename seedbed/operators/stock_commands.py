"""Stock commands of a period, run in order against all stock books.

Staff ask for two things: transfers of a batch between sites, in steps, and
moves of greenhouse stock between stages. Each may be refused, and what is refused leaves
the stock to the next one.

1. Everything that a transfer checks or changes belongs to its batch. So each
   batch's steps are decided by themselves, over both sites: a step that comes too early, twice or
   after a reject changes nothing, and a reject gives back what was taken.
2. What transfers book at greenhouses refuses nothing. It joins the moves of its site, which are
   decided in one walk through the site's stage and bucket stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.folds import Rows, fold_sorted
from seedbed.functions.joins import small
from seedbed.functions.text import fold, fold_eq
from seedbed.operators.greenhouse import BUCKET, STAGES, UNSORTED_STAGES

STEPS = ("command_id bigint, created_at timestamp_ntz, created_by bigint, transfer_id bigint, batch_id bigint, command string, outcome string, "
         "status string, from_location_id bigint, to_location_id bigint, quantity bigint, stage string, received_stage string, "
         "from_change bigint, to_change bigint, to_booked bigint")
SITE_ROWS = ("kind string, command_id bigint, location_id bigint, outcome string, stage string, variety_id bigint, seedling_type_id bigint, "
             "rootstock_type_id bigint, opening bigint, quantity bigint")
# The status that each step needs, and the one it leaves.
FLOW = {"sender_confirm": ("pending_sender", "pending_receiver"), "receiver_confirm": ("pending_receiver", "pending_head"),
        "head_confirm": ("pending_head", "completed")}


def _numbered(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("_place", F.row_number().over(Window.partitionBy("batch_id", "location_id").orderBy("id")))


def counted_stock(inventory: DataFrame) -> DataFrame:
    """The inventory row that transfers use at each site: the one with the lowest id."""
    return _numbered(inventory).where("_place = 1").drop("_place")


def _transfer_step(state: dict, row: dict) -> Rows:
    """Decide one step. `state` has the batch's stock per site, [quantity, stage], and its transfers."""
    stock, transfers = state["stock"], state["transfers"]
    command, number, quantity = row["command"], row["transfer_id"], row["quantity"]
    if command is None:
        if number is None:
            stock[row["location_id"]] = [quantity, row["stage"]]
        else:  # a transfer that an earlier run left
            transfers[number] = {c: row[c] for c in ("status", "to_location_id", "quantity", "stage")} | {"from_location_id": row["location_id"]}
        return []
    transfer = transfers.get(number)
    out = {c: row[c] for c in ("command_id", "created_at", "created_by", "transfer_id", "batch_id", "command")}
    out |= {"outcome": "accepted", "from_change": 0, "to_change": 0, "to_booked": 0}
    if command == "create":
        held = stock.get(row["location_id"])
        refused = ("duplicate" if transfer else "bad_quantity" if not quantity or quantity < 1
                   else "same_site" if row["location_id"] == row["to_location_id"] else "unknown_site_or_batch" if not row["known"]
                   else "no_stock" if held is None else "insufficient_stock" if held[0] < quantity else None)
        if refused is None:
            transfer = transfers[number] = {"status": "pending_sender", "from_location_id": row["location_id"],
                                            "to_location_id": row["to_location_id"], "quantity": quantity, "stage": held[1]}
    elif transfer is None:
        refused = "no_transfer"
    elif command == "reject":
        refused = "already_ended" if transfer["status"] in ("completed", "rejected") else None
        if refused is None:
            if transfer["status"] != "pending_sender":
                out["from_change"] = transfer["quantity"]
                stock[transfer["from_location_id"]][0] += transfer["quantity"]
            if transfer["status"] == "pending_head":
                there = stock[transfer["to_location_id"]]
                out["to_change"], out["to_booked"] = -min(there[0], transfer["quantity"]), -transfer["quantity"]
                there[0] += out["to_change"]
            transfer["status"] = "rejected"
    elif command not in FLOW:
        refused = "unknown_command"
    elif transfer["status"] != FLOW[command][0]:
        refused = "wrong_status"
    else:
        here = stock[transfer["from_location_id"]]
        refused = "insufficient_stock" if command == "sender_confirm" and here[0] < transfer["quantity"] else None
        if refused is None:
            transfer["status"] = FLOW[command][1]
            if command == "sender_confirm":
                out["from_change"] = -transfer["quantity"]
                here[0] -= transfer["quantity"]
            elif command == "receiver_confirm":
                out["to_change"] = out["to_booked"] = transfer["quantity"]
                out["received_stage"] = row["stage"] or transfer["stage"]
                stock[transfer["to_location_id"]] = [stock.get(transfer["to_location_id"], [0])[0] + transfer["quantity"], out["received_stage"]]
    return [out | (transfer or {}) | ({"outcome": refused} if refused else {})]


def transfers_after(steps: DataFrame) -> DataFrame:
    """Each transfer as its last accepted step left it."""
    last = F.struct("batch_id", F.col("from_location_id").alias("location_id"), "to_location_id", "quantity", "stage", "status")
    return (steps.where("outcome = 'accepted'").groupBy("transfer_id").agg(F.max_by(last, F.struct("created_at", "command_id")).alias("last"))
            .select("transfer_id", "last.*"))


def run_transfers(commands: DataFrame, inventory: DataFrame, batches: DataFrame, sites: DataFrame,
                  transfers: DataFrame | None = None) -> DataFrame:
    """Each transfer step with its outcome, the transfer's status after it, and what it changed at the sender and the receiver.

    `transfers` are those that earlier runs left (see `transfers_after`). `from_change` and `to_change` are what the batch stock gained; `to_booked` is the full quantity booked at the receiver's greenhouse.
    """
    steps = commands.where(F.col("command") != "move")
    named = steps.where("command = 'create'").select("transfer_id", "batch_id", "created_at", "id")
    if transfers is not None:
        named = named.unionByName(transfers.select("transfer_id", "batch_id"), allowMissingColumns=True)
    asked = named.groupBy("transfer_id").agg(F.min_by("batch_id", F.struct("created_at", "id")).alias("_batch"))
    names = small(sites.select("id"))
    known = (steps.where("command = 'create'").join(names.withColumnRenamed("id", "location_id"), "location_id", "left_semi")
             .join(names.withColumnRenamed("id", "to_location_id"), "to_location_id", "left_semi")
             .join(batches.select(F.col("id").alias("batch_id")), "batch_id", "left_semi").select("id", F.lit(True).alias("known")))
    steps = (steps.join(asked, "transfer_id", "left").join(known, "id", "left")
             .select(F.coalesce("batch_id", "_batch", -F.col("transfer_id")).alias("batch_id"), F.col("id").alias("command_id"), "created_at",
                     "created_by", "command", "transfer_id", "location_id", "to_location_id", "quantity", F.col("to_stage").alias("stage"), "known"))
    stock = (counted_stock(inventory).join(steps.select("batch_id").distinct(), "batch_id", "left_semi")
             .select("batch_id", "location_id", F.col("quantity_available").alias("quantity"), F.col("current_stage").alias("stage")))
    rows = steps.unionByName(stock, allowMissingColumns=True)
    rows = rows.withColumn("status", F.lit(None).cast("string")) if transfers is None else rows.unionByName(transfers, allowMissingColumns=True)
    return fold_sorted(rows, "batch_id", ["created_at", "command_id"],
                       lambda: {"stock": {}, "transfers": {}}, _transfer_step, STEPS)


def _id(*names: str) -> Column:
    """The first of some ids that is given; none and 0 both mean unknown."""
    return F.coalesce(*[F.nullif(F.col(c), F.lit(0)) for c in names], F.lit(0)).cast("bigint")


def greenhouse_bookings(steps: DataFrame, batches: DataFrame, sites: DataFrame) -> DataFrame:
    """What accepted transfer steps book in greenhouse stages; only the receiver's side names a bucket."""
    kinds = batches.select(F.col("id").alias("batch_id"), *[_id(c).alias(c) for c in BUCKET])
    sides = F.inline(F.array(F.struct(F.lit(0).alias("part"), F.col("from_location_id").alias("location_id"), F.col("from_change").alias("quantity")),
                             F.struct(F.lit(1).alias("part"), F.col("to_location_id").alias("location_id"), F.col("to_booked").alias("quantity"))))
    houses = small(sites.where(fold_eq("type", "greenhouse")).select(F.col("id").alias("location_id")))
    return (steps.where("outcome = 'accepted'").select("command_id", "created_at", "batch_id", fold("stage").alias("from_stage"), sides)
            .where((F.col("quantity") != 0) & F.col("from_stage").isin(STAGES)).join(houses, "location_id", "left_semi")
            .join(kinds, "batch_id", "left").drop("batch_id").withColumn("command", F.when(F.col("part") == 0, "stage").otherwise("bucket")))


def _bucket(stage: str, row: dict) -> tuple:
    ids = [row[c] or 0 for c in BUCKET]
    return (stage, 0, 0, ids[2]) if stage in UNSORTED_STAGES else (stage, *ids)


def _post(state: dict, stage: str, bucket: tuple | None, quantity: int) -> None:
    """Book into a stage, and a bucket of it. Debits stop at 0; what a bucket lacks is taken from the unknown one."""
    totals, buckets = state["stages"], state["buckets"]
    totals[stage] = max(0, totals.get(stage, 0) + quantity)
    if bucket is None:
        return
    left = buckets.get(bucket, 0) + quantity
    buckets[bucket] = max(0, left)
    unknown = (stage, 0, 0, 0)
    if left < 0 and bucket != unknown:
        buckets[unknown] = max(0, buckets.get(unknown, 0) + left)


def _site_step(state: dict, row: dict) -> Rows:
    command, stage, quantity = row["command"], row["from_stage"], row["quantity"] or 0
    if command is None:  # opening stock
        if row["part"] == 0:
            state["stages"][stage] = state["opening"][stage] = quantity
        else:
            state["buckets"][_bucket(stage, row)] = quantity
        return []
    if command != "move":
        _post(state, stage, _bucket(stage, row) if command == "bucket" else None, quantity)
        return []
    failed, lost = row["failed_quantity"] or 0, row["defect_quantity"] or 0
    needed, source = quantity + failed + lost, _bucket(stage, row)
    if stage not in STAGES or row["to_stage"] not in STAGES or stage == row["to_stage"]:
        outcome = "bad_stage"
    elif quantity < 1 or failed < 0 or lost < 0:
        outcome = "bad_quantity"
    elif state["stages"].get(stage, 0) < needed:
        outcome = "insufficient_stage_stock"
    elif any(source[1:]) and state["buckets"].get(source, 0) < needed:
        outcome = "insufficient_bucket_stock"
    else:
        outcome = "accepted"
        _post(state, stage, source, -needed)
        _post(state, stage, source, failed)  # failed grafts go back to where they were
        _post(state, row["to_stage"], _bucket(row["to_stage"], row), quantity)
    return [{"kind": "move", "command_id": row["command_id"], "location_id": row["location_id"], "outcome": outcome, "quantity": quantity}]


def _site_end(site: int, state: dict) -> Rows:
    stages = [{"kind": "stage", "location_id": site, "stage": s, "opening": state["opening"].get(s, 0), "quantity": q} for s, q in state["stages"].items()]
    return stages + [{"kind": "bucket", "location_id": site, "stage": key[0], **dict(zip(BUCKET, key[1:])), "quantity": q}
                     for key, q in state["buckets"].items() if q > 0]


def run_site_commands(moves: DataFrame, bookings: DataFrame, stages: DataFrame, buckets: DataFrame) -> DataFrame:
    """Outcomes of stage moves (kind `move`), and each site's closing stage stock (`stage`, with its opening) and buckets (`bucket`).

    A move needs its quantity with failed and defective grafts in the stage, and in the bucket if it names one.
    """
    asked = moves.select("location_id", "created_at", F.col("id").alias("command_id"), "command", "from_stage", "to_stage", "quantity", "failed_quantity",
                         "defect_quantity", _id("variety_id").alias("variety_id"), _id("seedling_type_id").alias("seedling_type_id"),
                         _id("rootstock_type_id", "from_rootstock_type_id").alias("rootstock_type_id"), F.lit(0).alias("part"))
    opening = (stages.select("location_id", F.col("stage").alias("from_stage"), "quantity", F.lit(0).alias("part"))
               .unionByName(buckets.select("location_id", F.col("stage").alias("from_stage"), *BUCKET, "quantity", F.lit(1).alias("part")),
                            allowMissingColumns=True))
    rows = asked.unionByName(bookings, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    return fold_sorted(rows, "location_id", ["created_at", "command_id", "part"], lambda: {"stages": {}, "opening": {}, "buckets": {}},
                       _site_step, SITE_ROWS, _site_end)


def stage_totals(site_rows: DataFrame) -> DataFrame:
    """Per site and stage with any stock: stage stock before and after, and the sum of its buckets after."""
    def total(kind: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(c))), F.lit(0)).cast("bigint")
    return (site_rows.where("kind != 'move'").groupBy("location_id", "stage")
            .agg(total("stage", "opening").alias("opening"), total("stage", "quantity").alias("closing"), total("bucket", "quantity").alias("bucketed"))
            .where("opening > 0 OR closing > 0 OR bucketed > 0"))


def transfer_postings(steps: DataFrame) -> DataFrame:
    """Batch journal entries of accepted transfer steps; what a reject gives back or takes away is marked so."""
    sides = F.inline(F.array(F.struct(F.col("from_location_id").alias("location_id"), F.col("from_change").alias("change")),
                             F.struct(F.col("to_location_id").alias("location_id"), F.col("to_change").alias("change"))))
    return (steps.where("outcome = 'accepted'").select("command_id", "transfer_id", "batch_id", "command", "from_location_id", "to_location_id", "stage",
                                                       "received_stage", "created_by", "created_at", sides).where("change != 0")
            .withColumn("action_type", F.when(F.col("command") == "reject", "transfer_undone").when(F.col("change") < 0, "transfer_out")
                        .otherwise("transfer_in")))


def inventory_after(inventory: DataFrame, steps: DataFrame) -> DataFrame:
    """Inventory with the transfers' changes; sites that had none of a batch get a row with a null id."""
    changes = (transfer_postings(steps).groupBy("batch_id", "location_id")
               .agg(F.sum("change").alias("_change"), F.max("created_at").alias("_at"),
                    F.max_by("received_stage", F.when(F.col("received_stage").isNotNull(), F.struct("created_at", "command_id"))).alias("_stage")))
    used = counted_stock(inventory).join(changes, ["batch_id", "location_id"], "full").select(
        "id", "batch_id", "location_id", F.coalesce("_stage", "current_stage").alias("current_stage"),
        (F.coalesce("quantity_available", F.lit(0)) + F.coalesce("_change", F.lit(0))).alias("quantity_available"),
        F.coalesce("defect_quantity", F.lit(0)).alias("defect_quantity"), F.coalesce("_at", "last_activity_at").alias("last_activity_at"),
        F.coalesce("created_at", "_at").alias("created_at"), F.coalesce("_at", "updated_at").alias("updated_at"))
    return _numbered(inventory).where("_place > 1").select(used.columns).unionByName(used)
