"""Greenhouse stock books replayed from the stage journal.

Each journal row moves `quantity` out of `from_stage` and into `to_stage` at
its site. Two books are kept: stage stock per (site, stage), and bucket stock
per (site, stage, variety, type, rootstock). Only the four growth stages hold
stock; `defect` and `sold` are sinks and a NULL stage is outside the
greenhouse. Balances are floored at zero at every posting, which
`seedbed.functions.ledger` evaluates as a chunked parallel scan, so the
greenhouse that holds a third of the journal is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.ledger import floored_rows_and_totals, floored_totals, hour_chunk
from seedbed.functions.text import fold_eq

# Stages that hold greenhouse stock, in growth order.
STAGES = ["cassette", "grafting", "grafted", "ready"]
# Stages whose stock is not told apart by variety and type.
UNSORTED_STAGES = ["cassette", "grafting"]
ORDER = ["created_at", "id", "seq"]
BUCKET = ["variety_id", "seedling_type_id", "rootstock_type_id"]


def postings(journal: DataFrame) -> DataFrame:
    """One posting per stock-holding side of each journal row: the debit (seq 0), then the credit (seq 1).

    Bucket ids follow the bucket-key rule: NULL ids are 0, and in `cassette`
    and `grafting` variety and type are 0. A debit names the rootstock it
    left from (`from_rootstock_type_id`, else `rootstock_type_id`).
    """
    def side(stage: str, sign: int, seq: int, rootstock: Column) -> Column:
        unsorted = F.col(stage).isin(UNSORTED_STAGES)
        return F.struct(
            F.col(stage).alias("stage"), F.lit(seq).alias("seq"),
            (F.col("quantity") * F.lit(sign)).alias("delta"),
            F.when(unsorted, F.lit(0)).otherwise(F.coalesce("variety_id", F.lit(0))).cast("bigint")
            .alias("variety_id"),
            F.when(unsorted, F.lit(0)).otherwise(F.coalesce("seedling_type_id", F.lit(0))).cast("bigint")
            .alias("seedling_type_id"),
            rootstock.cast("bigint").alias("rootstock_type_id"))

    debit = side("from_stage", -1, 0, F.coalesce("from_rootstock_type_id", "rootstock_type_id", F.lit(0)))
    credit = side("to_stage", 1, 1, F.coalesce("rootstock_type_id", F.lit(0)))
    return (journal.select("id", "location_id", "created_at", F.inline(F.array(debit, credit)))
            .where(F.col("stage").isin(STAGES)))


def stage_balances(journal: DataFrame, chunk=None) -> DataFrame:
    """Final stage stock per (site, stage) with its posting count and last posting time."""
    return stage_replay(postings(journal), chunk)


def stage_replay(p: DataFrame, chunk=None) -> DataFrame:
    """Final stage stock per (site, stage) from postings."""
    chunk = hour_chunk("created_at") if chunk is None else chunk
    balance = floored_totals(p, ["location_id", "stage"], ORDER, "delta", chunk)
    stats = p.groupBy("location_id", "stage").agg(F.count(F.lit(1)).alias("postings"),
                                                  F.max("created_at").alias("last_at"))
    return (balance.join(stats, ["location_id", "stage"])
            .select("location_id", "stage", F.col("balance").alias("quantity"), "postings", "last_at"))


def _named(df: DataFrame) -> Column:
    return ~((df.variety_id == 0) & (df.seedling_type_id == 0) & (df.rootstock_type_id == 0))


def bucket_balances(journal: DataFrame, chunk=None) -> DataFrame:
    """Final balance of every bucket that saw a posting (zero balances included).

    Named buckets are replayed first; the part of a debit a named bucket could
    not cover becomes a debit of the site and stage's unknown bucket (0,0,0)
    at the same point of the order, and the unknown bucket is replayed with
    those debits and its own postings.
    """
    return bucket_replay(postings(journal), chunk)


def bucket_replay(p: DataFrame, chunk=None) -> DataFrame:
    """Final bucket balances from postings (location_id, stage, bucket ids, created_at, id, seq, delta)."""
    chunk = hour_chunk("created_at") if chunk is None else chunk
    named = p.where(_named(p))
    replayed, totals = floored_rows_and_totals(named, ["location_id", "stage", *BUCKET], ORDER, "delta", chunk)
    named_final = totals.withColumnRenamed("balance", "quantity")
    spill = (replayed.where(F.col("loss") > 0)
             .select("location_id", "stage", "created_at", "id", "seq", (-F.col("loss")).alias("delta")))
    unknown_postings = (p.where(~_named(p))
                        .select("location_id", "stage", "created_at", "id", "seq", "delta")
                        .unionByName(spill))
    unknown = (floored_totals(unknown_postings, ["location_id", "stage"], ORDER, "delta", chunk)
               .select("location_id", "stage", *[F.lit(0).cast("bigint").alias(c) for c in BUCKET],
                       F.col("balance").alias("quantity")))
    return named_final.unionByName(unknown)


def opening_postings(buckets: DataFrame, at) -> DataFrame:
    """Bucket balances as credit postings just before `at` (ids below every journal id)."""
    return buckets.select("location_id", "stage", *BUCKET,
                          (F.lit(at).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")).alias("created_at"),
                          F.lit(-1).cast("bigint").alias("id"), F.lit(0).alias("seq"),
                          F.col("quantity").alias("delta"))


def adjust_buckets(opening: DataFrame, deltas: DataFrame, at) -> DataFrame:
    """Apply postings (credits add; debits take the bucket, then the unknown bucket, floored at 0)
    to opening bucket balances dated just before `at`; positive buckets result."""
    p = opening_postings(opening, at).unionByName(deltas.select(*opening_postings(opening, at).columns))
    return bucket_replay(p).where(F.col("quantity") > 0)


def reversal_rows(journal: DataFrame, log_ids: DataFrame, at, first_id: int) -> DataFrame:
    """Journal rows undoing chosen entries at `at`: the to-stage is debited and the from-stage
    credited, in both books, from and to the buckets the entry used."""
    chosen = journal.join(log_ids.select(F.col("id").alias("_rid")), journal.id == F.col("_rid"), "left_semi")
    return chosen.select(
        (F.lit(first_id) + F.col("id")).alias("id"), "location_id", F.to_date(F.lit(at)).alias("action_date"),
        F.col("to_stage").alias("from_stage"), F.col("from_stage").alias("to_stage"), "quantity",
        F.concat(F.lit("reversal of "), F.col("id").cast("string")).alias("notes"), F.lit(None).cast("string")
        .alias("image_paths"), "created_by", "source_transfer_id", F.lit(at).cast("timestamp_ntz").alias("created_at"),
        "seedling_type_id", "variety_id",
        F.coalesce("from_rootstock_type_id", "rootstock_type_id").alias("rootstock_type_id"),
        F.lit("correction").alias("action_type"), "variety_quantity",
        F.col("rootstock_type_id").alias("from_rootstock_type_id"))


def bucket_stock(journal: DataFrame, chunk=None) -> DataFrame:
    """Buckets with a positive final balance."""
    return bucket_balances(journal, chunk).where(F.col("quantity") > 0)


def reconcile_stock(stage: DataFrame, buckets: DataFrame) -> DataFrame:
    """Set each stage's unknown bucket to stage stock minus its named buckets.

    `stage` has (location_id, stage, quantity); `buckets` the bucket rows.
    One row per (site, stage) found in either; `warning` is how far the named
    buckets exceed the stage stock.
    """
    named = (buckets.where(_named(buckets)).groupBy("location_id", "stage")
             .agg(F.sum("quantity").alias("named")))
    keys = (stage.select("location_id", "stage")
            .unionByName(buckets.select("location_id", "stage")).distinct())
    s = stage.select("location_id", "stage", F.col("quantity").alias("stage_qty"))
    out = (keys.join(s, ["location_id", "stage"], "left").join(named, ["location_id", "stage"], "left")
           .select("location_id", "stage",
                   F.coalesce("stage_qty", F.lit(0)).cast("bigint").alias("stage_qty"),
                   F.coalesce("named", F.lit(0)).cast("bigint").alias("named")))
    return (out.withColumn("unknown", F.greatest(F.lit(0), F.col("stage_qty") - F.col("named")).cast("bigint"))
            .withColumn("warning", F.greatest(F.lit(0), F.col("named") - F.col("stage_qty")).cast("bigint")))


def corrected_buckets(buckets: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Bucket snapshot with every unknown bucket replaced by the reconciled value."""
    unknown = reconciled.where(F.col("unknown") > 0).select(
        "location_id", "stage", *[F.lit(0).cast("bigint").alias(c) for c in BUCKET],
        F.col("unknown").alias("quantity"))
    return buckets.where(_named(buckets)).select("location_id", "stage", *BUCKET, "quantity").unionByName(unknown)


def stage_matrix(sites: DataFrame, journal: DataFrame, stage: DataFrame | None = None) -> DataFrame:
    """Per active greenhouse: stock in each of the four stages, their total and journal losses."""
    stage = stage_balances(journal) if stage is None else stage
    houses = small(sites.where(fold_eq("status", "active") & fold_eq("type", "greenhouse"))
                   .select("id", "name"))
    wide = (stage.groupBy("location_id").pivot("stage", STAGES).agg(F.sum("quantity"))
            .withColumnRenamed("location_id", "id"))
    losses = (journal.where((F.col("action_type") == "defect") | (F.col("to_stage") == "defect"))
              .groupBy(F.col("location_id").alias("id")).agg(F.sum("quantity").alias("losses")))
    out = houses.join(wide, "id", "left").join(losses, "id", "left")
    filled = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STAGES]
    out = out.select("id", "name", *filled, F.coalesce("losses", F.lit(0)).cast("bigint").alias("losses"))
    return out.select("id", "name", *STAGES, sum((F.col(s) for s in STAGES[1:]), F.col(STAGES[0]))
                      .alias("total"), "losses")


def _latest_per_site(df: DataFrame, k: int) -> DataFrame:
    """Ranks 1..k per site, newest first. The rank filter becomes a per-partition
    group limit ahead of the shuffle, so a busy site sends at most k rows per task."""
    w = Window.partitionBy("location_id").orderBy(F.desc("created_at"), F.desc("id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def stage_journal(journal: DataFrame, staff: DataFrame, k: int = 50) -> DataFrame:
    """Latest k journal entries per site, without defects and corrections, with the author's name."""
    rows = journal.where(F.col("action_type").isNull()
                         | ~F.col("action_type").isin("defect", "correction"))
    authors = small(staff.select(F.col("id").alias("created_by"), F.col("full_name").alias("author")))
    return (_latest_per_site(rows, k).join(authors, "created_by", "left")
            .select("location_id", "rank", "id", "action_date", "action_type", "from_stage", "to_stage",
                    "quantity", "author"))


def defect_journal(journal: DataFrame, k: int = 100) -> DataFrame:
    """Latest k defect entries per site."""
    rows = journal.where((F.col("action_type") == "defect") | (F.col("to_stage") == "defect"))
    return _latest_per_site(rows, k).select("location_id", "rank", "id", "action_date", "from_stage",
                                            "quantity", "variety_id")


STAGE_JOURNAL_SQL = """
SELECT * FROM (
  SELECT g.location_id, row_number() OVER (PARTITION BY g.location_id ORDER BY g.created_at DESC, g.id DESC)::INTEGER
           AS rank, g.id, g.action_date, g.action_type, g.from_stage, g.to_stage, g.quantity, u.full_name AS author
  FROM greenhouse_stage_log g LEFT JOIN staff u ON u.id = g.created_by
  WHERE g.action_type IS NULL OR g.action_type NOT IN ('defect', 'correction'))
WHERE rank <= 50
"""

DEFECT_JOURNAL_SQL = """
SELECT * FROM (
  SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY created_at DESC, id DESC)::INTEGER AS rank,
         id, action_date, from_stage, quantity, variety_id
  FROM greenhouse_stage_log WHERE action_type = 'defect' OR to_stage = 'defect')
WHERE rank <= 100
"""

# Stage stock by a recursive replay: the floored balance, posting by posting.
STAGE_BALANCES_SQL = """
WITH RECURSIVE p AS (
  SELECT location_id, from_stage AS stage, created_at, id, 0 AS seq, -quantity AS delta
  FROM greenhouse_stage_log WHERE from_stage IN ('cassette', 'grafting', 'grafted', 'ready')
  UNION ALL
  SELECT location_id, to_stage, created_at, id, 1, quantity
  FROM greenhouse_stage_log WHERE to_stage IN ('cassette', 'grafting', 'grafted', 'ready')),
n AS (SELECT *, row_number() OVER (PARTITION BY location_id, stage ORDER BY created_at, id, seq) AS rn FROM p),
r AS (
  SELECT location_id, stage, rn, greatest(0, delta)::BIGINT AS q FROM n WHERE rn = 1
  UNION ALL
  SELECT n.location_id, n.stage, n.rn, greatest(0, r.q + n.delta)::BIGINT
  FROM r JOIN n ON n.location_id = r.location_id AND n.stage = r.stage AND n.rn = r.rn + 1)
SELECT s.location_id, s.stage, r.q AS quantity, s.postings, s.last_at
FROM (SELECT location_id, stage, count(*) AS postings, max(created_at) AS last_at, max(rn) AS last_rn
      FROM n GROUP BY ALL) s
JOIN r ON r.location_id = s.location_id AND r.stage = s.stage AND r.rn = s.last_rn
"""

STAGE_MATRIX_SQL = f"""
WITH sb AS ({STAGE_BALANCES_SQL}),
l AS (SELECT location_id, sum(quantity) AS losses FROM greenhouse_stage_log
      WHERE action_type = 'defect' OR to_stage = 'defect' GROUP BY location_id)
SELECT s.id, s.name,
       coalesce(sum(sb.quantity) FILTER (WHERE sb.stage = 'cassette'), 0)::BIGINT AS cassette,
       coalesce(sum(sb.quantity) FILTER (WHERE sb.stage = 'grafting'), 0)::BIGINT AS grafting,
       coalesce(sum(sb.quantity) FILTER (WHERE sb.stage = 'grafted'), 0)::BIGINT AS grafted,
       coalesce(sum(sb.quantity) FILTER (WHERE sb.stage = 'ready'), 0)::BIGINT AS ready,
       coalesce(sum(sb.quantity), 0)::BIGINT AS total,
       coalesce(any_value(l.losses), 0)::BIGINT AS losses
FROM sites s LEFT JOIN sb ON sb.location_id = s.id LEFT JOIN l ON l.location_id = s.id
WHERE lower(rtrim(s.status)) = 'active' AND lower(rtrim(s.type)) = 'greenhouse'
GROUP BY s.id, s.name
"""


def receipt_rows(commands: DataFrame, first_id: int) -> DataFrame:
    """Journal rows for stage-stock receipts: into `cassette` (its unknown bucket unless a rootstock
    is named), no from-stage. `commands` has seq, location_id, quantity, rootstock_type_id, actor, ts."""
    return commands.select(
        (F.lit(first_id) + F.col("seq")).alias("id"), "location_id", F.to_date("ts").alias("action_date"),
        F.lit(None).cast("string").alias("from_stage"), F.lit("cassette").alias("to_stage"), "quantity",
        F.lit(None).cast("string").alias("notes"), F.lit(None).cast("string").alias("image_paths"),
        F.col("actor").alias("created_by"), F.lit(None).cast("bigint").alias("source_transfer_id"),
        F.col("ts").alias("created_at"), F.lit(None).cast("bigint").alias("seedling_type_id"),
        F.lit(None).cast("bigint").alias("variety_id"), F.col("rootstock_type_id").cast("bigint"),
        F.lit("receive").alias("action_type"), F.lit(None).cast("bigint").alias("variety_quantity"),
        F.lit(None).cast("bigint").alias("from_rootstock_type_id"))
