"""Fixity audit of WARC archives with Merkle trees over byte offsets.

A tree's leaves are the digests of an archive's records. Each node above holds the
digest of what lies in one range of offsets, and ranges grow sixteenfold a level
up to the whole archive. Two replicas are compared from the roots down; only below
nodes that differ does the audit go on, until it names the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.llm.storage import stored

ARCHIVE_PAGES = 1000
RANGE_BITS = (16, 20, 24, 62)  # from 64 KiB to the whole archive
KEYS = ["archive", "range"]


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as WARC resource records: archive, offset and record.

    A null html is an empty body and a null url an empty address. Pages without a
    page_id have no place in an archive and are left out; pages that share one follow
    each other in order of url and html.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.format_string("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: %s\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n",
                           F.coalesce("url", F.lit("")), F.col("page_id").cast("long"), F.octet_length(body))
    records = (pages.filter("page_id is not null")
               .select(F.floor(F.col("page_id") / ARCHIVE_PAGES).alias("archive"), "page_id", "url",
                       F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record")))
    before = "coalesce(sum(octet_length(record)) over (partition by archive order by page_id, url, record rows between unbounded preceding and 1 preceding), 0)"
    return records.select("archive", F.expr(before).alias("offset"), "record")


def fixity_tree(records: DataFrame) -> DataFrame:
    """All nodes of each archive's tree: archive, level (0 for records), range and digest."""
    level = stored(records.select("archive", F.lit(0).alias("level"), F.col("offset").alias("range"), F.sha2("record", 256).alias("digest")), "fixity")
    tree, bits = level, 0
    for number, upto in enumerate(RANGE_BITS, 1):
        children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("range", "digest"))), lambda c: F.concat_ws(":", c["range"], c["digest"])), " ")
        level = (level.withColumn("parent", F.shiftright("range", upto - bits)).groupBy("archive", "parent").agg(F.sha2(children, 256).alias("digest"))
                 .select("archive", F.lit(number).alias("level"), F.col("parent").alias("range"), "digest"))
        tree, bits = tree.union(level), upto
    return stored(tree, "fixity")


def differing_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas differ: archive, offset, and found: changed, missing or added in the replica.

    Equal replicas and empty ones give no rows.
    """
    below = None
    for level in range(len(RANGE_BITS), -1, -1):
        sides = [t.filter(F.col("level") == level).select(*KEYS, F.col("digest").alias(name)) for t, name in ((tree, "ours"), (replica, "theirs"))]
        if below is not None:
            step = RANGE_BITS[level] - (RANGE_BITS[level - 1] if level else 0)
            parents = small(below.select("archive", F.col("range").alias("parent")))
            sides = [s.withColumn("parent", F.shiftright("range", step)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for s in sides]
        below = stored(sides[0].join(sides[1], KEYS, "full").filter("not (ours <=> theirs)"), "differing")
    found = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return below.select("archive", F.col("range").alias("offset"), found.alias("found"))
