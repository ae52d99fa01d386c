"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label at the median along a random direction, and
its parts again, until they are small. Vectors near a split go to both sides, and
several trees split differently, so similar ones meet in some leaf. Every pair in a
leaf is compared exactly; a pair that meets in several leaves counts in the first.
Groups too dense to split are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.llm.components import connected_components, local_components
from seedbed.llm.storage import stored

SIMILAR = 0.98
TREES = 4
LEAF_VECTORS = 512
SPILL = 0.03
LEVELS = 48


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return F.expr(f"coalesce({finite} and exists({vector}, x -> x != 0), false)")


def _projected(vectors: DataFrame) -> DataFrame:
    """Positions of each unit vector along the directions of all trees and levels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for vector in batch.column("embedding"):
                x = vector.values.to_numpy(zero_copy_only=False).astype(float)
                x /= np.abs(x).max()
                if len(x) not in directions:
                    made = np.random.default_rng(len(x)).normal(size=(TREES * LEVELS, len(x)))
                    directions[len(x)] = made / np.linalg.norm(made, axis=1, keepdims=True)
                rows.append(directions[len(x)] @ (x / np.linalg.norm(x)))
            flat = pa.array(np.concatenate([np.empty(0), *rows]).astype(np.float32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * TREES * LEVELS, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("part"), lists], ["vec_id", "part", "places"])

    return vectors.select("vec_id", "part", "embedding").mapInArrow(run, "vec_id long, part string, places array<float>")


def leaves(vectors: DataFrame) -> DataFrame:
    """(vec_id, leaf, texts of the leaf as n): the leaves that hold each vector, over all trees."""
    open_nodes = stored(_projected(vectors).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
                        .select("vec_id", F.concat_ws("/", "part", "tree").alias("node"),
                                F.slice("places", F.col("tree") * LEVELS + 1, LEVELS).alias("places")), "nodes")
    done = []
    for level in range(LEVELS + 1):
        place = F.col("places")[min(level, LEVELS - 1)]
        nodes = open_nodes.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(place, [0.25, 0.5, 0.75], 1000).alias("q"))
        # Where half of the vectors lie within the spill, a split would not part them.
        wide = (F.col("n") > LEAF_VECTORS) & (F.col("q")[2] - F.col("q")[0] > 4 * SPILL) & F.lit(level < LEVELS)
        state = stored(open_nodes.join(nodes.select("node", "n", F.col("q")[1].alias("middle"), wide.alias("wide")), "node"), "nodes")
        done.append(state.filter("not wide").select("vec_id", F.xxhash64("node").alias("leaf"), "n"))
        sides = F.array_compact(F.array(F.when(place <= F.col("middle") + SPILL, "l"), F.when(place >= F.col("middle") - SPILL, "r")))
        open_nodes = state.filter("wide")
        if open_nodes.isEmpty():
            break
        open_nodes = open_nodes.withColumn("side", F.explode(sides)).select("vec_id", F.concat("node", "side").alias("node"), "places")
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return stored(out, "leaves")


def _compare(cells: DataFrame) -> DataFrame:
    """Per vector of a cell: how many others it links with here first, and one that it reaches here."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        i, j, leaf = (table.column(c)[0].as_py() for c in ("i", "j", "leaf"))
        vectors = np.array([v.values.to_numpy(zero_copy_only=False) for v in table.column("embedding").combine_chunks()], float)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= SIMILAR
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= block[:, None] != block[None, :]
        labels = local_components(*np.nonzero(np.triu(linked)), len(ids))
        lists = table.column("leaves").combine_chunks()
        owner, other = np.repeat(np.arange(len(ids)), [len(x) for x in lists]), lists.flatten().to_numpy()
        owner, other = owner[other < leaf], other[other < leaf]
        names, column = np.unique(other, return_inverse=True)
        earlier = np.zeros((len(ids), len(names)), np.float32)
        earlier[owner, column] = 1
        counted = linked & (earlier @ earlier.T == 0)
        return pa.table({"a": ids, "b": ids[labels], "links": counted @ copies})

    return cells.groupBy("leaf", "i", "j").applyInArrow(run, "a long, b long, links long")


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Per row: vec_id, n_links, component_id (the smallest vec_id reached by links) and kept (it is its own).

    Vectors of one label and length link at a cosine of `SIMILAR` or more. Rows without
    a label or vec_id, and vectors that are null, zero or not finite, link with nothing.
    Rows that share a vec_id are linked rows of their own in n_links and one in component_id.
    Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    fit = rows.filter(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    fit = fit.withColumn("part", F.concat_ws("/", "label", F.size("embedding")))
    # Equal vectors are one from here on, however many there are.
    distinct = stored(fit.groupBy("part", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    found = leaves(distinct)
    blocks = F.ceil(F.col("n") / LEAF_VECTORS).cast("int")
    placed = found.select("vec_id", "leaf", blocks.alias("blocks"), F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
    cells = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "leaf", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    known = distinct.join(found.groupBy("vec_id").agg(F.collect_set("leaf").alias("leaves")), "vec_id").select("vec_id", "embedding", "copies", "leaves")
    links = stored(_compare(cells.join(known, "vec_id")), "links")
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    classes = (distinct.join(links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links")), "vec_id", "left")
               .join(components, "vec_id", "left")
               .select("part", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("first")))
    out = fit.join(classes, ["part", "embedding"]).select("vec_id", "n_links", F.col("first").alias("component_id"))
    rest = rows.filter(~usable() | F.col("label").isNull() | F.col("vec_id").isNull())
    out = out.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole embeddings table."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
