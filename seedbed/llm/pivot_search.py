"""Exact search for the largest inner products, with a table of distances to pivots.

The distances of a query q and a row x to a pivot differ by |q - x| at most. The
largest difference over many pivots is thus a lower bound of |q - x|, and gives an
upper bound of their product, (|q|^2 + |x|^2 - |q - x|^2) / 2. Rows are evaluated in
order of this bound, until it falls below the k-th best product found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbed.llm.similar_vectors import usable
from seedbed.llm.storage import stored

PIVOTS = 32
SAMPLED_ROWS = 1024
CELL_ROWS = 8192
CELL_QUERIES = 2048
STEP = 256


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sampled_rows: int = SAMPLED_ROWS) -> dict[int, np.ndarray]:
    """For each length of vectors, pivots that lie far apart, from a sample of `sampled_rows` rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(sampled_rows).select("vector").collect()
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row.vector), []).append(row.vector)
    out = {}
    for length, sample in by_length.items():
        sample = np.array(sample, float)
        chosen, nearest = [0], np.linalg.norm(sample - sample[0], axis=1)
        while len(chosen) < min(pivots, len(sample)):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        out[length] = sample[chosen]
    return out


def pivot_table(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """The vectors with their distances to the pivots of their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy().astype(float)
                rows.append(np.linalg.norm(pivots[len(x)] - x, axis=1) if len(x) in pivots else np.zeros(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names, "distances"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<long>, distances array<double>")


def best_products(query: np.ndarray, near: np.ndarray, rows: np.ndarray, squares: np.ndarray, table: np.ndarray, ids: np.ndarray,
                  own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the k best rows but those with the id `own`.

    `squares` are the rows' squared lengths; `near` and `table` are distances to the pivots.
    """
    apart = np.abs(table - near).max(axis=1)
    most = ((query ** 2).sum() + squares - apart ** 2) / 2 + 1e-3
    order = np.argsort(-most, kind="stable")
    order = order[ids[order] != own]
    found, scores = np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(order), STEP):
        if len(scores) == k and most[order[start]] < scores[-1]:
            break
        part = order[start:start + STEP]
        found, scores = np.append(found, ids[part]), np.append(scores, rows[part] @ query)
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
    return found, scores


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Per query: its k rows of `vectors` with the largest inner product, as query_id, rank, vec_id and score.

    Both inputs have vec_id and vector, an array of integers. A row with the query's own
    vec_id is no candidate. Ties go to the smaller vec_id; there are fewer rows where
    there are fewer candidates. Vectors of another length, null ones and those without
    vec_id take no part. Queries and rows meet in cells of bounded size.
    """
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).filter("vec_id is not null and size(vector) > 0")
                        for df in (vectors, queries))
    pivots = choose_pivots(vectors)
    table, asked = stored(pivot_table(vectors, pivots), "pivots"), stored(pivot_table(queries, pivots), "queries")
    row_groups, query_groups = max(1, -(-table.count() // CELL_ROWS)), max(1, -(-asked.count() // CELL_QUERIES))

    def run(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids = cell.column("vec_id").to_numpy()
        data, distances = (cell.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
                           for c in ("vector", "distances"))
        rows, table, row_ids = data[~asks], distances[~asks], ids[~asks]
        squares = (rows ** 2).sum(axis=1)
        out = []
        for q in np.flatnonzero(asks):
            found, scores = best_products(data[q], distances[q], rows, squares, table, row_ids, ids[q], k)
            out.append((np.full(len(found), ids[q]), found, scores.astype(np.int64)))
        columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def cells(df: DataFrame, asks: bool) -> DataFrame:
        own, n, other, m = ("q", query_groups, "r", row_groups) if asks else ("r", row_groups, "q", query_groups)
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>")))
                .select("q", "r", F.size("vector").alias("length"), F.lit(asks).alias("asks"), "vec_id", "vector", "distances"))

    best = cells(table, False).union(cells(asked, True)).groupBy("q", "r", "length").applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in 256ths."""
    rows = (spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(usable() | F.expr("forall(embedding, x -> x = 0)"))
            .select("vec_id", F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as bigint))").alias("vector")))
    return search(rows.filter("vec_id % 50 = 0"), rows)
