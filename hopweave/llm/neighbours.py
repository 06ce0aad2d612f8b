"""Nearest neighbour search by inner product: multiprobe LSH generates candidates, which are ranked by exact score.

Buckets are hash-partitioned into cells of a few thousand rows. A query is shuffled once to each cell in which it probes
a bucket, and only its top ``k`` results are returned. Cells skewed by a hot bucket or by many similar queries are
split into tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import (
    distinct,
    to_list_array,
    list_array_to_matrix,
    sizes_to_offsets,
    concat_ranges,
)
from hopweave.llm.multiprobe import MultiprobeIndex, tune_index
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import top_per_group
from hopweave.plans.scratch import materialize, save

ROWS_PER_TILE = 8192
QUERIES_PER_TILE = 4096
VECTORS_PER_CALL = 1024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 3,
    recall: float = 0.97,
    sample_queries: int = 200,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` rows by inner product.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Every row is indexed. The hash parameters and probe
    count are tuned to reach ``recall`` on at most ``sample_queries`` queries, whose exact neighbours are computed in
    one scan. Search cost is estimated on ``sample_rows`` rows. A query whose probes return fewer than ``k`` rows falls
    back to brute-force search.

    Scores are exact in double precision, and ties are broken by the smaller id. A query never matches its own id, and
    duplicate ids are reduced to their best score. Rows are dropped if the id is null, or if the vector is null, zero,
    has a null or non-finite component or does not have the most common dimension. Other columns are ignored.
    """
    space = _SearchSpace(vectors, queries)
    index = space.fit_index(k, tables, recall, sample_queries, sample_rows)
    if index is None:
        return space.exact(space.queries, k)

    num_cells = math.ceil(space.rows * tables / (0.75 * ROWS_PER_TILE))
    entries = _replicate_by_cell(space.vectors, index.buckets, num_cells)
    probes = _replicate_by_cell(space.queries, index.probe_sequence, num_cells)
    results = materialize(_search_buckets(entries, probes, k, tables))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete = save(
        space.queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    return (
        results.join(complete_ids, "query_id", "left_semi").unionByName(
            space.exact(incomplete.frame, k)
        )
        if incomplete.rows
        else results
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force search with the same output schema as ``nearest_neighbours``. Use it to measure recall."""
    space = _SearchSpace(vectors, queries)
    return space.exact(space.queries, k)


class _SearchSpace:
    """The valid ``vectors`` and ``queries``, with the vector count (``rows``) and maximum vector norm (``radius``)."""

    def __init__(self, vectors: DataFrame, queries: DataFrame):
        vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(
            queries
        )
        sq_norm = F.expr(
            "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
        )
        dim_stats = vectors.groupBy(F.size("embedding").alias("length")).agg(
            F.count("*").alias("rows"), F.max(sq_norm)
        )
        dim, self.rows, max_sq_norm = dim_stats.orderBy(
            F.desc("rows"), "length"
        ).first() or (0, 0, 0.0)
        self.radius = math.sqrt(max_sq_norm)
        self.vectors, self.queries = (
            df.filter(F.size("embedding") == dim) for df in (vectors, queries)
        )

    def exact(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact neighbours by partitioning the rows into single-bucket cells and probing every cell."""
        num_cells = max(1, math.ceil(self.rows / (0.75 * ROWS_PER_TILE)))
        bucket = F.expr("array(0L) AS buckets")
        entries = self.vectors.select(
            "*", F.pmod(F.xxhash64("vec_id"), num_cells).alias("cell"), bucket
        )
        probes = queries.select(
            "*", F.expr(f"explode(sequence(0L, {num_cells - 1})) AS cell"), bucket
        )
        return _search_buckets(entries, probes, k, 1)

    def fit_index(
        self, k: int, tables: int, recall: float, sample_queries: int, rows: int
    ) -> MultiprobeIndex | None:
        """Return the tuned index, or None if the sampled queries have no neighbours to tune it on."""
        query_sample = materialize(
            self.queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(
                sample_queries
            )
        )
        ground_truth = self.exact(query_sample, k).select("query_id", "vec_id")
        matches = (
            self.vectors.join(F.broadcast(ground_truth), "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("embedding"))
        )
        matches = matches.toDF("query_id", "vec_id", "embedding").toArrow()
        if not matches.num_rows:
            return None
        query_table = query_sample.toArrow()
        vector_sample = (
            self.vectors.orderBy(F.xxhash64("embedding", "vec_id"))
            .limit(rows)
            .toArrow()
        )
        embeddings = _embedding_matrix(matches)
        query_ids = matches["query_id"].to_numpy()
        neighbours = [
            embeddings[query_ids == query_id]
            for query_id in query_table["vec_id"].to_pylist()
        ]
        return tune_index(
            _embedding_matrix(query_table),
            neighbours,
            _embedding_matrix(vector_sample),
            self.rows,
            self.radius,
            tables,
            recall,
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    valid_df = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return list_array_to_matrix(rows["embedding"]).astype(np.float64)


def _replicate_by_cell(
    rows: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], num_cells: int
) -> DataFrame:
    """Replicate each row once per ``cell`` that contains any of its ``buckets``."""

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_CALL):
                chunk = batch.slice(start, VECTORS_PER_CALL)
                buckets = bucket_fn(_embedding_matrix(chunk))
                row_cell_keys = (
                    np.c_[: len(chunk)] * num_cells + buckets % num_cells
                ).ravel()
                order = np.argsort(row_cell_keys)
                row_cell_keys, counts = np.unique(row_cell_keys, return_counts=True)
                replicas = chunk.take(row_cell_keys // num_cells).append_column(
                    "cell", pa.array(row_cell_keys % num_cells)
                )
                yield replicas.append_column(
                    "buckets",
                    to_list_array(sizes_to_offsets(counts), buckets.ravel()[order]),
                )

    return rows.mapInArrow(
        replicate_batches,
        f"{rows.schema.toNullable().toDDL()}, cell long, buckets array<long>",
    )


def _search_buckets(
    entries: DataFrame, probes: DataFrame, k: int, tables: int
) -> DataFrame:
    """For each query in ``probes``, rank the index ``entries`` in its probed buckets."""
    rows = entries.withColumn("asks", F.lit(False)).unionByName(
        probes.withColumn("asks", F.lit(True))
    )
    block_counts = rows.groupBy("cell").agg(
        F.expr(f"ceil(count_if(NOT asks) / {ROWS_PER_TILE}) AS row_blocks"),
        F.expr(f"ceil(count_if(asks) / {QUERIES_PER_TILE}) AS query_blocks"),
    )
    with_block_counts = lookup(
        rows, block_counts.filter("row_blocks > 0 AND query_blocks > 0"), "cell"
    )
    other_blocks = F.expr(
        "explode(sequence(0, if(asks, row_blocks, query_blocks) - 1))"
    )
    tiled = with_block_counts.withColumn("other", other_blocks).selectExpr(
        *rows.columns,
        "if(asks, other, pmod(hash(vec_id, embedding), row_blocks)) AS row_block",
        "if(asks, pmod(hash(vec_id, embedding), query_blocks), other) AS query_block",
    )

    def rank_tile(tile: pa.Table) -> pa.Table:
        return _rank_tile(tile, k)

    top_k_schema = (
        "query_id long, lane long, best array<struct<loss double, vec_id long>>"
    )
    tile_top_k = tiled.groupBy("cell", "row_block", "query_block").applyInArrow(
        rank_tile, top_k_schema
    )
    # A row appears at most once per hash table, so a lane's top k * tables results contain its top k distinct rows.
    merged = tile_top_k.groupBy("query_id", "lane").agg(
        F.sort_array(F.flatten(F.collect_list("best"))).alias("best")
    )
    scored = merged.select(
        "query_id", F.inline(F.slice("best", 1, k * tables))
    ).groupBy("query_id", "vec_id")
    ranked = top_per_group(
        scored.agg(F.min("loss").alias("loss")), ["query_id"], ["loss", "vec_id"], k
    )
    return ranked.selectExpr(
        "query_id", "int(position) AS rank", "vec_id", "0D - loss AS score"
    )


def _rank_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in a tile by ``loss`` (the negated score). Up to 1024 tiles share a ``lane``."""
    is_query = tile["asks"].to_numpy()
    rows = tile.filter(~is_query)
    queries = tile.filter(is_query) if rows.num_rows else rows
    results = list(_iter_top_k(rows, queries, k)) if queries.num_rows else []
    losses, ids = (
        np.concatenate(column)
        for column in zip((np.empty(0), np.empty(0, np.int64)), *results)
    )
    pairs = pa.StructArray.from_arrays([losses, ids], ["loss", "vec_id"])
    lane = queries["row_block"].to_numpy() << 32 | queries["cell"].to_numpy() >> 10
    top_k = to_list_array(sizes_to_offsets([len(loss) for loss, _ in results]), pairs)
    return pa.table({"query_id": queries["vec_id"], "lane": lane, "best": top_k})


def _iter_top_k(
    rows: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the losses and ids of the top ``k`` rows across its probed buckets."""
    embeddings = _embedding_matrix(rows)
    ids = rows["vec_id"].to_numpy()
    row_buckets = rows["buckets"].combine_chunks()
    order = np.argsort(row_buckets.flatten().to_numpy())
    buckets = row_buckets.flatten().to_numpy()[order]
    row_indices = row_buckets.value_parent_indices().to_numpy()[order]
    shortlist_size = k + len(ids) - len(distinct(ids))
    for query_id, query, probes in zip(
        queries["vec_id"].to_numpy(),
        _embedding_matrix(queries),
        queries["buckets"].to_numpy(),
    ):
        starts = np.searchsorted(buckets, probes)
        candidates = distinct(
            row_indices[
                concat_ranges(
                    starts, np.searchsorted(buckets, probes, "right") - starts
                )
            ]
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        loss = -np.einsum("ij,j->i", embeddings[candidates], query)
        candidate_ids = ids[candidates]
        if len(loss) > shortlist_size:
            in_shortlist = (
                loss <= np.partition(loss, shortlist_size - 1)[shortlist_size - 1]
            )
            loss = loss[in_shortlist]
            candidate_ids = candidate_ids[in_shortlist]
        ranking = np.lexsort((candidate_ids, loss))
        top_k = ranking[
            np.sort(np.unique(candidate_ids[ranking], return_index=True)[1])[:k]
        ]
        yield loss[top_k], candidate_ids[top_k]
