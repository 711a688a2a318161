"""Approximate nearest neighbours by largest inner product, over a neighbour graph.

NN-descent builds the graph: a vector's neighbours are likely neighbours of each other, so every round Spark joins each vector's
neighbours and those that name it, compares them within the group, and keeps the best for each. Queries then walk
the graph greedily: the best vectors found so far are expanded to their neighbours until none of them is new.
Vectors of very different length lie in separate bands, each with a graph of its own, and every query walks all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .frames import checkpointed


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, vector)``, the vectors as doubles. Left out are null ids, vectors that are null, zero or hold null or non-finite
    numbers, and those of another length than most."""
    found = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    length = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (length["n"] if length else 0))


def _parts(x: np.ndarray, size: int, seed: int) -> Iterator[np.ndarray]:
    """Rows of ``x`` in parts of at most ``size``, halved by random planes that depend on ``seed``."""
    rng = np.random.default_rng(seed) if len(x) > size else None
    parts = [np.arange(len(x))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            yield part
        else:
            order = part[np.argsort(x[part] @ rng.normal(size=x.shape[1]).astype(np.float32), kind="stable")]
            parts += [order[:len(part) // 2], order[len(part) // 2:]]


def _best(group: int, member: np.ndarray, x: np.ndarray, keep: int, size: int) -> Iterator[pa.RecordBatch]:
    """For each member of a group its most similar others. Groups above ``size`` are split by further planes, other ones in each group."""
    x = x.astype(np.float32)
    for rows in _parts(x, size, int(group) % (1 << 63)):
        ids, part = member[rows], x[rows]
        if len(ids) < 2:
            continue
        near = part @ part.T
        np.fill_diagonal(near, -np.inf)
        k = min(keep, len(ids) - 1)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        yield pa.record_batch([pa.array(np.repeat(ids, k)), pa.array(ids[best.ravel()]), pa.array(np.take_along_axis(near, best, 1).ravel())], ["node", "near", "score"])


def _compared(keep: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            now = [np.asarray(batch.column(0)), np.asarray(batch.column(1)), np.array([np.frombuffer(v.as_buffer(), np.float16) for v in batch.column(2)])]
            if held is not None:
                now = [np.concatenate(p) for p in zip(held, now)]
            cuts = [0, *np.flatnonzero(np.diff(now[0])) + 1]
            for a, b in zip(cuts, cuts[1:]):
                yield from _best(now[0][a], now[1][a:b], now[2][a:b], keep, size)
            held = [p[cuts[-1]:] for p in now]
        if held is not None:
            yield from _best(held[0][0], held[1], held[2], keep, size)

    return run


def _top(links: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """The ``k`` best of each ``key``, each once; ranks are cut before the shuffle as well."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), other)
    return links.groupBy(key, other).agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def neighbour_graph(nodes: DataFrame, degree: int = 32, tables: int = 6, rounds: int = 2, leaf: int = 400, seed: int = 9) -> DataFrame:
    """``(node, near, score)``: about the ``degree`` nearest of every node of ``(node, band, code)`` in its band, where codes are
    float16 vectors of equal length. The first neighbours come from groups on the same side of random planes; the last component of
    the codes, which only makes up for length, has no part in that."""
    bits = {row["band"]: int(np.log2(max(1, row["count"] / leaf))) for row in nodes.groupBy("band").count().collect()}
    most, number = max(bits.values(), default=0), {band: i for i, band in enumerate(sorted(bits))}
    first = nodes.select("code").first()
    planes = np.random.default_rng(seed).normal(size=(len(first["code"]) // 2 - 1 if first else 1, tables, most))

    @F.arrow_udf("array<long>")
    def sides(codes: pa.Array, bands: pa.Array) -> pa.Array:
        x = np.array([np.frombuffer(v.as_buffer(), np.float16) for v in codes], np.float32)
        side = (np.einsum("nd,dtb->ntb", x[:, :-1], planes) > 0) @ (1 << np.arange(most)) if most and len(x) else np.zeros((len(x), tables), int)
        return pa.array([[((number[band] << most) + int(s) % (1 << bits[band])) * tables + t for t, s in enumerate(row)]
                         for row, band in zip(side, bands.to_pylist())], pa.list_(pa.int64()))

    def compare(groups: DataFrame, keep: int, size: int) -> DataFrame:
        return (groups.repartition("group").sortWithinPartitions("group", F.xxhash64("member"))
                .mapInArrow(_compared(keep, size), "node long, near long, score float"))

    graph = checkpointed(_top(compare(nodes.select(F.explode(sides("code", "band")).alias("group"), F.col("node").alias("member"), "code"), degree, 2 * leaf), "node", "near", degree))
    for _ in range(rounds):
        links = graph.select(F.col("node").alias("group"), F.col("near").alias("member")).unionByName(graph.select(F.col("near").alias("group"), F.col("node").alias("member"))).distinct()
        found = compare(links.join(nodes, F.col("member") == F.col("node")).select("group", "member", "code"), 8, 128)
        graph = checkpointed(_top(graph.unionByName(found), "node", "near", degree))
    return graph


@F.arrow_udf(FloatType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.array([np.frombuffer(v.as_buffer(), np.float16) for v in c], np.float32) for c in (a, b))
    return pa.array((x * y).sum(1) if len(x) else np.zeros(0, np.float32), pa.float32())


@F.arrow_udf(DoubleType())
def _product(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.asarray(c.flatten()).reshape(len(c), -1) for c in (a, b))
    return pa.array((x * y).sum(1) if len(x) else np.zeros(0))


def _rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with the largest component brought to one, so that no square overflows, and what that component was."""
    x = np.asarray(vectors.flatten()).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
    largest = np.abs(x).max(1, keepdims=True)
    return x / largest, largest[:, 0]


def _directions(vectors: pa.Array) -> np.ndarray:
    x, _ = _rows(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@F.arrow_udf(DoubleType())
def _log_length(vectors: pa.Array) -> pa.Array:
    """Binary logarithms of the lengths of vectors."""
    x, largest = _rows(vectors)
    return pa.array(np.log2(np.linalg.norm(x, axis=1)) + np.log2(largest))


def _packed(x: np.ndarray, more: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.concatenate([x, more], 1).astype(np.float16)], pa.binary())


def search(graph: DataFrame, nodes: DataFrame, codes: DataFrame, beam: int = 200, width: int = 64, rounds: int = 8) -> DataFrame:
    """``(query, node, score)``: up to ``beam`` nodes of each band near each ``query_code`` of ``codes``. In its own band a query starts from the node ``query``, in
    others from about ``beam`` nodes chosen by a hash, or all if there are no more. Each round expands the ``width`` best nodes not yet expanded."""
    both = graph.select("node", "near").unionByName(graph.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct()
    both = checkpointed(both)
    state = codes.select("query", "band", F.col("query").alias("node"), F.lit(np.inf).cast("float").alias("score"), F.lit(False).alias("expanded"))
    bands = checkpointed(nodes.groupBy("band").count())
    if bands.count() > 1:
        chosen = nodes.join(F.broadcast(bands), "band").where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) * F.col("count") <= beam * 1_000_003)
        starts = chosen.join(codes.withColumnRenamed("band", "own"), F.col("band") != F.col("own"))
        state = checkpointed(state.unionByName(starts.select("query", "band", "node", _similarity("code", "query_code").alias("score"), F.lit(False).alias("expanded"))))
    codes = codes.select("query", "query_code")
    for _ in range(rounds):
        turn = F.row_number().over(Window.partitionBy("query", "band", "expanded").orderBy(F.desc("score"), "node"))
        state = state.withColumn("now", ~F.col("expanded") & (turn <= width))
        fresh = (state.where("now").join(both, "node").select("query", "band", F.col("near").alias("node")).distinct()
                 .join(state.select("query", "node"), ["query", "node"], "left_anti"))
        scored = (fresh.join(nodes.select("node", "code"), "node").join(codes, "query").select("query", "band", "node", _similarity("code", "query_code").alias("score"), F.lit(False).alias("expanded")))
        every = state.select("query", "band", "node", "score", (F.col("expanded") | F.col("now")).alias("expanded")).unionByName(scored)
        order = Window.partitionBy("query", "band").orderBy(F.desc("score"), "node")
        state = checkpointed(every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= beam).drop("rank"))
        if state.where("not expanded").isEmpty():
            break
    return state.select("query", "node", "score")


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", **search_options: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` vectors with the largest inner product with each query, without itself, largest first and ties
    to smaller ids; fewer if there are no more. Queries are the vectors for which the SQL condition ``is_query`` on ``vec_id`` holds.

    Equal vectors are one node of the graph, so that many copies don't fill each other's lists; a node stands for the smallest
    ``k + 1`` ids that have it. Lengths in one band differ by a factor of four at most. There a further component, which brings all vectors to one length,
    makes the largest inner product the nearest neighbour.
    Ids that occur more than once count by their first vector. See ``usable`` for vectors that take no part.
    """
    known = checkpointed(usable(vectors, vec_id, embedding).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    copies = checkpointed(known.join(known.groupBy("vector").agg(F.min("vec_id").alias("node")), "vector").select("vec_id", "node"))
    first = known.join(copies.where("vec_id = node"), "vec_id").withColumn("length", _log_length("vector"))
    middle = first.agg(F.percentile_approx("length", 0.5)).first()[0] or 0.0
    first = checkpointed(first.withColumn("band", F.round((F.col("length") - middle) / 2).cast("int")))
    longest = {row["band"]: row["length"] for row in first.groupBy("band").agg(F.max("length").alias("length")).collect()}

    @F.arrow_udf("binary")
    def code(column: pa.Array, lengths: pa.Array, bands: pa.Array) -> pa.Array:
        x = _directions(column) * np.exp2(np.asarray(lengths) - [longest[band] for band in bands.to_pylist()])[:, None]
        return _packed(x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True))))

    @F.arrow_udf("binary")
    def direction(column: pa.Array) -> pa.Array:
        return _packed(_directions(column), np.zeros((len(column), 1)))

    nodes = checkpointed(first.select("node", "band", code("vector", "length", "band").alias("code")))
    asked = first.join(copies.where(F.expr(is_query)).select("node").distinct(), "node")
    codes = checkpointed(asked.select(F.col("node").alias("query"), "band", direction("vector").alias("query_code")))
    found = search(neighbour_graph(nodes), nodes, codes, **search_options)
    member = Window.partitionBy("node").orderBy("vec_id")
    members = copies.withColumn("nth", F.row_number().over(member)).where(F.col("nth") <= k + 1).select("node", F.col("vec_id").alias("candidate"))
    pairs = (copies.where(F.expr(is_query)).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(found.select("query", "node"), "query")
             .join(members, "node").where("query_id != candidate").select("query_id", "candidate"))
    scored = (pairs.join(known.select(F.col("vec_id").alias("candidate"), F.col("vector").alias("a")), "candidate")
              .join(known.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("b")), "query_id").select("query_id", "candidate", _product("a", "b").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("candidate").alias("vec_id"), "score"))
