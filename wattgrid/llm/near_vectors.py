"""Near-duplicate embeddings: every vector's links by cosine, and the groups they form.

Vectors within half the allowed angle of a common hub are all linked to each other. They are
gathered into one ball first, wherever they lie in the table, so a group of near copies of any size
costs one comparison for each member. Then hubs are searched for neighbours through a graph:

* Hubs are dealt out to overlapping shards by the pivots nearest to them.
* Each shard links its hubs to a few neighbours, pruned so that no neighbour is better
  reached through another one. The lists of all shards are joined.
* Every hub is searched for from its shard's medoid, greedily, and all hubs in range are
  expanded in turn, also across shards.
* Balls whose distance decides for all their members are counted as a whole. Members of the
  others are compared one by one, in blocks.

The links of some vectors are compared with a search of the whole table. If too few are found,
the work is repeated with more overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.groups import connected_groups
from wattgrid.llm.texts import stored

log = logging.getLogger(__name__)

SIMILARITY = 0.9
#: Vectors compared with each other at once while balls are gathered.
CHUNK = 2048
#: Wanted number of hubs in a shard; one with more than twice as many is divided by further pivots.
SHARD = 1500
#: Most pivots, and how many of them may decide on a vector's shard.
PIVOTS, DEPTH = 512, 3
#: Neighbours looked at for each hub, others added so that far parts stay connected, and neighbours kept.
NEAREST, FAR, DEGREE = 32, 12, 24
#: A neighbour is left out if another one is closer to it by this factor.
SLACK = 1.2
#: Best candidates that a search keeps.
BEAM = 24
#: Members of a ball compared with another block at once.
BLOCK = 256
#: Vectors whose links are checked against the whole table, and the share of them to be found.
AUDITED, LEAST_RECALL = 1000, 0.9
#: Shards that each hub is put in; the next number is tried if too few links are found.
OVERLAPS = (2, 4)
ROUNDING = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _mapped(table: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, object]], schema: str,
            rows: int = CHUNK) -> DataFrame:
    """``compute`` over every piece of up to ``rows`` rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(compute(batch.slice(at, rows)))

    return table.mapInArrow(run, schema)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``node``, ``vec_id`` and ``unit``, the vector at length 1, of all rows that have one.

    A shorter vector counts as having zeros at its end.
    """
    entries = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("x", lambda x: x != 0)
    usable = rows.select("node", "vec_id", entries.alias("x")).where("x is not null").where(finite)
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    whole = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x")))

    def unit(batch: pa.RecordBatch) -> dict[str, object]:
        x = _matrix(batch.column("x"))
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return {"node": batch.column("node"), "vec_id": batch.column("vec_id"),
                "unit": _lists(x / np.linalg.norm(x, axis=1, keepdims=True))}

    return _mapped(usable.select("node", "vec_id", whole.alias("x")), unit,
                   f"node long, vec_id {rows.schema['vec_id'].dataType.simpleString()}, unit array<double>")


def _gather(points: DataFrame, half: float) -> DataFrame:
    """``points`` with a ``hub`` among those that lie beside them in the table, within the angle ``half``."""
    def run(batch: pa.RecordBatch) -> dict[str, object]:
        unit, node = _matrix(batch.column("unit")), batch.column("node").to_numpy()
        near = unit @ unit.T >= np.cos(half)
        met, hub, free = near.sum(axis=1), np.arange(len(unit)), np.ones(len(unit), dtype=bool)
        for at in np.argsort(-met, kind="stable")[:(met > 1).sum()]:
            if free[at]:
                taken = near[at] & free
                hub[taken], free[taken] = at, False
        return {name: batch.column(name) for name in batch.schema.names} | {"hub": pa.array(node[hub])}

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
    return _mapped(points, run, f"{columns}, hub long")


def _by_direction(points: DataFrame, seed: int) -> DataFrame:
    """``points`` arranged so that similar ones mostly lie together."""
    def run(batch: pa.RecordBatch) -> dict[str, object]:
        unit = _matrix(batch.column("unit"))
        directions = np.random.default_rng(seed).normal(size=(unit.shape[1], 256))
        return {"node": batch.column("node"), "unit": batch.column("unit"), "cell": pa.array((unit @ directions).argmax(axis=1))}

    cells = _mapped(points, run, "node long, unit array<double>, cell long")
    return cells.repartitionByRange("cell", "node").sortWithinPartitions("cell", "node").drop("cell")


def gather_balls(points: DataFrame, half: float) -> DataFrame:
    """``points`` with the ``ball`` that each belongs to, named by its hub, and the ``angle`` to it, at most ``half``.

    Hubs found beside each other are gathered again in other arrangements, until none joins another.
    """
    first = stored(_gather(points, half), "gathered-vectors")
    centres = first.where("node = hub").select("node", "unit")
    top, seed = centres.select(F.col("node").alias("first"), F.col("node").alias("ball")), 0
    while True:
        found = stored(_gather(_by_direction(centres, seed), half), "gathered-vectors")
        if found.where("node <> hub").isEmpty():
            break
        top = stored(top.join(found.select(F.col("node").alias("ball"), "hub"), "ball")
                     .select("first", F.col("hub").alias("ball")), "hubs")
        centres, seed = found.where("node = hub").select("node", "unit"), seed + 1
    hubs = top.join(centres.select(F.col("node").alias("ball"), F.col("unit").alias("centre")), "ball")
    both = first.withColumnRenamed("hub", "first").join(hubs, "first").drop("first")

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        angle = _angles(np.einsum("nd,nd->n", _matrix(batch.column("unit")), _matrix(batch.column("centre"))))
        node, ball = batch.column("node").to_numpy(), batch.column("ball").to_numpy()
        alone = (angle > half) | (node == ball)  # what a chain of hubs has carried too far stays by itself
        return {"node": batch.column("node"), "vec_id": batch.column("vec_id"), "unit": batch.column("unit"),
                "ball": pa.array(np.where(alone, node, ball)), "angle": pa.array(np.where(alone, 0.0, angle))}

    kind = points.schema["vec_id"].dataType.simpleString()
    return _mapped(both, measure, f"node long, vec_id {kind}, unit array<double>, ball long, angle double")


def into_shards(balls: DataFrame, overlap: int) -> DataFrame:
    """``balls`` with the ``shard`` of each; every ball is in up to ``overlap`` shards.

    Pivots are some of the hubs. A shard holds the hubs with the same nearest pivot, or the same nearest pivots if
    these are too many. What even ``DEPTH`` pivots leave together is dealt out at random.
    """
    count = balls.count()
    pivots = [r.unit for r in balls.orderBy(F.xxhash64("node")).limit(max(1, min(PIVOTS, round(count / SHARD)))).collect()]
    pivots = np.array(pivots).reshape(len(pivots), -1)
    depth = min(DEPTH + overlap - 1, len(pivots))

    def rank(batch: pa.RecordBatch) -> dict[str, object]:
        order = np.argsort(-(_matrix(batch.column("unit")) @ pivots.T), axis=1)[:, :depth]
        return {name: batch.column(name) for name in batch.schema.names} | {"pivots": _lists(order)}

    waiting = _mapped(balls, rank, "node long, unit array<double>, radius double, size long, pivots array<long>")
    waiting = waiting.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(min(overlap, depth) - 1))))
    done = []
    for level in range(1, DEPTH + 1):
        last = F.get("pivots", F.least(F.lit(level - 1) + F.col("copy"), F.lit(depth - 1)))
        key = F.xxhash64(F.lit(level), F.array_sort(F.concat(F.slice("pivots", 1, level - 1), F.array(last))))
        waiting = stored(waiting.withColumn("shard", key), "shards")
        full = waiting.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > 2 * SHARD)
        done.append(waiting.join(full, "shard", "left_anti").select("shard", "node", "unit", "radius"))
        waiting = waiting.join(full, "shard", "left_semi").drop("shard")
        if full.isEmpty():
            return done[0] if level == 1 else reduce(DataFrame.unionByName, done)
    parts = F.ceil(F.col("n") / SHARD)
    dealt = waiting.withColumn("shard", key).join(full, "shard").withColumn(
        "shard", F.xxhash64("shard", F.pmod(F.xxhash64("node", "copy"), parts)))
    return reduce(DataFrame.unionByName, [*done, dealt.select("shard", "node", "unit", "radius")])


def pruned_neighbours(unit: np.ndarray) -> np.ndarray:
    """Places of up to ``DEGREE`` neighbours of every vector, -1 where there are fewer.

    The nearest vectors and some others are gone through by distance. One is left out if a neighbour taken
    before is closer to it, by the factor ``SLACK``, than the vector itself is.
    """
    n = len(unit)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    nearest = min(NEAREST, n - 1)
    near = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest] if nearest else np.zeros((n, 0), int)
    far = np.random.default_rng(n).integers(0, n, (n, FAR))
    near = np.concatenate([near, far], axis=1)
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, axis=1), axis=1, kind="stable"), axis=1)
    off = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near, axis=1), 0))
    alive = near != np.arange(n)[:, None]
    alive[:, 1:] &= near[:, 1:] != near[:, :-1]
    taken, around = np.zeros_like(alive), unit[near]
    between = SLACK * np.sqrt(np.maximum(2 - 2 * around @ around.transpose(0, 2, 1), 0))
    for at in range(near.shape[1]):
        taken[:, at] = alive[:, at] & (taken.sum(axis=1) < DEGREE)
        alive &= ~(taken[:, at, None] & (between[:, at] <= off))
    return np.where(taken, near, -1)


def search(unit: np.ndarray, links: np.ndarray, radius: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of vectors within ``reach`` and both radii of each other, found through the graph ``links``.

    All vectors are searched for at once, from the medoid. The best candidate that isn't expanded yet
    comes next. A search that ends elsewhere than at its own vector goes on from there.
    """
    n = len(unit)
    seen = np.zeros((n, n), dtype=bool)
    beam, cosines, waiting = np.zeros((n, BEAM), int), np.full((n, BEAM), -np.inf), np.zeros((n, BEAM), dtype=bool)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def look_at(rows: np.ndarray, found: np.ndarray) -> None:
        new = (found >= 0) & ~seen[rows[:, None], found]
        row, column = np.nonzero(new)
        seen[rows[row], found[row, column]] = True
        cosine = np.full(found.shape, -np.inf)
        cosine[row, column] = np.einsum("nd,nd->n", unit[rows[row]], unit[found[row, column]])
        inside = _angles(cosine) <= reach + radius[rows][:, None] + radius[found] + ROUNDING
        row, column = np.nonzero(new & inside)
        pairs.append((rows[row], found[row, column]))
        every = np.concatenate([cosines[rows], cosine], axis=1)
        best = np.argpartition(-every, BEAM - 1, axis=1)[:, :BEAM]
        cosines[rows] = np.take_along_axis(every, best, axis=1)
        beam[rows] = np.take_along_axis(np.concatenate([beam[rows], found], axis=1), best, axis=1)
        waiting[rows] = np.take_along_axis(np.concatenate([waiting[rows], new], axis=1), best, axis=1)

    medoid = (unit @ unit.mean(axis=0)).argmax()
    for start in (np.full((n, 1), medoid), np.arange(n)[:, None]):
        look_at(np.arange(n), start)
        while len(rows := np.flatnonzero(waiting.any(axis=1))):
            next_best = np.where(waiting[rows], cosines[rows], -np.inf).argmax(axis=1)
            waiting[rows, next_best] = False
            look_at(rows, links[beam[rows, next_best]])
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    return a[a != b], b[a != b]


def _distinct(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    nodes, places = np.unique(table["node"].to_numpy(), return_index=True)
    return table.take(pa.array(places)), nodes


def build_graph(shards: DataFrame) -> DataFrame:
    """``node`` and its ``near`` neighbours, those of all its shards together."""
    def run(table: pa.Table) -> pa.Table:
        table, nodes = _distinct(table)
        links = pruned_neighbours(_matrix(table["unit"]))
        return pa.table({"node": nodes, "near": pa.array([nodes[row[row >= 0]] for row in links], pa.list_(pa.int64()))})

    lists = shards.select("shard", "node", "unit").groupBy("shard").applyInArrow(run, "node long, near array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def near_balls(balls: DataFrame, half: float, overlap: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of balls that may hold linked vectors, with the ``angle`` between their hubs."""
    shards = stored(into_shards(balls, overlap), "shards")
    graph = stored(build_graph(shards), "neighbours")

    def run(table: pa.Table) -> pa.Table:
        table, nodes = _distinct(table)
        unit, near = _matrix(table["unit"]), table["near"].combine_chunks()
        counts, known = near.value_lengths().to_numpy(), near.flatten().to_numpy()
        place = np.minimum(np.searchsorted(nodes, known), len(nodes) - 1)
        links = np.full((len(nodes), max(counts.max(), 1)), -1)
        column = np.arange(len(known)) - np.repeat(np.cumsum(counts) - counts, counts)
        links[np.repeat(np.arange(len(nodes)), counts), column] = np.where(nodes[place] == known, place, -1)
        a, b = search(unit, links, table["radius"].to_numpy(), 2 * half)
        a, b = np.minimum(a, b), np.maximum(a, b)
        return pa.table({"a": nodes[a], "b": nodes[b], "angle": _angles(np.einsum("nd,nd->n", unit[a], unit[b]))})

    found = shards.join(graph, "node").select("shard", "node", "unit", "radius", "near").groupBy("shard").applyInArrow(
        run, "a long, b long, angle double")
    pairs = stored(found.groupBy("a", "b").agg(F.min("angle").alias("angle")), "near-balls")
    latest = pairs
    while not latest.isEmpty():  # neighbours of what is in range may be in other shards
        either = latest.select("a", "b").union(latest.select("b", "a"))
        further = either.join(graph.withColumnRenamed("node", "b"), "b").select("a", F.explode("near").alias("b"))
        further = further.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        latest = stored(_measured(further.join(pairs, ["a", "b"], "left_anti"), balls, half), "near-balls")
        pairs = pairs.union(latest)
    return pairs


def _measured(pairs: DataFrame, balls: DataFrame, half: float) -> DataFrame:
    """Those of ``pairs`` that are in range, with their ``angle``."""
    both = pairs
    for side in "ab":
        both = both.join(balls.select(F.col("node").alias(side), F.col("unit").alias(f"{side}_unit"),
                                      F.col("radius").alias(f"{side}_radius")), side)

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        angle = _angles(np.einsum("nd,nd->n", _matrix(batch.column("a_unit")), _matrix(batch.column("b_unit"))))
        room = batch.column("a_radius").to_numpy() + batch.column("b_radius").to_numpy() + 2 * half + ROUNDING
        kept = angle <= room
        return {"a": batch.column("a").to_numpy()[kept], "b": batch.column("b").to_numpy()[kept], "angle": angle[kept]}

    return _mapped(both, measure, "a long, b long, angle double")


def compare_members(pairs: DataFrame, members: DataFrame, balls: DataFrame, similarity: float) -> DataFrame:
    """Links between the members of given pairs of balls: ``a``, ``b``, a member's ``node`` and its number of links."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(balls.select("node", "size"), "node")
    blocks = members.join(ends.withColumnRenamed("node", "ball"), "ball").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
    blocks = blocks.repartition("ball", "block")  # else all members of a large ball would be packed by one task
    blocks = stored(blocks.groupBy("ball", "block").agg(F.collect_list("node").alias("nodes"), F.flatten(F.collect_list("unit")).alias("units")),
                    "member-blocks")
    both = pairs.select("a", "b")
    for side in "ab":
        both = both.join(blocks.select(F.col("ball").alias(side), F.col("nodes").alias(f"{side}_nodes"),
                                       F.col("units").alias(f"{side}_units")), side)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes = [batch.column(f"{side}_nodes")[row].values.to_numpy() for side in "ab"]
                units = [batch.column(f"{side}_units")[row].values.to_numpy().reshape(len(n), -1) for side, n in zip("ab", nodes, strict=True)]
                linked = units[0] @ units[1].T >= similarity
                counts = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                kept, names = counts > 0, np.concatenate(nodes)
                yield pa.RecordBatch.from_pydict({side: pa.array(np.repeat(batch.column(side)[row].as_py(), kept.sum()), pa.int64())
                                                  for side in "ab"} | {"node": names[kept], "links": counts[kept]})

    return both.mapInArrow(run, "a long, b long, node long, links long")


def _linked(points: DataFrame, similarity: float, overlap: int) -> DataFrame:
    """``node``, ``vec_id``, ``n_links`` and ``component_id`` of all points."""
    half = float(np.arccos(similarity)) / 2
    members = stored(gather_balls(points, half), "ball-members")
    sizes = members.groupBy("ball").agg(F.count("*").alias("size"), F.max("angle").alias("radius"), F.min("vec_id").alias("least"))
    hubs = members.where("node = ball").select("node", "unit")
    balls = stored(hubs.join(sizes.withColumnRenamed("ball", "node"), "node"), "balls")
    pairs = near_balls(balls.select("node", "unit", "radius", "size"), half, overlap)
    for side in "ab":
        pairs = pairs.join(balls.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"),
                                        F.col("radius").alias(f"{side}_radius")), side)
    pairs = stored(pairs.withColumn("whole", F.col("angle") + F.col("a_radius") + F.col("b_radius") < 2 * half - ROUNDING), "near-balls")
    whole = pairs.where("whole")
    single = stored(compare_members(pairs.where("not whole"), members, balls, similarity), "member-links")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("b_size").alias("n")).union(whole.select("b", "a_size"))
    by_ball = by_ball.groupBy("ball").agg(F.sum("n").alias("others"))
    groups = connected_groups(whole.select("a", "b").union(single.select("a", "b").distinct()))
    rooted = balls.select("node", "size", "least").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = (rooted.join(components, "root").select(F.col("node").alias("ball"), "size", "component_id")
             .join(by_ball, "ball", "left").select("ball", "component_id", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("inside")))
    single = single.groupBy("node").agg(F.sum("links").alias("links"))
    return (members.select("node", "vec_id", "ball").join(found, "ball").join(single, "node", "left")
            .select("node", "vec_id", (F.col("inside") + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"))


def audited_recall(points: DataFrame, links: DataFrame, similarity: float) -> float:
    """Share of the links of up to ``AUDITED`` points, found by comparing these with the whole table, that ``links`` holds."""
    sample = points.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "unit").toArrow()
    nodes, unit = sample["node"].to_numpy(), _matrix(sample["unit"])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        return {"node": nodes, "links": (_matrix(batch.column("unit")) @ unit.T >= similarity).sum(axis=0)}

    true = _mapped(points, run, "node long, links long").groupBy("node").agg((F.sum("links") - 1).alias("links"))
    both = true.join(links, "node").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return both[0] / both[1] if both[1] else 1.0


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links of every vector with a cosine of at least ``similarity``, and the group they connect it to.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns a row for every row: ``n_links``
    counts the other vectors it is linked to, ``component_id`` is the smallest ``vec_id`` connected
    to it by links, itself included, and ``kept`` marks the rows with that identifier. Vectors that are null, empty
    or zero or hold nulls or numbers that aren't finite have no links. Repeated rows are vectors
    of their own. Without identifier a row is kept only if its whole component has none.

    A link is never wrong, but some may be missing; the share found is logged.
    """
    rows = stored(vectors.select("vec_id", "embedding").withColumn("node", F.monotonically_increasing_id()), "vectors")
    points = stored(unit_vectors(rows), "unit-vectors")
    alone = rows.select("node", "vec_id").join(points.select("node"), "node", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if points.isEmpty():
        return alone
    for overlap in OVERLAPS:
        links = stored(_linked(points, similarity, overlap), "vector-links")
        recall = audited_recall(points, links, similarity)
        log.info("links found with overlap %s: %.3f", overlap, recall)
        if recall >= LEAST_RECALL:
            break
    kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return links.select("vec_id", "n_links", "component_id", kept).union(alone)


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every landed embedding."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
