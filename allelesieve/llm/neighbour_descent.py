"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours.

A first neighbour graph comes from random projections: vectors that lie on the
same sides of random planes are sorted next to each other and compared. The
graph is then refined until a round finds no new link: every vector introduces
its neighbours to each other. Neighbour lists are short, so a list that is
full of links may lack some; such lists are enlarged to the whole component.
A pair with no other neighbours has nobody to introduce it. So new projections
are tried until several in a row connect nothing that was apart: each of them
gives every missing link the same chance, whatever the size of its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelesieve.llm.components import connected_components
from allelesieve.runtime import reliable_checkpoint

THRESHOLD = 0.93
NEIGHBOURS = 16
# Neighbours farther than this have nothing useful to introduce.
USEFUL = 0.5
PROJECTIONS, PLANES, RUN = 6, 24, 64
BLOCK = 1024
# The search ends after so many seeds in a row that connect nothing new. Their runs are
# longer, as only what connects a run leaves it.
QUIET_SEEDS, LONG_RUN = 3, 256
_EDGES = "src long, dst long, sim double"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten()).reshape(len(flat), -1)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same first column, also when they come in several batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        keys = np.asarray(table.column(0))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(cuts[-1])
    if held is not None and len(held):
        yield held


def _edges(ids: np.ndarray, units: np.ndarray, most: int) -> list[np.ndarray]:
    """The ``most`` nearest useful neighbours of each vector among the others given."""
    near = units @ units.T
    np.fill_diagonal(near, -1)
    rows, columns = np.nonzero(near >= USEFUL)
    if len(ids) > most + 1:
        least = np.partition(near, -most, axis=1)[:, -most]
        keep = near[rows, columns] >= least[rows]
        # The smallest id ties a crowd of equals together.
        keep |= (columns == ids.argmin()) & (near[rows, columns] >= THRESHOLD)
        rows, columns = rows[keep], columns[keep]
    return [ids[rows], ids[columns], near[rows, columns]]


def _ties(ids: np.ndarray, units: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Pairs that connect all vectors which links among those given connect; no vector is in more than two."""
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, True)
    rows = np.flatnonzero(linked.sum(axis=1) > 1)
    if not len(rows):
        return [ids[:0], ids[:0]]
    ids, linked = ids[rows], linked[np.ix_(rows, rows)]
    least, before = ids, None
    while before is None or (least != before).any():
        before, least = least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
    order = np.lexsort((ids, least))
    together = np.flatnonzero(least[order][1:] == least[order][:-1])
    return [ids[order][together], ids[order][together + 1]]


def _as_batch(parts: list, names: list[str]) -> pa.RecordBatch:
    empty = ([np.zeros(0, np.int64)] * 2 + [np.zeros(0)])[:len(names)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else empty
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _projected(vectors: DataFrame, seed: int, run: int, pairs: Callable[[np.ndarray, np.ndarray], list], schema: str) -> DataFrame:
    """What ``pairs`` finds in each run of vectors that a random projection sorts close together."""
    names = [field.split()[0] for field in schema.split(", ")]

    @F.arrow_udf("array<long>")
    def sides(units: pa.Array) -> pa.Array:
        found: list = [None] * len(units)
        lengths = np.diff(np.asarray(units.offsets)) if len(units) else np.zeros(0)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), PROJECTIONS * PLANES))
            bits = (_matrix(units.take(pa.array(rows))) @ planes > 0).reshape(len(rows), PROJECTIONS, PLANES)
            for row, keys in zip(rows, (bits * (1 << np.arange(PLANES))).sum(axis=2)):
                found[row] = keys
        return pa.array(found, pa.list_(pa.int64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            bounds = sorted({*range(0, len(keys), run), *cuts.tolist(), len(keys)})
            parts = [pairs(np.asarray(batch.column(1))[a:b], _matrix(batch.column(2).slice(a, b - a)))
                     for a, b in zip(bounds, bounds[1:]) if b - a > 1]
            yield _as_batch(parts, names)

    spread = vectors.select("space", "id", "unit", F.posexplode(sides("unit")).alias("projection", "side"))
    spread = spread.withColumn("space", F.concat_ws("/", "projection", "space"))
    ordered = spread.repartitionByRange("space", "side", "id").sortWithinPartitions("space", "side", "id")
    return ordered.select("space", "id", "unit").mapInArrow(compare, schema)


def _nearest(edges: DataFrame, most: int) -> DataFrame:
    """Each vector's ``most`` nearest neighbours."""
    rank = Window.partitionBy("src").orderBy(F.desc("sim"), "dst")
    return edges.distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most).drop("rank")


def _introduced_edges(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Edges between vectors that have a neighbour in common."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if len(group) > 1:
                yield _as_batch([_edges(np.asarray(group["id"]), _matrix(group["unit"]), NEIGHBOURS)], ["src", "dst", "sim"])

    known_by = graph.union(graph.select("dst", "src", "sim"))
    around = _nearest(known_by, 2 * NEIGHBOURS).select(F.col("src").alias("host"), F.col("dst").alias("id"))
    hosts = graph.select("src").distinct().select(F.col("src").alias("host"), F.col("src").alias("id"))
    guests = around.union(hosts).join(vectors.select("id", "unit"), "id").select("host", "id", "unit")
    return guests.repartition("host").sortWithinPartitions("host").mapInArrow(introduce, _EDGES)


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """How many vectors of its component each one is linked to, compared block by block.

    A component is dealt out to blocks of about 1,024 vectors, and each pair of
    blocks is one group. Only sums leave a group. ``members`` has ``component``,
    ``id``, ``unit`` and ``copies``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, copies, own = (np.asarray(group[c]) for c in ("id", "copies", "own"))
            units = _matrix(group["unit"])
            asking = np.flatnonzero(own)
            # On the diagonal of the grid a block answers itself.
            copies = copies if own.all() else np.where(own, 0, copies)
            sums = [((units[rows] @ units.T >= threshold) & (ids[rows][:, None] != ids)) @ copies
                    for rows in np.array_split(asking, len(asking) // 512 + 1)]
            yield _as_batch([[ids[asking], np.concatenate(sums).astype(np.int64)]], ["id", "links"])

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # A vector asks in its block's row of the grid of blocks and answers in its column.
    spread = placed.withColumn("other", F.explode(every))
    cell = lambda row, column: F.concat_ws("/", "component", row, column).alias("cell")
    asks = spread.select(cell("block", "other"), "id", "unit", "copies", F.lit(True).alias("own"))
    answers = spread.where("other != block").select(cell("other", "block"), "id", "unit", "copies", F.lit(False).alias("own"))
    cells = asks.union(answers)
    grouped = cells.select("cell", "id", "unit", "copies", "own").repartition("cell").sortWithinPartitions("cell")
    return grouped.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _unit(embedding: Column) -> Column:
    """The vector scaled to length 1 in double precision; null if it has none or a component isn't a finite number."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform(wide, F.abs))
    scaled = F.transform(F.array(F.when(finite & (largest > 0), F.transform(wide, lambda x: x / largest))),
                         lambda v: F.transform(v, lambda x: x / F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, y: a + y * y))))
    return scaled[0]


def _across(links: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs of different components, ``a`` and ``b``, that ``links`` connect. An unlinked vector is its own component."""
    place = lambda end, name: components.select(F.col("node").alias(end), F.col("component").alias(name))
    placed = links.join(place("src", "a"), "src", "left").join(place("dst", "b"), "dst", "left")
    return placed.select(F.coalesce("a", "src").alias("a"), F.coalesce("b", "dst").alias("b")).where("a != b").distinct()


def _joined(components: DataFrame, across: DataFrame) -> DataFrame:
    """``components`` after those that ``across`` pairs have become one."""
    moved = connected_components(across, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("into"))
    known = components.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    alone = moved.select(F.col("component").alias("node"), F.col("into").alias("component")).join(components, "node", "left_anti")
    return known.union(alone)


def link_neighbours(vectors: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id",
                    embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns for each input row ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest id reachable over links).
    Equal vectors are searched as one and count as links of each other; so do
    repeated rows. Vectors of different lengths aren't compared. A null label
    or vector, a zero vector, and one with a null or non-finite component have
    no links.
    """
    space = F.when(F.col(label).isNotNull(), F.concat_ws(":", F.col(label).cast("string"), F.size(embedding)))
    unit = _unit(F.col(embedding))
    given = vectors.select(F.col(vec_id).alias("vec_id"), space.alias("space"), unit.alias("unit"))
    # Two hashes of different seeds stand for a vector, so that copies meet without moving their components.
    given = reliable_checkpoint(given.withColumn("print", F.when(F.col("unit").isNotNull() & F.col("space").isNotNull(), F.struct(
        F.xxhash64("space", "unit").alias("a"), F.xxhash64(F.lit(1), "unit", "space").alias("b")))), "vectors")
    distinct = reliable_checkpoint(given.where("print is not null and vec_id is not null").groupBy("print").agg(
        F.min("vec_id").alias("id"), F.first("space").alias("space"), F.first("unit").alias("unit"),
        F.count("*").alias("copies")), "vectors")
    nearest = lambda ids, units: _edges(ids, units, NEIGHBOURS)
    edges, merged = reliable_checkpoint(_projected(distinct, 0, RUN, nearest, _EDGES).distinct(), "edges"), True
    while merged:
        components = connected_components(edges.where(F.col("sim") >= threshold), "src", "dst")
        fresh = reliable_checkpoint(_introduced_edges(_nearest(edges, NEIGHBOURS), distinct), "edges")
        merged = not _across(fresh.where(F.col("sim") >= threshold), components).isEmpty()
        edges = reliable_checkpoint(edges.union(fresh).distinct(), "edges") if merged else edges
    seed, quiet = 0, 0
    while quiet < QUIET_SEEDS:
        seed += 1
        found = _projected(distinct, seed, LONG_RUN, lambda ids, units: _ties(ids, units, threshold), "src long, dst long")
        across = reliable_checkpoint(_across(found.distinct(), components), "links")
        quiet = quiet + 1 if across.isEmpty() else 0
        components = components if quiet else reliable_checkpoint(_joined(components, across), "links")
    # Links lie inside components, so the count is exact once these are whole.
    members = distinct.join(components.withColumnRenamed("node", "id"), "id")
    counted = reliable_checkpoint(_count_links(members, threshold), "links")
    known = (distinct.select("print", "id", "copies").join(components.withColumnRenamed("node", "id"), "id", "left")
             .join(counted, "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return given.select("vec_id", "print").join(known, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
