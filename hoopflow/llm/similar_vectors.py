"""Link vectors whose cosine is at least 0.9, by hashing them to lattice points.

Each of ``TABLES`` tables projects the unit vectors at random to a few groups
of eight dimensions, moves each group to the nearest point of the E8 lattice
and joins the points to one cell.  A vector lives in that cell and also visits
the neighbouring ones that replace one point by the second nearest.  Vectors
that share a cell, one of them living there, are compared in double precision;
nothing below the limit is linked.

A pair with cosine 0.9, the hardest, is found with a chance of about 0.94, and
one of 0.95 practically always.  A pair may meet in many cells and counts in
the first of them only, so tasks add up links instead of listing pairs.  Equal
vectors are compared once.  Large cells are dealt out in blocks.

Vectors that are null, empty or zero, or hold null or non-finite numbers, link
with nothing, and vectors of different lengths never link.  Every row is a
vector of its own, also where ids repeat or are missing.  A component is named
after its smallest id; one without any id has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import checkpointed
from .components import connected_components
from .text import mix, read_table
from .tokenizer import ragged

COSINE = 0.9
TABLES, LATTICES = 50, 2
#: Lattice step, in standard deviations of the projection of a unit vector.
STEP = 1.5
#: Large cells are compared in pairs of blocks with about so many vectors each.
BLOCK_VECTORS = 1000
#: Pairs whose cosines are computed at once.
PAIRS = 50_000


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum, along the last axis."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    turn = np.where(np.take_along_axis(off, worst, -1) >= 0, 1, -1) * (near.sum(axis=-1, keepdims=True) % 2 != 0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + turn, -1)
    return near


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point, and the nearest one in the lattice's other half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1))[..., None]
    return np.where(closer, whole, half), np.where(closer, half, whole)


def cells(unit: np.ndarray) -> np.ndarray:
    """Hashed cells of unit vectors by row, table, and place: where it lives, then those it visits."""
    random = np.random.default_rng(unit.shape[1])
    projection = random.standard_normal((unit.shape[1], TABLES * LATTICES * 8)) / STEP
    moved = (unit @ projection + random.random(projection.shape[1]) * 2).reshape(len(unit), TABLES, LATTICES, 8)
    factors = mix(np.arange(1, LATTICES * 8 + 1)).reshape(LATTICES, 8) | np.uint64(1)
    first, second = ((np.rint(2 * p).astype(np.int64).view(np.uint64) * factors).sum(axis=-1) for p in nearest_points(moved))
    table = mix(np.arange(TABLES) + unit.shape[1] * 1000)
    home = first.sum(axis=-1) + table
    return mix(np.stack([home, *(home - first[..., k] + second[..., k] for k in range(LATTICES))], axis=-1)).view(np.int64)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, one group for each length."""
    sizes = np.diff(column.offsets.to_numpy())
    starts = column.offsets.to_numpy()[:-1]
    values = column.values.to_numpy(zero_copy_only=False).astype(float)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids = part.column(0).to_numpy()
            for rows, unit in unit_vectors(part.column(1)):
                found = cells(unit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), pa.array(np.repeat(ids[rows], found[0].size)),
                     pa.array(np.tile(np.arange(found.shape[2]) == 0, len(rows) * TABLES))], names=["cell", "id", "lives"])


def _meeting_cell(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cell in which each pair counts: of the first table that brings it together, the smallest."""
    none = np.iinfo(np.int64).max
    best = np.full(a.shape[:2], none)
    for k in range(a.shape[2]):
        best = np.minimum(best, np.where(a[..., 0] == b[..., k], a[..., 0], none))
        best = np.minimum(best, np.where(b[..., 0] == a[..., k], b[..., 0], none))
    return best[np.arange(len(best)), (best != none).argmax(axis=1)]


def link_cells(group: np.ndarray, cell: np.ndarray, ids: np.ndarray, lives: np.ndarray, hosts: np.ndarray,
               guests: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows linked in their own cell.  Rows of a ``group`` stand together; its ``hosts`` meet its ``guests``."""
    _, start, size = np.unique(group, return_index=True, return_counts=True)
    which = np.repeat(np.arange(len(start)), size)
    host = np.flatnonzero(hosts)
    linked = []
    # As many hosts at a time as keeps the list of pairs short.
    ends = np.cumsum(size[which[host]])
    for part in np.split(host, np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)) if len(host) else []):
        a = np.repeat(part, size[which[part]])
        b = ragged(start[which[part]], size[which[part]])
        # Two that live here would meet twice.
        once = guests[b] & np.where(lives[b], ids[a] < ids[b], ids[a] != ids[b])
        a, b = a[once], b[once]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= COSINE
        linked.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate([np.zeros((2, 0), int), *linked], axis=1)
    used, place = np.unique(np.r_[a, b], return_inverse=True)
    if not len(used):
        return a, b
    own = np.concatenate([cells(unit[used[k:k + 500]]) for k in range(0, len(used), 500)])
    counts = np.concatenate([_meeting_cell(own[place[k:min(k + 20_000, len(a))]], own[place[len(a) + k:len(a) + min(k + 20_000, len(a))]])
                             for k in range(0, len(a), 20_000)]) == cell[a]
    return a[counts], b[counts]


def spanning_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in the pairs and the smallest id that the pairs connect it with."""
    ids, place = np.unique(np.r_[a, b], return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that count in each cell of a sorted partition, added up per vector, and whom it is connected with."""
    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        names = ("cell", "block", "id", "lives", "host", "guest", "copies")
        cell, block, ids, lives, host, guest, copies = (table[n].combine_chunks().to_numpy(zero_copy_only=False) for n in names)
        for rows, unit in unit_vectors(table["embedding"].combine_chunks()):
            new = (np.diff(cell[rows], prepend=0) != 0) | (np.diff(block[rows], prepend=-1) != 0)
            flags = (x[rows].astype(bool) for x in (lives, host, guest))
            a, b = link_cells(np.cumsum(new), cell[rows], ids[rows], *flags, unit)
            a, b = rows[a], rows[b]
            if len(a):
                linked, low = spanning_labels(ids[a], ids[b])
                place = np.searchsorted(linked, np.r_[ids[a], ids[b]])
                n = np.bincount(place, np.r_[copies[b], copies[a]], len(linked)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(low), pa.array(n)], names=["a", "b", "n"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        cell, block = table["cell"].to_numpy(), table["block"].to_numpy()
        # The last cell may go on in the next batch.
        last = np.flatnonzero((cell != cell[-1]) | (block != block[-1])) if len(cell) else []
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield from found(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield from found(rest)


def link_vectors(vectors: DataFrame) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding): ``n_links`` and ``component_id``."""
    number = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) &
                        F.exists(number, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", usable.alias("usable"))
    same = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    # Ids may repeat, so different vectors get numbers of their own, which the checkpoint keeps.
    same = checkpointed(same.select(F.monotonically_increasing_id().alias("id"), "least", "copies", "embedding"))
    entries = same.select("id", "embedding").mapInArrow(_cell_rows, "cell long, id long, lives boolean")
    in_cell = Window.partitionBy("cell")
    met = entries.select("*", F.count(F.lit(1)).over(in_cell).alias("n"), F.count_if("lives").over(in_cell).alias("living"))
    met = met.where("n > 1 AND living > 0").withColumn("blocks", F.ceil(F.col("n") / BLOCK_VECTORS))
    met = met.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    # Block i * blocks + j compares those of block i that live here with all of block j.
    each = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_guest = F.transform(each, lambda i: i * F.col("blocks") + F.col("own"))
    as_host = F.transform(each, lambda j: F.col("own") * F.col("blocks") + j)
    met = met.withColumn("block", F.explode(F.when(F.col("lives"), F.array_union(as_guest, as_host)).otherwise(as_guest)))
    met = met.select("cell", "block", "id", "lives",
                     (F.col("lives") & (F.floor(F.col("block") / F.col("blocks")) == F.col("own"))).alias("host"),
                     (F.col("block") % F.col("blocks") == F.col("own")).alias("guest"))
    cells_of = met.join(same.drop("least"), "id").repartition("cell", "block").sortWithinPartitions("cell", "block")
    links = checkpointed(cells_of.mapInArrow(_links, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    members = same.select("id", "least").join(connected_components(links.select("a", "b")), "id")
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(names, "component").select("id", "component_id")
    groups = same.join(counts, "id", "left").join(named, "id", "left").select(
        F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"))
    key = F.when(F.col("usable"), F.col("embedding"))
    return (rows.withColumn("key", key).join(groups, F.col("key") == F.col("vector"), "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, and whether it stands for its component."""
    linked = link_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
