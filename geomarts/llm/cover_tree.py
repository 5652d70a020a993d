"""Near-duplicate embeddings by a dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.components import component_labels
from geomarts.session import checkpoint_root

THRESHOLD = 0.93
SAMPLE = 2048
BLOCK = 2048
FINEST = 0.125


@dataclass
class CoverTree:
    """Nested centres over unit vectors.

    Level i consists of the first ``len(parents[i])`` centres, which cover the sample within 2 / 2**i;
    ``parents[i]`` is the nearest centre on the level above.  The last level holds the leaves.
    """

    centres: np.ndarray
    parents: list[np.ndarray]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf next to each unit vector, and the distance."""
        leaf = (vectors @ self.centres.T).argmax(axis=1)
        return leaf, np.linalg.norm(vectors - self.centres[leaf], axis=1)


@dataclass
class Cells:
    """How the vectors of one label are dealt out: leaves share cells, and a crowded cell has several blocks.

    ``near`` lists the pairs of cells (first <= second) with leaves that can hold links.
    """

    tree: CoverTree
    cell: np.ndarray
    blocks: np.ndarray
    near: list[tuple[int, int]]


def build_tree(points: np.ndarray) -> CoverTree:
    """Halve the radius from 2, which one centre covers, to ``FINEST``; uncovered points become centres, farthest first."""
    chosen, radius, parents = [0], 2.0, [np.zeros(1, int)]
    gap = np.linalg.norm(points - points[0], axis=1)
    while radius > FINEST:
        radius /= 2
        known = len(chosen)
        while gap.max() > radius:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
        parents.append((points[chosen] @ points[chosen[:known]].T).argmax(axis=1))
    return CoverTree(points[chosen], parents)


def near_leaves(tree: CoverTree, radii: np.ndarray, reach: float) -> np.ndarray:
    """Pairs of leaves whose members can lie within ``reach`` of each other.

    Both sides descend the tree together; a pair of nodes is dropped with all below it
    once their centres are farther apart than both covering radii and ``reach``.
    """
    apart = np.sqrt(np.maximum(0, 2 - 2 * tree.centres @ tree.centres.T))
    covers = [radii]
    for parent in reversed(tree.parents[1:]):
        cover = np.zeros(parent.max() + 1)
        np.maximum.at(cover, parent, apart[np.arange(len(parent)), parent] + covers[0])
        covers.insert(0, cover)
    pairs = np.zeros((1, 2), int)
    for parent, cover in zip(tree.parents[1:], covers[1:], strict=True):
        children = np.argsort(parent, kind="stable")
        first = np.searchsorted(parent[children], np.arange(parent.max() + 2))
        left, right = np.diff(first)[pairs].T
        pair = np.repeat(np.arange(len(pairs)), left * right)
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
        a = children[first[pairs[pair, 0]] + turn // right[pair]]
        b = children[first[pairs[pair, 1]] + turn % right[pair]]
        keep = (apart[a, b] <= cover[a] + cover[b] + reach) & ((a <= b) | (pairs[pair, 0] != pairs[pair, 1]))
        pairs = np.column_stack([a, b])[keep]
    return pairs


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of embeddings of one label linked by a cosine of at least ``threshold``, in double precision.

    Equal vectors are collapsed first.  Per label a cover tree over a bounded sample (``SAMPLE`` vectors
    in all, at least one a label; labels are classes, few enough for every task to hold their trees) orders all vectors:
    each belongs to its nearest leaf, and the leaves' radii are measured over all
    members, so the bounds hold whatever the sample.  The dual traversal finds the pairs of leaves that can hold links;
    their members meet in blocks of at most about ``BLOCK`` vectors and are compared exactly.  Blocks return the number of
    links of each vector and one edge to a member of its group, never the pairs.

    Output, one row per row of ``vectors``: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable), kept (vec_id = component_id).  Vectors link with nothing if the id, label or
    vector is NULL, if a component is NULL or not finite, or if the vector is zero or empty; vectors of different
    lengths do not link either.  Rows that repeat an id count as vectors of their own.  Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(values, lambda x: x != 0)
    sound = F.expr("vec_id IS NOT NULL AND label IS NOT NULL") & sound
    rows = vectors.select("vec_id", "label", F.when(sound, values).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("label", "vector")
    distinct = distinct.agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    compared = _compare(distinct, _cells(distinct, threshold), threshold).checkpoint()
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = component_labels(compared.where("node != root").select("node", "root")).withColumnRenamed("id", "node")
    grouped = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", "first", "component_id", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    grouped = grouped.withColumn("root", F.coalesce("component_id", "node")).drop("component_id", "node").checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()
    named = grouped.join(smallest, "root").select("label", "vector", "n_links", "component_id").checkpoint()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spaces(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Rows of a batch by label and length of the vector."""
    label = np.array(batch.column("label").to_pylist(), object)
    size = pa.compute.list_value_length(batch.column("vector")).to_numpy()
    for key in {(a, int(b)) for a, b in zip(label, size, strict=True)}:
        yield key, np.flatnonzero((label == key[0]) & (size == key[1]))


def _cells(distinct: DataFrame, threshold: float) -> dict[tuple[int, int], Cells]:
    """The trees of all labels and the layout of their vectors."""
    spaces = distinct.select("label", F.size("vector").alias("size")).distinct().count()
    slot = F.pmod(F.xxhash64("vector"), F.lit(max(1, SAMPLE // max(1, spaces))))
    sample = distinct.groupBy("label", F.size("vector").alias("size"), slot.alias("slot")).agg(F.min("vector").alias("vector"))
    trees: dict[tuple[int, int], CoverTree] = {}
    points: dict[tuple[int, int], list] = {}
    for row in sample.orderBy("label", "size", "slot").toLocalIterator():
        points.setdefault((row.label, row.size), []).append(row.vector)
    for key, own in points.items():
        trees[key] = build_tree(_matrix(pa.array(own, pa.list_(pa.float64()))))
    order = list(trees)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, at in _spaces(batch):
                leaf, gap = trees[key].nearest(_matrix(batch.column("vector").take(pa.array(at))))
                full = np.flatnonzero(np.bincount(leaf))
                radius = np.zeros(leaf.max() + 1)
                np.maximum.at(radius, leaf, gap)
                number = np.full(len(full), order.index(key))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(full), pa.array(np.bincount(leaf)[full]), pa.array(radius[full])],
                    names=["space", "leaf", "n", "radius"],
                )

    measured = distinct.select("label", "vector").mapInArrow(measure, "space bigint, leaf bigint, n bigint, radius double")
    counts = [np.zeros(len(t.centres), int) for t in trees.values()]
    radii = [np.zeros(len(t.centres)) for t in trees.values()]
    for row in measured.groupBy("space", "leaf").agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).toLocalIterator():
        counts[row.space][row.leaf], radii[row.space][row.leaf] = row.n, row.radius
    # Room for rounding in the bounds; the comparison itself is exact.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    return {key: _layout(trees[key], n, r, reach) for key, n, r in zip(order, counts, radii, strict=True)}


def _layout(tree: CoverTree, counts: np.ndarray, radii: np.ndarray, reach: float) -> Cells:
    """Neighbouring leaves fill a cell up to ``BLOCK`` vectors; a larger leaf has a cell of its own in several blocks."""
    path = [np.arange(len(counts))]
    for parent in reversed(tree.parents[1:]):
        path.append(parent[path[-1]])
    cell, size = np.zeros(len(counts), int), [0]
    for leaf in np.lexsort(path):
        if size[-1] and size[-1] + counts[leaf] > BLOCK:
            size.append(0)
        cell[leaf] = len(size) - 1
        size[-1] += counts[leaf]
    near = np.unique(np.sort(cell[near_leaves(tree, radii, reach)], axis=1), axis=0)
    return Cells(tree, cell, np.maximum(1, -(-np.array(size) // BLOCK)), [tuple(p) for p in near.tolist()])


def _compare(distinct: DataFrame, cells: dict[tuple[int, int], Cells], threshold: float) -> DataFrame:
    """Links of each vector within each pair of blocks, and one member of its group there: node, links, root."""
    numbers = {key: i for i, key in enumerate(cells)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            for key, at in _spaces(batch):
                own = cells[key]
                leaf, _ = own.tree.nearest(_matrix(batch.column("vector").take(pa.array(at))))
                cell = own.cell[leaf]
                block = (node[at] * 0x9E3779B1 % 0xFFFFFFFB) % own.blocks[cell]
                for a, b in own.near:
                    for side, c in enumerate((a, b) if a != b else (a,)):
                        mine = np.flatnonzero(cell == c)
                        if not len(mine):
                            continue
                        for other in range(own.blocks[b if side == 0 else a]):
                            i, j = block[mine], np.full(len(mine), other)
                            first, second = (i, j) if side == 0 else (j, i)
                            right = np.full(len(mine), side)
                            if a == b:
                                first, second, right = np.minimum(i, j), np.maximum(i, j), (i > j).astype(int)
                            out = batch.take(pa.array(at[mine])).select(["node", "copies", "vector"])
                            place = [np.full(len(mine), x) for x in (numbers[key], a, b)] + [first, second, right]
                            yield pa.RecordBatch.from_arrays(
                                [*(pa.array(x.astype(np.int32)) for x in place), *out.columns],
                                names=["space", "a", "b", "i", "j", "side", *out.schema.names],
                            )

    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        side, node, copies = (group[n].to_numpy() for n in ("side", "node", "copies"))
        unit = _matrix(group["vector"].chunk(0))
        place = group.slice(0, 1).to_pylist()[0]
        same = place["a"] == place["b"] and place["i"] == place["j"]
        left = np.flatnonzero(side == 0)
        right = left if same else np.flatnonzero(side == 1)
        hit = unit[left] @ unit[right].T >= threshold
        if same:
            np.fill_diagonal(hit, False)
        count = np.zeros(len(node), np.int64)
        count[left] += hit @ copies[right]
        if not same:
            count[right] += copies[left] @ hit
        root = _roots(hit, left, right, len(node))
        return pa.table({"node": node, "links": count, "root": node[root]})

    schema = "space int, a int, b int, i int, j int, side int, node bigint, copies bigint, vector array<double>"
    dealt = distinct.select("label", "node", "copies", "vector").mapInArrow(deal, schema)
    return dealt.groupBy("space", "a", "b", "i", "j").applyInArrow(links, "node bigint, links bigint, root bigint")


def _roots(hit: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each vector of a pair of blocks the first one that its links lead to."""
    root = np.arange(size)
    a, b = np.nonzero(hit)
    a, b = left[a], right[b]
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(before, root):
            return root
