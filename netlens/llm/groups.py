"""Connected groups of linked rows by union-find, in parts and then across them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.tables import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as links from each node to the smallest node of its tree."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def trees() -> pa.RecordBatch:
        nodes = [x for x in parent if root(x) != x]
        rows = pa.RecordBatch.from_pydict({"a": [root(x) for x in nodes], "b": nodes}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        parent.clear()
        return rows

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > 2_000_000:
            yield trees()
    yield trees()


def _rooted(up: DataFrame) -> DataFrame:
    """``up`` (node, component) with each node pointing to the end of its chain of pointers."""
    while True:
        higher = up.where("node <> component").toDF("component", "higher")
        moved = up.join(higher, "component", "left")
        if moved.where("higher is not null").isEmpty():
            return up
        up = stored(moved.selectExpr("node", "coalesce(higher, component) as component"), "pointers")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as columns node and component.

    ``links`` has two long columns. Each task first joins its own links by
    union-find. Then every node points to its smallest neighbour, chains of
    pointers are followed to their ends, and links between those ends take the
    place of links between nodes, until none is left. At least half of the
    linked nodes go in each pass, and no task needs all links of a busy node.
    """
    links = stored(links.mapInArrow(_forest, "a long, b long"), "links")
    trees = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("near")).selectExpr("node", "least(node, near) as component")
        lowest = _rooted(stored(lowest, "pointers"))
        if trees is None:
            trees = lowest
        else:
            trees = stored(trees.join(lowest.toDF("component", "low"), "component", "left")
                           .selectExpr("node", "coalesce(low, component) as component"), "pointers")
        ends = (links.join(lowest.toDF("a", "low_a"), "a").join(lowest.toDF("b", "low_b"), "b")
                .where("low_a <> low_b").select("low_a", "low_b").distinct())
        links = stored(ends.mapInArrow(_forest, "a long, b long"), "links")
    return links.selectExpr("b as node", "a as component") if trees is None else trees
