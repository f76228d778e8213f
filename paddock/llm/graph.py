"""Connected components of links between rows, as a distributed union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import written

_PAIR = "node long, root long"


def smallest_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and, for each, the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    parent = np.arange(len(nodes))
    while True:
        low = np.minimum(parent[a], parent[b])
        new = parent.copy()
        np.minimum.at(new, parent[a], low)
        np.minimum.at(new, parent[b], low)
        new = new[new]
        if (new == parent).all():
            return nodes, nodes[parent]
        parent = new


def _join_locally(batches):
    """Links of a partition as one link from each node to its smallest one there."""
    a, b = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for batch in batches:
        a, b = smallest_roots(np.concatenate([a, batch.column(0).to_numpy()]),
                              np.concatenate([b, batch.column(1).to_numpy()]))
    keep = a != b
    yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["node", "root"])


def connected(links: DataFrame) -> DataFrame:
    """The component of each node of `links` (two bigint columns): node, root.

    root is the smallest node connected with it; nodes without links to others, and
    roots themselves, have no row.  Each task first joins its own links; rounds
    then link every node's larger neighbours, and every node itself, to the smallest
    node next to them until nothing changes, which takes about as many rounds as the
    logarithm of the number of nodes.
    """
    links = links.toDF("node", "root").where("node is not null and root is not null")
    links = written(links.mapInArrow(_join_locally, _PAIR), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        links = written(smaller.select("node", F.col("least").alias("root"))
                        .unionByName(smaller.where("root <> least")
                                     .select(F.col("root").alias("node"), F.col("least").alias("root")))
                        .distinct(), "links")
