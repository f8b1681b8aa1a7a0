"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the path length, and no step collects all of a node's neighbours in one place.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, posexplode

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.session import register_module_by_value

register_module_by_value(__name__)

LINKS_PER_TASK = 500_000
BATCHES_PER_BLOCK = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots and nodes with only self-loops have no row in the result.
    """
    edges = links.toDF("node", "root").filter("node <> root")
    edges, metrics = checkpoint_with_metrics(edges, links=F.count("*"))
    # Edges are often a small fraction of the source rows. Coalesce so more are contracted locally.
    coalesced = edges.coalesce(metrics["links"] // LINKS_PER_TASK + 1)
    edges = checkpoint(coalesced.mapInArrow(_contract_local_components, edges.schema))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the components within each bounded block of edges, which saves most iterations."""
    for block in batched(batches, BATCHES_PER_BLOCK):
        edges = pa.Table.from_batches(block)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        roots = _find_component_roots(endpoints, len(nodes))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=edges.schema
        )


def _find_component_roots(endpoints: np.ndarray, count: int) -> np.ndarray:
    """Return the root index of each of the `count` nodes, using hooking and pointer jumping.

    Each tree is hooked onto its smallest neighbour and flattened until no edge spans two trees.
    """
    roots = np.arange(count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    relinked = lookup_join(edges, min_neighbours, "root", "left")
    return relinked.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    endpoints = explode(array("node", "root"))
    relinked = lookup_join(edges, min_neighbours, "node").select(endpoints, "smallest")
    return relinked.toDF("node", "root").filter("node <> root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()
