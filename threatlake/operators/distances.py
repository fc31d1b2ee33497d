"""Distances to the nearest seed in a graph of memberships (see `operators.memberships`)."""

import itertools
import sys
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.memberships import find_components, shared
from threatlake.operators.skew import make_skew_joiner, prepare_for_skew_join
from threatlake.scratch import as_table, checkpoint

# Executors get this module's functions along with the task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERSHIPS_PER_TASK = 100_000
HOPS_BEFORE_SPLITTING = 6


def find_nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, per_task: int = MEMBERSHIPS_PER_TASK
) -> DataFrame:
    """`(node, hops, seed)` for each node that is a seed or reaches one; among equally near seeds the smallest.

    A breadth-first search by joins costs jobs for every hop, so one thin chain would set the cost for
    the whole graph. The graph is therefore split into components. Those with at most `per_task`
    memberships are searched inside a task, and only larger ones by joins. A few hops usually use up
    the core of a large one, so what is left of it is split again, each time after twice as many hops.
    """
    present = (
        memberships.select("node")
        .distinct()
        .join(seeds.select("node").distinct(), "node")
    )
    frontier = as_table(present.selectExpr("node", "0 AS hops", "node AS seed"))
    found = [frontier]
    for doubling in itertools.count():
        in_small, large = _split(memberships, frontier, per_task)
        found.append(in_small)
        if large is None:
            break
        hops = HOPS_BEFORE_SPLITTING << doubling
        levels = list(itertools.islice(_bfs_levels(large, frontier), hops))
        found += [_union_as_single_scan(levels)] if levels else []
        if len(levels) < hops:
            break
        memberships = as_table(
            large.join(
                _union_as_single_scan([frontier, *levels[:-1]]), "node", "left_anti"
            )
        )
        frontier = levels[-1]
    return reduce(DataFrame.unionByName, found)


def _split(
    memberships: DataFrame, frontier: DataFrame, per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Of the components that the frontier touches: all it reaches in the small, and the memberships of the large."""
    links = checkpoint(shared(memberships))
    nodes = find_components(links).join(frontier, "node", "left")
    links = checkpoint(
        make_skew_joiner(links, "node")(nodes).select(
            "component", "group", "node", "hops", "seed"
        )
    )
    sizes = checkpoint(
        links.groupBy("component")
        .agg(F.count("*").alias("size"), F.count("seed").alias("starts"))
        .where("starts > 0")
    )
    is_small = F.col("size") <= per_task
    in_small, large_ones = sizes.agg(
        F.sum(F.when(is_small, F.col("size"))), F.count_if(~is_small)
    ).first()
    sized = make_skew_joiner(links, "component", sizes.select("component", "size"))(
        sizes
    )

    bundles = max(
        (in_small or 0) // per_task, links.sparkSession.sparkContext.defaultParallelism
    )
    small = sized.where(is_small).withColumn(
        "bundle", F.pmod(F.xxhash64("component"), F.lit(bundles))
    )
    reached = small.groupBy("bundle").applyInArrow(
        _local_bfs, "node string, hops int, seed string"
    )
    return reached, (
        as_table(sized.where(~is_small).select("group", "node")) if large_ones else None
    )


def _bfs_levels(memberships: DataFrame, frontier: DataFrame) -> Iterator[DataFrame]:
    """The nodes at each further hop. A neighbour of one level can only have been seen on it or the one before."""
    nearest = [F.min("hops").alias("hops"), F.min("seed").alias("seed")]
    by_node = make_skew_joiner(memberships, "node")
    by_group = make_skew_joiner(memberships, "group")
    seen = frontier
    while True:
        groups = prepare_for_skew_join(by_node(frontier).groupBy("group").agg(*nearest))
        members = by_group(groups).groupBy("node").agg(*nearest)
        level = as_table(
            members.join(seen, "node", "left_anti").withColumn(
                "hops", F.col("hops") + 1
            )
        )
        if level.isEmpty():
            return
        yield level
        seen, frontier = frontier.union(level), level


def _union_as_single_scan(tables: list[DataFrame]) -> DataFrame:
    """The union of scratch tables as a single scan, so that the plan does not grow with their number."""
    paths = [unquote(file) for table in tables for file in table.inputFiles()]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def _local_bfs(links: pa.Table) -> pa.Table:
    """A breadth-first search of whole components that takes all nodes of a level at once."""
    nodes, groups = (
        links[name].combine_chunks().dictionary_encode() for name in ("node", "group")
    )
    node = nodes.indices.to_numpy()
    group = groups.indices.to_numpy()
    starts = links.append_column("number", nodes.indices).drop_null().sort_by("seed")
    frontier, origin = np.unique(starts["number"].to_numpy(), return_index=True)
    to_groups = _FrontierExpander(node, group)
    to_members = _FrontierExpander(group, node)
    to_members.reached[frontier] = True

    levels = []
    while len(frontier):
        frontier, origin = to_members(*to_groups(frontier, origin))
        levels.append(
            (frontier, origin, np.full(len(frontier), len(levels) + 1, np.int32))
        )
    reached, origin, further = map(np.concatenate, zip(*levels))
    start = starts.take(origin)
    hops = pc.add(start["hops"], further)
    return pa.table(
        {"node": nodes.dictionary.take(reached), "hops": hops, "seed": start["seed"]}
    )


class _FrontierExpander:
    """Follows memberships one way to what was not reached before, which gets the least origin that leads to it."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        self.targets = targets[np.argsort(sources)]
        self.counts = np.bincount(sources)
        self.ends = np.cumsum(self.counts)
        self.reached = np.zeros(targets.max() + 1, bool)

    def __call__(
        self, frontier: np.ndarray, origin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(origin)
        counts = self.counts[frontier[order]]
        places = np.repeat(
            self.ends[frontier[order]] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        targets, first = np.unique(self.targets[places], return_index=True)
        fresh = ~self.reached[targets]
        self.reached[targets] = True
        return targets[fresh], np.repeat(origin[order], counts)[first[fresh]]
