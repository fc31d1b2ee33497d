"""Averaging over each node's distinct neighbours in a membership graph (see `operators.memberships`).

Summing group totals would count a neighbour once per shared group, and enumerating all pairs is quadratic
in group size. Instead, each neighbourhood is partitioned into disjoint *pools* of nodes, whose totals are
computed once and reused:

* A node's wide groups (those above a size threshold) are ordered by descending size, and each contributes a
  *layer*: its members that are in none of the preceding groups. Nodes whose group lists have a common prefix share
  those layers. A huge group therefore has one layer per distinct prefix of larger groups, regardless of how many
  small groups its members belong to.
* The remaining neighbours come from narrow groups, a bounded number per membership, and form singleton pools.

Nodes with exactly the same set of wide groups form an equivalence class (the `kind` column), and layers are
computed per class rather than per node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.memberships import shared
from threatlake.operators.ordered import with_preceding_sum
from threatlake.operators.skew import make_skew_joiner
from threatlake.scratch import as_table
from threatlake.session import run_concurrently

MAX_NARROW_GROUP_SIZE = 8
_STEPS_PER_CHECKPOINT = 5


def propagate_scores(
    memberships: DataFrame,
    priors: DataFrame,
    damping: float,
    num_steps: int,
    max_narrow_size: int = MAX_NARROW_GROUP_SIZE,
) -> DataFrame:
    """Return `(node, score, neighbours)` for each `(node, prior)` row of `priors`, which must cover all members.

    Scores are initialized to the priors. Each step synchronously updates every score to
    `(1 - damping) * prior + damping * mean neighbour score`. Isolated nodes keep their prior.
    `num_steps` must be at least 1.
    """
    spark = memberships.sparkSession
    members, readers = build_pools(as_table(shared(memberships)), max_narrow_size)
    join_members, join_readers = run_concurrently(
        spark,
        lambda: make_skew_joiner(as_table(members), "node"),
        lambda: make_skew_joiner(as_table(readers.join(priors, "node")), "pool"),
    )
    scores = priors.selectExpr("node", "prior AS score")
    for step in range(num_steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = as_table(scores)
        totals = (
            join_members(scores)
            .groupBy("pool")
            .agg(F.expr("sum(score) AS total"), F.expr("count(*) AS nodes"))
        )
        scores = (
            join_readers(totals)
            .groupBy("node")
            .agg(
                F.expr(
                    f"{1 - damping}D * max(prior) + {damping}D * sum(sign * total) / sum(sign * nodes) AS score"
                ),
                F.expr("sum(sign * nodes) AS neighbours"),
            )
        )
    return priors.join(scores, "node", "left").selectExpr(
        "node",
        "coalesce(score, prior) AS score",
        "coalesce(neighbours, 0) AS neighbours",
    )


def build_pools(
    links: DataFrame, max_narrow_size: int = MAX_NARROW_GROUP_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Partition the neighbourhoods in the output of `shared` into pools, and return `(members, readers)`.

    `members` is `(node, pool)` and lists the nodes in each pool. `readers` is `(node, pool, sign)` and lists the
    pools that make up each node's neighbourhood, where `sign` says whether to add or subtract the pool's total.
    """
    # Identify a set of groups by the sum of their 80-bit hashes, since a high-degree node has too many to collect.
    low, high = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "group"), 24).cast(
            "decimal(13, 0)"
        )
        for seed in (0, 1)
    )
    group_hash = (high * 2**40 + low + 1).cast("decimal(25, 0)")
    sort_key = F.struct((-F.col("size")).alias("rank"), "group")
    wide_links = links.where(F.col("size") > max_narrow_size).select(
        "node", "group", sort_key.alias("place"), group_hash.alias("code")
    )
    node_classes = as_table(
        wide_links.groupBy("node").agg(
            F.expr("struct(count(*) AS groups, sum(code) AS code) AS kind")
        )
    )
    prefix_sums = with_preceding_sum(
        wide_links, ["node"], ["place"], F.col("code"), "earlier"
    ).join(node_classes, "node")
    node_layers = as_table(
        prefix_sums.selectExpr(
            "node", "kind", "group", "place", "'layer ' || (earlier + code) AS pool"
        )
    )
    class_groups = as_table(node_layers.select("kind", "group", "place").distinct())

    layers = node_layers.groupBy("pool", "group").agg(F.min("kind").alias("own"))
    layer_candidates = as_table(make_skew_joiner(class_groups, "group")(layers))
    narrow_links = links.where(F.col("size") <= max_narrow_size)
    narrow_pairs = as_table(
        narrow_links.join(narrow_links.selectExpr("group", "node AS other"), "group")
        .where("node != other")
        .select("node", "other")
        .distinct()
        .join(node_classes.toDF("node", "own"), "node", "left")
        .join(node_classes.toDF("other", "kind"), "other", "left")
    )
    both_in_wide_groups = F.col("own").isNotNull() & F.col("kind").isNotNull()
    pair_cols = ["own", "kind"]
    maybe_in_layers = narrow_pairs.where(both_in_wide_groups)
    first_shared = _first_shared_groups(
        layer_candidates.select(pair_cols).union(maybe_in_layers.select(pair_cols)),
        class_groups,
    )
    layer_members = layer_candidates.join(first_shared, [*pair_cols, "place"]).join(
        node_classes, "kind"
    )
    singletons = maybe_in_layers.join(first_shared, pair_cols, "left_anti").unionByName(
        narrow_pairs.where(~both_in_wide_groups)
    )

    members = [
        links.selectExpr("node", "'node ' || node AS pool").distinct(),
        layer_members.select("node", "pool"),
    ]
    readers = [
        singletons.selectExpr("node", "'node ' || other AS pool", "1 AS sign"),
        node_layers.selectExpr("node", "pool", "1"),
        # Subtract the node itself: it is in its own first layer but is not its own neighbour.
        node_classes.selectExpr("node", "'node ' || node", "-1"),
    ]
    return reduce(DataFrame.union, members), reduce(DataFrame.union, readers)


def _first_shared_groups(pairs: DataFrame, class_groups: DataFrame) -> DataFrame:
    """Return `(own, kind, place)` for the first wide group that each pair of classes shares.

    Only the groups of the class that has fewer of them are expanded.
    """
    return as_table(
        pairs.distinct()
        .selectExpr("*", "least(own, kind) AS fewer", "greatest(own, kind) AS more")
        .join(class_groups.withColumnRenamed("kind", "fewer"), "fewer")
        .join(
            class_groups.withColumnRenamed("kind", "more"),
            ["more", "group"],
            "left_semi",
        )
        .groupBy("own", "kind")
        .agg(F.min("place").alias("place"))
    )
