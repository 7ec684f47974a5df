"""Graph algorithms as iterative joins. Each runs to convergence, regardless of path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.operators.skew import HotKeys, salted_join
from recordloom.workspace import release_staged, stage, stage_and_count

_LEVELS_PER_UNION = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given undirected edges ``(node, other)``.

    A component is identified by one of its nodes. Each iteration contracts every node into its
    lowest-priority neighbour and drops completed components. Random priorities shrink any graph by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The result is a staged table.
    """
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    bidirectional = F.inline(F.array(F.struct("node", "other"), reversed_edge))
    edges, n_edges = stage_and_count(
        edges.filter("node != other").select(bidirectional).distinct()
    )
    iterations = []
    while n_edges or not iterations:
        leaders, n_nodes = stage_and_count(_select_leaders(edges, len(iterations)))
        iterations.append((leaders, n_nodes))
        contracted, n_edges = stage_and_count(_contract_edges(edges, n_edges, leaders))
        release_staged(edges)
        edges = contracted
    release_staged(edges)

    components, _ = iterations[-1]
    for leaders, n_nodes in reversed(iterations[:-1]):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = salted_join(leaders, final_labels, ["component"], n_nodes, "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    if len(iterations) > 1:
        components, _ = stage(components)
        release_staged(*(leaders for leaders, _ in iterations))
    return components


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Return each chain's ``end`` and the ``hops`` to it, given one ``target`` per ``node``.

    Both are null if the chain enters a cycle. Uses pointer jumping: each iteration doubles the
    distance covered and writes only the chains that were still unresolved.
    """
    initial = pointers.selectExpr(
        "node", "target AS end", "1L AS hops", "false AS done"
    )
    n_unresolved = F.count_if(~F.col("done"))
    chains, counts = stage(initial, n_open=n_unresolved)
    prev_tables, prev_n_unresolved = [], None

    def union_chains() -> DataFrame:
        return _union([chains, *(table.filter("done") for table in prev_tables)])

    # Chains resolve in order of length, so if an iteration resolves none, only cycles remain.
    while counts["n_open"] not in (0, prev_n_unresolved):
        prev_n_unresolved = counts["n_open"]
        successors = union_chains().selectExpr(
            "node AS end", "struct(end, hops, done) AS onward"
        )
        joined = salted_join(
            chains.filter("NOT done"), successors, ["end"], counts["n_open"], "left"
        )
        advanced = joined.selectExpr(
            "node",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.done, true) AS done",
        )
        prev_tables.append(chains)
        chains, counts = stage(advanced, n_open=n_unresolved)
    columns = "node", "if(done, end, NULL) AS end", "if(done, hops, NULL) AS hops"
    result, _ = stage(union_chains().selectExpr(*columns))
    release_staged(chains, *prev_tables)
    return result


def compute_hop_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Run a breadth-first search in which nodes are neighbours if they share a group.

    Given ``sources(node)`` and ``memberships(node, group)``, returns each reachable ``node`` with
    its ``hops`` and ``via``, its smallest predecessor on a shortest path. The search joins through
    the groups, so node pairs within a group are never materialized.
    """
    memberships, counts = stage(memberships)
    hot_nodes = HotKeys(memberships, ["node"], counts["n_rows"])
    hot_groups = HotKeys(memberships, ["group"], counts["n_rows"])
    frontier, counts = stage(
        sources.selectExpr("node", "0 AS hops", "nullif(node, node) AS via")
    )
    finalized, levels, hops = [], [frontier], 0
    while counts["n_rows"]:
        hops += 1
        frontier_memberships = hot_nodes.join(
            memberships, frontier.select("node"), ["node"]
        )
        groups = frontier_memberships.groupBy("group").agg(F.min("node").alias("via"))
        neighbours = hot_groups.join(memberships, groups, ["group"]).select(
            "node", "via"
        )
        # Any neighbour that was already visited must be in the current or previous level.
        visited = _union(levels[-2:]).select("node")
        nodes = neighbours.unionByName(visited, allowMissingColumns=True).groupBy(
            "node"
        )
        nodes = nodes.agg(
            F.min("via").alias("via"), F.every(F.isnotnull("via")).alias("unseen")
        )
        frontier, counts = stage(
            nodes.filter("unseen").selectExpr("node", f"{hops} AS hops", "via")
        )
        levels.append(frontier)
        if len(levels) > _LEVELS_PER_UNION:
            # Prune completed levels so that long paths do not keep rescanning the whole graph.
            completed, _ = stage(_union(levels[:-1]))
            pruned, _ = stage(
                hot_nodes.join(memberships, completed.select("node"), ["node"], "anti")
            )
            release_staged(memberships, *levels[:-1])
            memberships, levels = pruned, levels[-1:]
            finalized.append(completed)
    release_staged(memberships)
    return _union(finalized + levels)


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the lowest-priority node among itself and its neighbours.

    Priorities are reused for two iterations, the number needed to contract a star. The initial
    priorities are the node IDs, so a star centred on its smallest node contracts immediately.
    """
    if (seed := iteration // 2) == 0:
        return edges.groupBy("node").agg(
            F.min(F.least("node", "other")).alias("component")
        )
    candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(*candidates))["name"].alias("component")
    )


def _contract_edges(edges: DataFrame, n_edges: int, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    hot_nodes = HotKeys(edges, ["node"], n_edges)
    # Keep both endpoints until the second join is salted: identical rows would get the same salt.
    with_leader = hot_nodes.join(edges, leaders, ["node"])
    swapped = with_leader.selectExpr(
        "other AS node", "node AS other", "component AS far_component"
    )
    relabelled = hot_nodes.join(swapped, leaders, ["node"]).filter(
        "component != far_component"
    )
    return relabelled.selectExpr(
        "component AS node", "far_component AS other"
    ).distinct()


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
