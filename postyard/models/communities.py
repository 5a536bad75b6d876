"""Detect tag communities (themes) by greedy modularity optimization on the co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.operators.skew import (
    TwoPhaseAggregate,
    LookupTable,
    with_group_aggregates,
)
from postyard.operators.tag_sets import (
    find_frequent_pairs,
    count_tags,
    extract_post_tags,
)
from postyard.session import write_with_metrics

# Maximum merge chain length resolved per level. Deeper nodes are deferred to the next level.
_MAX_CHAIN_LENGTH = 4


def find_communities(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return ``(tag, community, community_size)`` for tags sharing ``min_posts`` or more posts.

    Each tag starts in its own community. Each level merges communities and sums their edge weights,
    until no merge increases modularity. Merges follow edges, so a community is always connected.
    Each community is labelled with its smallest tag.
    """
    post_tags = extract_post_tags(posts)
    tags = LookupTable.of(count_tags(post_tags, min_posts))
    links = find_frequent_pairs(post_tags, tags, min_posts).selectExpr(
        "stack(2, tag_a, tag_b, tag_b, tag_a) AS (source, target)", "together AS weight"
    )
    graph = _CommunityGraph(links, tags)
    members = graph.links.selectExpr("source AS tag", "source AS node").distinct()
    while merges := graph.merges():
        merged = _iterative_left_join(members, merges, on="node", spread_by="tag")
        members = merged.selectExpr("tag", "ifnull(name, node) AS node")
        grouped_links = _relabel_edges(graph.links, merges).groupBy("source", "target")
        graph = _CommunityGraph(grouped_links.agg(expr("sum(weight) AS weight")), tags)
    communities = with_group_aggregates(
        members,
        ["node"],
        ["tag"],
        community=TwoPhaseAggregate("min", "tag"),
        community_size=TwoPhaseAggregate("sum", "1L"),
    )
    return communities.drop("node")


class _CommunityGraph:
    """A weighted graph of communities, with each edge stored in both directions.

    A community's ``volume`` is the sum of its edge weights. There are never more communities than
    tags, so the size of ``tags`` is an upper bound for any per-community lookup table.
    """

    def __init__(self, links: DataFrame, tags: LookupTable) -> None:
        self.links, metrics = write_with_metrics(links, weight="ifnull(sum(weight), 1)")
        self._total = metrics["weight"]
        self._tags = tags

    def merges(self) -> LookupTable | None:
        """Return the ``(node, name)`` merge mapping, or None if no merge increases modularity."""
        proposals = LookupTable.of(self._best_neighbours())
        if not proposals.count:
            return None
        groups = LookupTable.of(_resolve_merge_chains(proposals))
        accepted_nodes = self._gains_in_group(groups).where("gain > 0").select("node")
        accepted_merges = LookupTable.of(
            accepted_nodes.join(proposals.hinted(), "node")
        )
        if accepted_merges.count == groups.count:
            return groups
        if not accepted_merges.count:
            # Every group would be too large, so accept only the best proposal per merge target.
            best = proposals.rows.groupBy("name").agg(
                expr("max(struct(gain, node)).node AS node")
            )
            accepted_merges = LookupTable.of(best)
        return LookupTable.of(_resolve_merge_chains(accepted_merges))

    def _best_neighbours(self) -> DataFrame:
        """Return ``(node, name, gain)`` for each node's neighbour with the highest positive gain.

        To prevent cycles, keep a row only if the neighbour is larger by volume, then by label.
        """
        volumes = self._tags.bounding(
            self.links.groupBy("source").agg(expr("sum(weight) AS volume"))
        )
        target_volumes = volumes.select("source AS target", "volume AS target_volume")
        cross_links = volumes.join_to(
            self.links.where("source != target"), ["source"], ["target"]
        )
        gain_sql = self._gain("weight", "volume", "target_volume")
        return (
            target_volumes.join_to(cross_links, ["target"], spread_by=["source"])
            .groupBy("source", "volume")
            .agg(expr(f"max(struct({gain_sql}, target_volume, target)) AS best"))
            .where(
                "best.gain > 0 AND (best.target_volume, best.target) > (volume, source)"
            )
            .selectExpr("source AS node", "best.target AS name", "best.gain")
        )

    def _gains_in_group(self, groups: LookupTable) -> DataFrame:
        """Compute each community's modularity gain from merging with its entire proposed group.

        Unrelated communities may each gain slightly from merging with the same generic tags, yet
        reduce modularity substantially when they all end up in one group.
        """
        links = self.links.selectExpr(
            "*", "source AS node", "source != target AS leaves_node"
        )
        members = (
            _relabel_edges(links, groups)
            .groupBy("node", "source")
            .agg(
                expr("sum(weight) AS volume"),
                expr("sum(if(leaves_node AND source = target, weight, 0)) AS within"),
            )
        )
        volumes = members.groupBy("source").agg(expr("sum(volume) AS group_volume"))
        joined = self._tags.bounding(volumes).join_to(
            members, ["source"], spread_by=["node"]
        )
        return joined.selectExpr(
            "node", self._gain("within", "volume", "group_volume - volume")
        )

    def _gain(self, weight: str, volume: str, other_volume: str) -> str:
        """Build the SQL for a merge's modularity gain, from observed minus expected edge weight."""
        expected_weight = f"double({volume}) * ({other_volume}) / {self._total}"
        return f"2 * ({weight} - {expected_weight}) / {self._total} AS gain"


def _resolve_merge_chains(merges: LookupTable) -> DataFrame:
    """Map each community to its merge chain's root, if within ``_MAX_CHAIN_LENGTH`` hops."""
    next_hops = merges.select("node AS name", "name AS next")
    resolved = merges.rows.selectExpr("node", "name", "name AS next")
    for _ in range(_MAX_CHAIN_LENGTH):
        advanced = resolved.selectExpr("node", "ifnull(next, name) AS name")
        resolved = _iterative_left_join(
            advanced, next_hops, on="name", spread_by="node"
        )
    return resolved.where("next IS NULL").select("node", "name")


def _iterative_left_join(
    df: DataFrame, lookup: LookupTable, on: str, spread_by: str
) -> DataFrame:
    """Left join for use in loops. Materialize salted joins, as they read their input twice."""
    joined = lookup.join_to(df, [on], [spread_by], how="left")
    return joined if lookup.fits_broadcast else write_with_metrics(joined)[0]


def _relabel_edges(links: DataFrame, mapping: LookupTable) -> DataFrame:
    """Relabel ``source`` and ``target`` where the ``(node, name)`` mapping has a match."""
    relabelled = links
    for endpoint, other_endpoint in [("source", "target"), ("target", "source")]:
        labels = mapping.select(f"node AS {endpoint}", f"name AS {endpoint}_name")
        relabelled = labels.join_to(
            relabelled, [endpoint], spread_by=[other_endpoint], how="left"
        )
    endpoint_columns = {
        col: expr(f"ifnull({col}_name, {col})") for col in ("source", "target")
    }
    return relabelled.withColumns(endpoint_columns).drop("source_name", "target_name")
