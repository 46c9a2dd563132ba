"""Fast paths for hot groups: groups of near-duplicates large enough to span many blocks.

Each fast path returns link reports in the same format as the tiled comparison, plus the nodes whose
``component`` is already known. Pairs within such a component do not need to be compared.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.llm.links import block_id, connected_components
from focuslake.llm.steps import attach, checkpoint_step


def find_cliques(
    hot_groups: DataFrame, shingle_sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Find documents similar enough to their group's core that they must form a clique.

    The core is the set of shingles found in most of the group. The overlap of two sets is at least
    the sum of their overlaps with the core, minus the core size. If each covers its half of the
    required overlap, the pair is linked, so link counts can be derived without pairwise comparison.
    """
    postings = attach(
        shingle_sets, hot_groups.select("node", "leader", "copies"), "node"
    ).select("leader", "node", "size", "copies", F.explode("shingles").alias("shingle"))
    group_sizes = checkpoint_step(
        hot_groups.groupBy("leader").agg(F.count("*").alias("heads"))
    )
    shingle_counts = postings.groupBy("leader", "shingle").count()
    core_shingles = checkpoint_step(
        shingle_counts.join(group_sizes, "leader").filter("2 * count > heads")
    )
    core_sizes = checkpoint_step(
        core_shingles.groupBy("leader").agg(F.count("*").alias("core"))
    )
    clique_members = checkpoint_step(
        postings.join(core_shingles, ["leader", "shingle"])
        .groupBy("leader", "node", "size", "copies")
        .agg(F.count("*").alias("held"))
        .join(core_sizes, "leader")
        .filter(f"{100 + percent} * (2 * held - core) >= {2 * percent} * size")
    )
    clique_stats = clique_members.groupBy("leader").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    reports = checkpoint_step(
        clique_members.join(checkpoint_step(clique_stats), "leader").selectExpr(
            "node", "root", "total - copies as links"
        )
    )
    return reports, reports.selectExpr("node", "root as component")


def find_large_components(
    hot_groups: DataFrame, compare: Callable[[DataFrame], DataFrame], min_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Find connected components of more than ``min_docs`` documents, however sparsely linked.

    Each group is hash-partitioned into blocks with two salts and compared only within blocks. The
    partitionings overlap enough to connect nearly all of a large component. Link counts are partial.
    """
    block = block_id(
        F.struct("leader", "deal"), F.pmod(F.xxhash64("deal", "node"), "parts")
    )
    salted = hot_groups.withColumn("deal", F.explode(F.lit([0, 1])))
    reports = compare(salted.withColumns({"block": block, "other_block": block}))
    components = connected_components(reports.filter("root < node"))
    large_components = checkpoint_step(
        components.groupBy("component").count().filter(F.col("count") > min_docs)
    )
    return reports, components.join(large_components, "component", "left_semi")
