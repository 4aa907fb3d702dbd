"""The large-scale shape of a directed graph: its core of nodes that all reach
each other, what leads into the core, what it leads to, and the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small
from ridgeline.plans.graph import Links, adjacency_to_edges, graph_nodes, saved_links
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import path_exists, work_path

# Nodes without links in or out are taken off again as long as this part of the links goes with them.
TRIM_PART = 0.1


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path``, which cuts their lineage."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _spread(links: Links, start: DataFrame, state_path: str) -> DataFrame:
    """Carry ``start(node, mark)`` along the links until nothing changes; every
    node ends with the smallest mark that reaches it. Each round is saved and
    follows only the nodes that got a smaller mark in the last one."""
    spark = start.sparkSession

    def saved(folder: str = "") -> DataFrame:
        return spark.read.schema(start.schema).parquet(state_path + folder)

    start.withColumn("round", F.lit(0)).write.mode("overwrite").partitionBy("round").parquet(state_path)
    number = 0
    while path_exists(spark, f"{state_path}/round={number}"):
        newest = saved(f"/round={number}").select(F.col("node").alias("src"), "mark")
        arrived = links.follow(newest).groupBy(F.col("dst").alias("node")).agg(F.min("mark").alias("mark"))
        known = saved().groupBy("node").agg(F.min("mark").alias("known"))
        better = arrived.join(known, "node", "left").where("known IS NULL OR mark < known").drop("known")
        number += 1
        better.withColumn("round", F.lit(number)).write.mode("append").partitionBy("round").parquet(state_path)
    return saved().groupBy("node").agg(F.min("mark").alias("mark"))


def _without_ends(links: DataFrame, path: str) -> tuple[DataFrame, int]:
    """The links that can lie on a cycle as far as their ends' own links tell, and their number."""
    count = links.count()
    for step in range(count):
        inner = links.select(F.col("src").alias("node")).intersect(links.select(F.col("dst").alias("node")))
        kept = links.join(inner.toDF("src"), "src", "left_semi").join(inner.toDF("dst"), "dst", "left_semi")
        links, before = _saved(kept.select("src", "dst"), f"{path}/trim{step}"), count
        count = links.count()
        if before - count <= TRIM_PART * before:
            break
    return links, count


def strong_components(edges: DataFrame, state_path: str) -> DataFrame:
    """``(node, component)`` of every node that reaches another one and is reached
    by it: the smallest id among the nodes for which that holds.

    Every node starts with a mark of its own and takes over the smallest one that
    reaches it. Nodes of one component get the same mark, and those that lead
    back to the mark's owner are the owner's component. The others go into the
    next pass, with the links between equal marks only. Well-linked nodes have
    the smallest marks, so the first pass finds the core; among equals chance
    decides, which keeps the passes few on chains of components.
    """
    spark = edges.sparkSession
    pairs = edges.where("src != dst").select("src", "dst").distinct()
    ends = pairs.select(F.col("src").alias("node"), F.lit(1).alias("out")).unionByName(
        pairs.select(F.col("dst").alias("node"), F.lit(0).alias("out"))
    )
    busy = F.least(F.sum("out"), F.count(F.lit(1)) - F.sum("out"))
    marks = _saved(
        ends.groupBy("node").agg((-busy).alias("rank")).select("node", F.struct("rank", F.xxhash64("node").alias("chance"), "node").alias("mark")),
        f"{state_path}/marks",
    )
    found_path, number = f"{state_path}/found", 0
    spark.createDataFrame([], "node long, owner long").write.mode("overwrite").parquet(found_path)
    left, count = _without_ends(_saved(pairs, f"{state_path}/links"), f"{state_path}/pass0")
    while count:
        path = f"{state_path}/pass{number}"
        taking_part = left.select(F.col("src").alias("node")).distinct()
        with saved_links(left) as ahead:
            reached = _saved(_spread(ahead, marks.join(taking_part, "node", "left_semi"), f"{path}/ahead"), f"{path}/marks")
        owners = reached.select("node", F.col("mark.node").alias("owner"))
        same = left.join(owners.toDF("src", "src_owner"), "src").join(owners.toDF("dst", "dst_owner"), "dst")
        inside = _saved(same.where("src_owner = dst_owner").select("src", "dst"), f"{path}/inside")
        with saved_links(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) as back:
            own = owners.where("node = owner").select("node", F.col("owner").alias("mark"))
            found = _saved(_spread(back, own, f"{path}/back").toDF("node", "owner"), f"{path}/found")
        found.write.mode("append").parquet(found_path)
        rest = inside.join(found.select(F.col("node").alias("src")), "src", "left_anti").join(
            found.select(F.col("node").alias("dst")), "dst", "left_anti"
        )
        number += 1
        left, count = _without_ends(_saved(rest.select("src", "dst"), f"{path}/left"), f"{state_path}/pass{number}")
    found = spark.read.schema("node long, owner long").parquet(found_path)
    names = found.groupBy("owner").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    return join_small(found, names.drop("nodes"), ["owner"]).select("node", "component")


def link_regions(lines: DataFrame, state_path: str) -> DataFrame:
    """``(node, component, region)`` of every node of the adjacency lines.

    ``component`` is the smallest id among the nodes that it reaches and that
    reach it. The core is the component with the most nodes, of equal ones that
    with the smallest id. ``region`` is ``core``, ``in`` for nodes that lead to
    the core, ``out`` for those it leads to, or ``other``. Paths may have any
    length; the steps are saved below ``state_path``.
    """
    edges = _saved(adjacency_to_edges(lines).where("src != dst").distinct(), f"{state_path}/edges")
    linked = strong_components(edges, f"{state_path}/components")
    nodes = graph_nodes(lines).join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    nodes = _saved(nodes, f"{state_path}/nodes")
    largest = nodes.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    core = F.col("component") == F.lit(largest["component"] if largest else None).cast("long")
    start = nodes.where(core).select("node", F.lit(0).alias("mark"))
    with saved_links(edges) as ahead:
        after = _spread(ahead, start, f"{state_path}/after")
    with saved_links(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) as back:
        before = _spread(back, start, f"{state_path}/before")
    placed = nodes.join(after.select("node", F.lit(True).alias("is_after")), "node", "left").join(
        before.select("node", F.lit(True).alias("is_before")), "node", "left"
    )
    region = F.when(core, "core").when(F.col("is_before"), "in").when(F.col("is_after"), "out").otherwise("other")
    return placed.select("node", "component", region.alias("region"))


def run_link_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regions of the link graph."""
    state = work_path(spark, "out", dataset_tag(tables_dir), "link_regions")
    return link_regions(read_table(spark, tables_dir, "link_lines"), state)
