"""Breadth-first search and shortest paths over a directed graph given as
adjacency lines ``node: n1 n2 ...``."""

from __future__ import annotations

import contextlib
import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ridgeline.operators.joins import (
    DEFAULT_HOT_KEY_ROWS,
    SALT,
    copy_for_hot_rows,
    fits_broadcast,
    hot_key_pieces,
    join_small,
    split_hot_rows,
)
from ridgeline.sources.sinks import write_text_lines
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import path_exists, work_path

STATE_SCHEMA = StructType(
    [StructField("node", LongType()), StructField("parent", LongType()), StructField("distance", IntegerType())]
)
# Nodes that are sent to all tasks in one round. A search can take many rounds,
# and what is sent passes through Spark's driver each time.
ROUND_BROADCAST_ROWS = 20_000

PATH_SCHEMA = StructType([StructField("step", IntegerType()), StructField("node", LongType())])


def adjacency_to_edges(lines: DataFrame) -> DataFrame:
    """``(src, dst)``: one directed edge per listed neighbour.

    The text before the first ':' is the node; the rest is split at runs of
    spaces with empty pieces dropped. Repeated neighbours and self-loops are
    kept; a line without neighbours gives no edge.
    """
    line = F.col("line")
    colon = F.instr(line, ":")
    src = F.trim(F.substring_index(line, ":", 1)).try_cast("long")
    rest = F.expr("substring(line, instr(line, ':') + 1)")
    pieces = F.filter(F.split(rest, " ", -1), lambda piece: piece != F.lit(""))
    edges = lines.where(colon > 0).select(src.alias("src"), F.explode(pieces).alias("dst_text"))
    return edges.select("src", F.col("dst_text").try_cast("long").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


class Links:
    """Directed edges saved in buckets by source, to be followed many times.

    The edges are shuffled once, when they are saved. A source with at least
    ``hot_key_rows`` edges is split over several buckets.
    """

    def __init__(self, edges: DataFrame, name: str, hot_key_rows: int):
        self.hot_sources = hot_key_pieces(edges, ["src"], hot_key_rows)
        buckets = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        path = work_path(edges.sparkSession, "links", name)
        # Without hot sources the salt is constant, and a join on it would not match the buckets.
        self.keys = ["src"] if self.hot_sources is None else ["src", SALT]
        split = edges if self.hot_sources is None else split_hot_rows(edges, self.hot_sources, ["src"])
        saved = split.repartition(buckets, *self.keys).write.bucketBy(buckets, *self.keys)
        saved.option("path", path).saveAsTable(name)
        self.table = edges.sparkSession.table(name)

    def follow(self, nodes: DataFrame, max_broadcast_rows: int = ROUND_BROADCAST_ROWS) -> DataFrame:
        """The edges that start at ``nodes(src, ...)``, with the nodes' columns.
        Few nodes are sent to all tasks, many are shuffled to the edges'
        buckets; the edges stay where they are."""
        if fits_broadcast(nodes, max_broadcast_rows):
            return self.table.join(F.broadcast(nodes), ["src"])
        if self.hot_sources is not None:
            nodes = copy_for_hot_rows(nodes, self.hot_sources, ["src"])
        return self.table.join(nodes.hint("merge"), self.keys)


@contextlib.contextmanager
def saved_links(edges: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> Iterator[Links]:
    """:class:`Links` under a table name that the catalog keeps for the block only."""
    name = f"links_{uuid.uuid4().hex}"
    try:
        yield Links(edges, name, hot_key_rows)
    finally:
        edges.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def bfs_distances(
    edges: DataFrame,
    source: int,
    state_path: str,
    max_hops: int = 6,
    target: int | None = None,
    resume: bool = False,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """``(node, parent, distance)`` for every node reachable from ``source``
    within ``max_hops`` edges; ``parent`` is the smallest node one step closer
    (NULL for the source).

    One round per hop: the frontier is joined to the edges, the smallest
    parent per reached node is a partial aggregate (so hub nodes cost one row
    per task), and nodes already seen are removed with an anti-join. Sources
    with at least ``hot_key_rows`` edges are split over several tasks. Each round appends
    its frontier to ``state_path`` as the partition ``distance=d``, which saves
    the search state and cuts the plan's lineage. The search stops at
    ``max_hops``, on an empty frontier, or once ``target`` is reached.

    With ``resume`` a search whose state is already at ``state_path`` (from
    the same source, for example before a driver restart) continues from its
    last saved round instead of starting again.
    """
    with saved_links(edges.select("src", "dst"), hot_key_rows) as links:
        return _search(links, edges.sparkSession, source, state_path, max_hops, target, resume)


def _search(
    links: Links, spark: SparkSession, source: int, state_path: str, max_hops: int, target: int | None, resume: bool
) -> DataFrame:
    def state() -> DataFrame:
        return spark.read.schema(STATE_SCHEMA).parquet(state_path)

    saved = resume and path_exists(spark, f"{state_path}/distance=0")
    if saved:
        distance = state().agg(F.max("distance")).first()[0]
    else:
        start = spark.createDataFrame([(int(source), None, 0)], STATE_SCHEMA)
        start.write.mode("overwrite").partitionBy("distance").parquet(state_path)
        distance = 0
    reached = target is not None and not state().where(F.col("node") == int(target)).isEmpty()
    while distance < max_hops and not reached:
        frontier = state().where(F.col("distance") == distance).select(F.col("node").alias("src"))
        candidates = links.follow(frontier).select(F.col("dst").alias("node"), F.col("src").alias("parent"))
        # The smallest parent per node first: a partial aggregate, so a node
        # that many frontier nodes link to arrives as one row per task.
        best = candidates.groupBy("node").agg(F.min("parent").alias("parent"))
        found = best.join(state().select("node"), "node", "left_anti")
        distance += 1
        found.withColumn("distance", F.lit(distance)).write.mode("append").partitionBy("distance").parquet(state_path)
        # An empty round writes no partition folder, so the frontier check is a file listing, not a job.
        if not path_exists(spark, f"{state_path}/distance={distance}"):
            break
        if target is not None:
            newest = state().where(F.col("distance") == distance)
            reached = not newest.where(F.col("node") == int(target)).isEmpty()
    return state()


def farthest_node(state: DataFrame) -> int | None:
    """The node with the greatest distance; ties go to the smallest id."""
    top = state.orderBy(F.desc("distance"), F.asc("node")).select("node").limit(1).collect()
    return top[0]["node"] if top else None


def shortest_path(state: DataFrame, target: int) -> DataFrame:
    """``(step, node)`` along the parents from ``target`` back to the source,
    numbered from 0 at the source. Empty when ``target`` was not reached.

    The walk takes one lookup per hop (at most the search's hop limit), each
    a filter on ``node`` pushed into the saved state's scan.
    """
    spark = state.sparkSession
    hit = state.where(F.col("node") == int(target)).select("parent", "distance").limit(1).collect()
    if not hit:
        return spark.createDataFrame([], PATH_SCHEMA)
    nodes = [int(target)]
    parent, distance = hit[0]["parent"], hit[0]["distance"]
    while parent is not None:
        nodes.append(int(parent))
        parent = state.where(F.col("node") == int(parent)).select("parent").limit(1).collect()[0]["parent"]
    steps = list(enumerate(reversed(nodes)))
    if len(steps) != distance + 1:
        raise ValueError("the saved search state is inconsistent: the parent chain does not match the distance")
    return spark.createDataFrame(steps, PATH_SCHEMA)


# Part of a node's rank that comes over its links.
DAMPING = 0.85

RANK_SCHEMA = StructType([StructField("node", LongType()), StructField("value", DoubleType())])


def graph_nodes(lines: DataFrame) -> DataFrame:
    """``(node)``: every id that starts a line or is listed as a neighbour, once."""
    starts = lines.where(F.instr("line", ":") > 0).select(
        F.trim(F.substring_index("line", ":", 1)).try_cast("long").alias("node")
    )
    listed = adjacency_to_edges(lines).select(F.col("dst").alias("node"))
    return starts.where(F.col("node").isNotNull()).unionByName(listed).distinct()


def page_rank(lines: DataFrame, state_path: str, damping: float = DAMPING, tolerance: float = 5e-3) -> DataFrame:
    """``(node, rank)``: PageRank of the graph given as adjacency lines.

    Every node starts with weight 1. Each round sends the weights of the last
    one over the links, damped and split evenly; a node's rank is its share of
    all weight that was ever sent. Weight that reaches a node without links
    ends there, which equals spreading it over all nodes, since only shares
    count. Each round is saved below ``state_path``.

    The rounds end when every single node has all its weight but ``tolerance``.
    If no node got more than a part c of its weight in round k, what is still to
    come is at most c * (k + 1) of any node's weight, however the links run.
    """
    spark = lines.sparkSession
    edges = adjacency_to_edges(lines).distinct()
    shares = edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    weights = graph_nodes(lines).select("node", F.lit(1.0).alias("value"))
    weights.withColumn("round", F.lit(0)).write.mode("overwrite").partitionBy("round").parquet(state_path)

    def saved() -> DataFrame:
        return spark.read.schema(RANK_SCHEMA).parquet(state_path)

    # No node can be done before the first check, as a part of at least damping ** round goes on along any path.
    number, check = 0, math.ceil(math.log(tolerance, damping))
    with saved_links(join_small(edges, shares, ["src"], max_broadcast_rows=ROUND_BROADCAST_ROWS)) as links:
        while path_exists(spark, f"{state_path}/round={number}"):
            if number == check:
                newest = F.sum(F.when(F.col("round") == number, F.col("value")))
                parts = saved().groupBy("node").agg((newest / F.sum("value")).alias("part"))
                missing = (parts.agg(F.max("part")).first()[0] or 0.0) * (number + 1)
                if missing <= tolerance:
                    break
                # Weight shrinks by the damping factor each round at most, on average.
                check += max(1, math.ceil(math.log(tolerance / missing, damping)))
            last = spark.read.schema(RANK_SCHEMA).parquet(f"{state_path}/round={number}")
            sent = links.follow(last.select(F.col("node").alias("src"), "value"))
            received = sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("value") * F.col("share")).alias("value"))
            number += 1
            received.withColumn("round", F.lit(number)).write.mode("append").partitionBy("round").parquet(state_path)
    total = saved().agg(F.sum("value")).first()[0]
    return saved().groupBy("node").agg((F.sum("value") / F.lit(total)).alias("rank"))


def path_between(edges: DataFrame, source: int, target: int, state_path: str, max_hops: int = 6) -> DataFrame:
    """``(step, node)`` of a shortest path from ``source`` to ``target`` of at
    most ``max_hops`` edges, numbered from 0; empty when there is none.

    Searches from both ends, forwards from the source and backwards from the
    target, each time from the side whose newest nodes are fewer. Each side then
    covers about half the distance, which on a graph with many links per node
    follows far fewer of them than a search from one end. Both searches are
    saved below ``state_path``.
    """
    spark = edges.sparkSession
    source, target = int(source), int(target)
    if source == target:
        return spark.createDataFrame([(0, source)], PATH_SCHEMA)
    pairs = edges.select("src", "dst").where("src != dst")
    backwards = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    with saved_links(pairs) as ahead, saved_links(backwards) as back:
        sides = [_Side(ahead, f"{state_path}/from_source", source), _Side(back, f"{state_path}/to_target", target)]
        while sum(side.distance for side in sides) < max_hops and all(side.newest for side in sides):
            side, other = sorted(sides, key=lambda s: s.newest)
            side.step()
            # The sides first meet at nodes both have just reached: any other was met before.
            met = side.frontier().join(other.frontier(), "node", "left_semi").agg(F.min("node")).first()[0]
            if met is not None:
                halves = [shortest_path(s.state(), met) for s in sides]
                first, second = ([row.node for row in half.orderBy("step").collect()] for half in halves)
                return spark.createDataFrame(list(enumerate(first + second[-2::-1])), PATH_SCHEMA)
    return spark.createDataFrame([], PATH_SCHEMA)


class _Side:
    """One end of :func:`path_between`: a search that goes one hop at a time."""

    def __init__(self, links: Links, path: str, start: int):
        self.links, self.path, self.start = links, path, start
        self.distance, self.newest = 0, 1
        self._search(False)

    def _search(self, resume: bool) -> None:
        _search(self.links, self.links.table.sparkSession, self.start, self.path, self.distance, None, resume)

    def state(self) -> DataFrame:
        return self.links.table.sparkSession.read.schema(STATE_SCHEMA).parquet(self.path)

    def frontier(self) -> DataFrame:
        return self.state().where(F.col("distance") == self.distance).select("node")

    def step(self) -> None:
        self.distance += 1
        self._search(True)
        self.newest = self.frontier().count()


# Runners over a folder of tables.

DEFAULT_SOURCE = 1


def _state_path(
    spark: SparkSession, tables_dir: str, job: str, source: int, max_hops: int, target: int | None
) -> str:
    # Each job keeps its own state folder, so one job's rerun never rewrites
    # files another job's result is reading.
    name = f"source={source}-hops={max_hops}-target={'none' if target is None else target}"
    return work_path(spark, "out", dataset_tag(tables_dir), job, "search_state", name)


def run_adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges of the link graph."""
    return adjacency_to_edges(read_table(spark, tables_dir, "link_lines"))


def run_bfs_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and parents of all nodes within six hops of node 1."""
    edges = adjacency_to_edges(read_table(spark, tables_dir, "link_lines"))
    state_path = _state_path(spark, tables_dir, "bfs_distances", DEFAULT_SOURCE, 6, None)
    return bfs_distances(edges, DEFAULT_SOURCE, state_path)


def run_shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest path from node 1 to the farthest node within six hops,
    written as text lines from the source."""
    edges = adjacency_to_edges(read_table(spark, tables_dir, "link_lines"))
    state_path = _state_path(spark, tables_dir, "shortest_path", DEFAULT_SOURCE, 6, None)
    state = bfs_distances(edges, DEFAULT_SOURCE, state_path)
    target = farthest_node(state)
    path = shortest_path(state, target if target is not None else DEFAULT_SOURCE)
    # Beside the search state, which a restart resumes from.
    out = work_path(spark, "out", dataset_tag(tables_dir), "shortest_path_report")
    write_text_lines(path, out, ["node"], order_by=["step"])
    return path


def run_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every node of the link graph."""
    state_path = work_path(spark, "out", dataset_tag(tables_dir), "page_rank")
    return page_rank(read_table(spark, tables_dir, "link_lines"), state_path)


# DuckDB statements over ``link_lines`` that state what the jobs return.
ADJACENCY_TO_EDGES_SQL = """
WITH split AS (
  SELECT TRY_CAST(trim(split_part(line, ':', 1)) AS BIGINT) AS src,
         string_split(substring(line, strpos(line, ':') + 1), ' ') AS pieces
  FROM link_lines WHERE strpos(line, ':') > 0)
SELECT src, TRY_CAST(piece AS BIGINT) AS dst
FROM (SELECT src, unnest(pieces) AS piece FROM split)
WHERE piece <> '' AND src IS NOT NULL AND TRY_CAST(piece AS BIGINT) IS NOT NULL
"""


def bfs_distances_sql(source: int = DEFAULT_SOURCE, max_hops: int = 6) -> str:
    """DuckDB statement for :func:`bfs_distances` without a target, one CTE per hop."""
    parts = [
        f"edges AS ({ADJACENCY_TO_EDGES_SQL})",
        f"l0 AS (SELECT {source}::BIGINT AS node, NULL::BIGINT AS parent, 0 AS distance)",
    ]
    seen = ["SELECT node FROM l0"]
    for d in range(1, max_hops + 1):
        parts.append(
            f"l{d} AS (SELECT e.dst AS node, min(e.src) AS parent, {d} AS distance FROM l{d - 1} f "
            f"JOIN edges e ON e.src = f.node WHERE e.dst NOT IN ({' UNION ALL '.join(seen)}) GROUP BY e.dst)"
        )
        seen.append(f"SELECT node FROM l{d}")
    union = " UNION ALL ".join(f"SELECT * FROM l{d}" for d in range(max_hops + 1))
    return "WITH " + ",\n".join(parts) + f"\nSELECT node, parent, distance FROM ({union})"


BFS_DISTANCES_SQL = bfs_distances_sql()
