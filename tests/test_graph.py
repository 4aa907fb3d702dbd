import random
from collections import deque

import pytest
from pyspark.sql import Row

from ridgeline.plans import graph as gr
from ridgeline.sources.tables import read_table
from tests.oracle import assert_same_rows


def _edges(spark, lines):
    return gr.adjacency_to_edges(spark.createDataFrame([Row(line=l) for l in lines]))


def brute_force_bfs(edges, source, max_hops, target=None):
    out = {source: (None, 0)}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        d = out[node][1]
        if d == max_hops or (target is not None and target in out and out[target][1] <= d):
            continue
        for dst in sorted({b for a, b in edges if a == node}):
            if dst not in out:
                parents = [a for a, b in edges if b == dst and a in out and out[a][1] == d]
                out[dst] = (min(parents), d + 1)
                queue.append(dst)
    if target is not None and target in out:
        out = {n: v for n, v in out.items() if v[1] <= out[target][1]}
    return {n: v for n, v in out.items()}


def test_edges_hand_worked(spark):
    edges = _edges(spark, ["1: 2 3", "2: 4", "3: 4 1", "4:", "5: 1", "7:  7 7 ", "junk"])
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (5, 1), (7, 7), (7, 7)]


def test_bfs_and_paths_hand_worked(spark, tmp_path):
    edges = _edges(spark, ["1: 2 3", "2: 4", "3: 4 1", "4:", "5: 1"])
    state = gr.bfs_distances(edges, 1, str(tmp_path / "a"), target=4)
    assert sorted(tuple(r) for r in state.collect()) == [(1, None, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]
    assert [tuple(r) for r in gr.shortest_path(state, 4).orderBy("step").collect()] == [(0, 1), (1, 2), (2, 4)]
    assert gr.shortest_path(state, 5).count() == 0
    alone = gr.bfs_distances(edges, 1, str(tmp_path / "b"), target=1)
    assert [tuple(r) for r in gr.shortest_path(alone, 1).collect()] == [(0, 1)]
    chain = _edges(spark, [f"{i}: {i + 1}" for i in range(7)])
    reach = {r["node"]: r["distance"] for r in gr.bfs_distances(chain, 0, str(tmp_path / "c")).collect()}
    assert reach.get(6) == 6 and 7 not in reach
    lonely = gr.bfs_distances(chain, 99, str(tmp_path / "d"))
    assert [tuple(r) for r in lonely.collect()] == [(99, None, 0)]


def test_bfs_against_brute_force(spark, sf0001, tmp_path):
    edges = gr.adjacency_to_edges(read_table(spark, sf0001, "link_lines"))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    for target in (None, 5):
        got = {r["node"]: (r["parent"], r["distance"])
               for r in gr.bfs_distances(edges, 1, str(tmp_path / f"t{target}"), target=target).collect()}
        assert got == brute_force_bfs(pairs, 1, 6, target)


@pytest.mark.parametrize(
    "runner, sql",
    [(gr.run_adjacency_to_edges, gr.ADJACENCY_TO_EDGES_SQL), (gr.run_bfs_distances, gr.BFS_DISTANCES_SQL)],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_shortest_path_walks_parents(spark, sf001):
    path = [r["node"] for r in gr.run_shortest_path(spark, sf001).orderBy("step").collect()]
    state = {r["node"]: (r["parent"], r["distance"]) for r in gr.run_bfs_distances(spark, sf001).collect()}
    far = max(state.values(), key=lambda v: v[1])[1]
    assert path[0] == 1 and state[path[-1]][1] == far == len(path) - 1
    assert path[-1] == min(n for n, v in state.items() if v[1] == far)
    for a, b in zip(path, path[1:]):
        assert state[b][0] == a


def test_resumed_search_equals_a_fresh_one(spark, sf0001, tmp_path):
    edges = gr.adjacency_to_edges(read_table(spark, sf0001, "link_lines"))
    path = str(tmp_path / "resumed")
    gr.bfs_distances(edges, 1, path, max_hops=2)
    resumed = {tuple(r) for r in gr.bfs_distances(edges, 1, path, max_hops=5, resume=True).collect()}
    fresh = {tuple(r) for r in gr.bfs_distances(edges, 1, str(tmp_path / "fresh"), max_hops=5).collect()}
    assert resumed == fresh


def test_split_hub_sources_give_the_same_search(spark, sf0001, tmp_path):
    edges = gr.adjacency_to_edges(read_table(spark, sf0001, "link_lines"))
    plain = {tuple(r) for r in gr.bfs_distances(edges, 1, str(tmp_path / "plain")).collect()}
    # Every source with 20 or more edges is split into pieces of 20.
    split = {tuple(r) for r in gr.bfs_distances(edges, 1, str(tmp_path / "split"), hot_key_rows=20).collect()}
    assert split == plain


@pytest.mark.parametrize("hot_key_rows", [20, 1_000_000])
def test_saved_edges_are_not_shuffled_again(spark, sf0001, hot_key_rows):
    edges = gr.adjacency_to_edges(read_table(spark, sf0001, "link_lines"))
    nodes = edges.select("src").distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with gr.saved_links(edges, hot_key_rows) as links:
            followed = links.follow(nodes, max_broadcast_rows=0)
            plan = followed._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in plan and followed.count() == edges.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_many_nodes_are_not_sent_to_all_tasks(spark):
    edges = spark.range(30_000).selectExpr("id AS src", "id + 1 AS dst")
    with gr.saved_links(edges) as links:
        followed = links.follow(edges.select("src"))
        assert "Broadcast" not in followed._jdf.queryExecution().executedPlan().toString()
        assert followed.count() == 30_000


def test_page_rank_of_small_graphs(spark, tmp_path):
    lines = spark.createDataFrame([("1: 2 2 3",), ("2: 3",), ("3:",), ("4: 4",), ("junk",)], "line string")
    got = {r["node"]: r["rank"] for r in gr.page_rank(lines, str(tmp_path / "ranks")).collect()}
    rank = dict.fromkeys((1, 2, 3, 4), 0.25)
    for _ in range(200):
        base = 0.15 / 4 + 0.85 * rank[3] / 4
        rank = {1: base, 2: base + 0.425 * rank[1], 3: base + 0.425 * rank[1] + 0.85 * rank[2], 4: base + 0.85 * rank[4]}
    assert got == pytest.approx(rank, rel=0.01)
    assert sum(got.values()) == pytest.approx(1)


def test_ranks_are_exact_at_the_end_of_a_chain(spark, tmp_path):
    # A star of many pages that link to node 1, where a chain begins.
    chain = [f"{i}: {i + 1}" for i in range(1, 60)]
    lines = spark.createDataFrame([(line,) for line in [*chain, *(f"{i}: 1" for i in range(100, 20_100))]], "line string")
    got = {row.node: row.rank for row in gr.page_rank(lines, str(tmp_path / "ranks")).collect()}
    weights, weight = {i: 1.0 for i in range(100, 20_100)}, 20_000.0
    for node in range(1, 61):
        weight = weights[node] = 1 + 0.85 * weight
    total = sum(weights.values())
    assert got == pytest.approx({node: value / total for node, value in weights.items()}, rel=0.01)


@pytest.mark.parametrize("seed", range(3))
def test_paths_from_both_ends_are_as_short_as_any(spark, tmp_path, seed):
    chance = random.Random(seed)
    links = {(chance.randrange(60), chance.randrange(60)) for _ in range(110)}
    edges = spark.createDataFrame(sorted(links), "src long, dst long")
    distance, level = {0: 0}, [0]
    while level:
        level = sorted({b for a, b in links if a in level} - distance.keys())
        distance |= dict.fromkeys(level, max(distance.values()) + 1)
    for target in [0, 999, *chance.sample(range(60), 3)]:
        path = [row.node for row in gr.path_between(edges, 0, target, str(tmp_path / str(target)), max_hops=5).orderBy("step").collect()]
        if distance.get(target, 99) > 5:
            assert path == []
        else:
            assert len(path) == distance[target] + 1 and path[0] == 0 and path[-1] == target
            assert all(pair in links for pair in zip(path, path[1:]))


def test_a_search_from_both_ends_reaches_fewer_nodes(spark, tmp_path):
    # A tree in which every node has six links: one end alone would reach thousands of nodes.
    edges = spark.range(1, 9331).selectExpr("(id - 1) DIV 6 AS src", "id AS dst")
    assert gr.path_between(edges, 0, 9330, str(tmp_path / "both")).count() == 6
    reached = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "both")).count()
    assert reached < 100
