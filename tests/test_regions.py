import random

import pytest

from ridgeline.plans.regions import link_regions, run_link_regions
from ridgeline.sources.tables import read_table


def _brute_force(lines):
    """The same from sets of all nodes that each node reaches."""
    links = {}
    for line in lines:
        node, _, listed = line.partition(":")
        targets = [int(n) for n in listed.split()]
        links.setdefault(int(node), set()).update(targets)
        for target in targets:
            links.setdefault(target, set())
    reach = {}
    for node in links:
        seen, todo = {node}, [node]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        reach[node] = seen
    component = {node: min(n for n in reach[node] if node in reach[n]) for node in links}
    sizes = {}
    for name in component.values():
        sizes[name] = sizes.get(name, 0) + 1
    core = min(sizes, key=lambda name: (-sizes[name], name))

    def region(node):
        if component[node] == core:
            return "core"
        return "in" if core in reach[node] else "out" if node in reach[core] else "other"

    return {node: (component[node], region(node)) for node in links}


def _random_lines(seed):
    draw = random.Random(seed)
    return [f"{node}: {' '.join(str(draw.randrange(60)) for _ in range(draw.choice([0, 1, 1, 2])))}" for node in range(50)]


# Cycles in a chain, two equal ones first; a chain without cycles; nodes without links.
CYCLES = ["1: 2", "2: 1 3", "3: 4", "4: 3 5", "5: 6", "6: 7", "7:", "8: 8", "9: 1 1", "10: 7"]


@pytest.mark.parametrize("lines", [CYCLES, ["1: 2", "2: 3", "3:"], _random_lines(1), _random_lines(2)])
def test_regions_against_brute_force(spark, tmp_path, lines):
    found = link_regions(spark.createDataFrame([(line,) for line in lines], "line string"), str(tmp_path / "state"))
    assert {r["node"]: (r["component"], r["region"]) for r in found.collect()} == _brute_force(lines)


def test_no_lines_give_no_regions(spark, tmp_path):
    assert link_regions(spark.createDataFrame([], "line string"), str(tmp_path / "state")).count() == 0


def test_regions_of_the_link_table(spark, sf0001):
    lines = [r["line"] for r in read_table(spark, sf0001, "link_lines").collect()]
    found = run_link_regions(spark, sf0001).collect()
    assert {r["node"]: (r["component"], r["region"]) for r in found} == _brute_force(lines)
    assert len(found) == len({r["node"] for r in found})
