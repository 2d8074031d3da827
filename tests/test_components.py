"""Connected components of small graphs."""

from __future__ import annotations

import random

from fleetlake.operators.components import connected_components


def test_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(300, 200), (300, 250), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(1, 51)}, **{k: 100 for k in range(101, 160)}, 250: 200, 300: 200}


def test_text_nodes_in_any_order(spark):
    chance = random.Random(2)
    nodes = [f"n{k:03d}" for k in range(200)]
    links = [tuple(chance.sample(nodes, 2)) for _ in range(130)]
    least = {n: n for n in nodes}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = dict(connected_components(spark.createDataFrame(links, "a string, b string")).collect())
    assert got == {n: low for n, low in least.items() if low != n}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
