"""Connected components against a search over small graphs made up here."""

from __future__ import annotations

import random

from sextant.llm.components import connected_components


def test_components_match_a_plain_search(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 130)] + [(200 + i, 200) for i in range(20)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    links += [(draw.randrange(300, 360), draw.randrange(300, 360)) for _ in range(35)]
    lowest = {n: n for a, b in links if None not in (a, b) and a != b for n in (a, b)}
    for _ in lowest:
        for a, b in links:
            if a in lowest and b in lowest:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(lowest) and {r["node"]: r["component"] for r in found} == lowest
