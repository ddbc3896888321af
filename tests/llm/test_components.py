import random

import pytest

from footfall.llm.components import connected_components


def expected(links):
    label = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 60)] + [(7, 7), (99, 99), (3, 0), (3, 0)],
    [(r.randint(0, 300), r.randint(0, 300)) for r in [random.Random(2)] for _ in range(170)],
])
def test_smallest_reachable_node(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert len(got) == len(expected(links)) and {r.id: r.component for r in got} == expected(links)


def test_no_links(spark):
    rows = [(None, 1), (1, None), (2, 2)]
    assert connected_components(spark.createDataFrame(rows, "a long, b long")).collect() == []
