"""Connected components of small graphs with known answers."""

from copperline.operators.components import components


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)} | {200: 200}
    assert {r.node: r.component for r in got} == want
