"""Components of small made-up graphs."""

from utxoflow.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 200 + k) for k in range(30)] + [(7, 7), (None, 3), (5, 4)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in [100, *range(200, 230)]}
