"""Connected components."""

from rentlens.operators.components import connected_components


def test_long_chain_and_star_are_whole(spark):
    chain = [(n, n + 1) for n in range(0, 140)]
    star = [(1000, 1000 + n) for n in range(1, 60)]
    rows = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in rows} == (
        {(n, 0) for n in range(0, 141)} | {(1000 + n, 1000) for n in range(0, 60)})
    assert len(rows) == 201


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
