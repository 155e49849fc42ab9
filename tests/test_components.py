from blotter.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    links = spark.range(0, 300).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0
