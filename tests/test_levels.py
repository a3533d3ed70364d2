"""Categories numbered alike in several results."""

from playlens.operators.tables import level_table, order_levels


def test_levels_are_shared_and_repeated_values_agree(spark):
    # Made-up rates.
    rates = spark.createDataFrame([("B", 0.2), ("A", 0.5), ("C", 0.2), ("B", 0.1), (None, None)], "team string, rate double")
    levels = level_table(rates, "team", "rate", descending=True)
    assert [(r.team, r.level) for r in levels.orderBy("level").collect()] == [("A", 1), ("B", 2), ("C", 3), (None, 4)]
    other = spark.createDataFrame([("C",), ("B",), ("B",), ("D",), (None,)], "team string")
    got = sorted(((r.team or "", r.level) for r in order_levels(other, "team", levels).collect()), key=str)
    assert got == [("", 4), ("B", 2), ("B", 2), ("C", 3), ("D", None)]
    own = {(r.team, r.place) for r in order_levels(rates, "team", name="place").collect()}
    assert own == {("A", 1), ("B", 2), ("C", 3), (None, 4)}
