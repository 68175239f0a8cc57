"""Routing of mixed customer and state lines (made up for the test)."""

from feedwright.operators import roster

LINES = ["AA,Alpha", "1,Ada,Lane,30,Cook", "2,Bo,Reed,40,", "3,Cy,,50,Cook", "4,Di,Fox", "AA,Alpha",
         " 5,Ed,Ng,22,Cook ", "BB,"]


def frame(spark):
    rows = [("landing/roster/m.csv", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_by_arity(spark):
    customers = {tuple(r) for r in roster.customers_by_arity(frame(spark)).collect()}
    assert customers == {("1", "Ada", "Lane", "30", "Cook"), ("2", "Bo", "Reed", "40", None),
                         ("3", "Cy", None, "50", "Cook"), (" 5", "Ed", "Ng", "22", "Cook ")}
    states = sorted(tuple(r) for r in roster.states_by_arity(frame(spark)).collect())
    assert states == [("AA", "Alpha"), ("BB", None)]


def test_by_null_covers_every_line_once(spark):
    ragged = roster.read_ragged(frame(spark))
    assert ragged.count() == len(LINES)
    customers = roster.customers_by_null(ragged).collect()
    states = roster.states_by_null(ragged).collect()
    assert len(customers) + len(states) == len(LINES)
    assert ("4", "Di", "Fox", None, None) in [tuple(r) for r in customers]
    assert ("3", "Cy") in [tuple(r) for r in states]
    assert [tuple(r) for r in states].count(("AA", "Alpha")) == 2


def test_ragged_width_does_not_depend_on_first_line(spark):
    first = roster.read_ragged(frame(spark)).orderBy("line_no").collect()
    assert first[1]._c4 == "Cook" and first[0]._c2 is None


def test_demux_pairs_cover_the_same_rows_as_the_single_routings(spark):
    customers, states = roster.demux_by_arity(frame(spark))
    assert customers.count() == 4 and states.count() == 2
    customers, states = roster.demux_by_null(frame(spark))
    assert customers.count() + states.count() == len(LINES)
