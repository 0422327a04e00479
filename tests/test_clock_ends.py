from lectern.functions.clock import clock_is_valid, clock_seconds


def test_a_line_end_of_any_kind_makes_a_clock_time_invalid(spark):
    """The texts are made up; each ends in a character that some patterns take for the end of a line."""
    rows = [("1:30",), ("1:30\u0085",), ("1:30 ",)]
    found = spark.createDataFrame(rows, "t string").select(clock_is_valid("t").alias("v"), clock_seconds("t").alias("s"))
    assert [tuple(r) for r in found.collect()] == [(True, 90), (False, None), (False, None)]
