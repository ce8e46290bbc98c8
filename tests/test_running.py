"""Block-wise running totals equal a plain ordered window, whatever the block width."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kapflow.operators.running import running_sums

ROW = st.tuples(st.integers(0, 2), st.integers(0, 200), st.integers(-5, 5))


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       width=st.sampled_from([1, 3, 16, 1 << 16]))
def test_matches_window(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    w = Window.partitionBy("k").orderBy("pos")
    want = {(r["k"], r["pos"]): (r["inc"], r["exc"]) for r in df.select(
        "k", "pos",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("inc"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("exc"),
    ).collect()}
    inc = running_sums(df.repartition(3), ["k"], "pos", {"inc": F.col("v")}, inclusive=True, block_width=width)
    both = running_sums(inc, ["k"], "pos", {"exc": F.col("v")}, inclusive=False, block_width=width)
    got = {(r["k"], r["pos"]): (r["inc"], r["exc"]) for r in both.collect()}
    assert got == want
