"""Generated-data properties of deduplication, ranking and pivots, checked
against plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeflow.operators.dedup import deduplicate

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "c "]))
ROWS = st.lists(st.tuples(KEYS, st.integers(-3, 3), st.integers(0, 10_000)), max_size=40)


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_deduplicate_keeps_the_greatest_version(spark, rows):
    rows = [(k, v, i) for i, (k, v, _) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    got = sorted(map(tuple, deduplicate(df, ["k"], [F.col("v").desc(), F.col("i").desc()])
                     .collect()), key=repr)
    best = {}
    for k, v, i in rows:
        if k not in best or (v, i) > best[k][1:]:
            best[k] = (k, v, i)
    assert got == sorted(best.values(), key=repr)
