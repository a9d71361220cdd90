"""Rendered varbind lines parse back to their parts, whatever the value holds."""

from hypothesis import given, settings
from hypothesis import strategies as st

from netlens.operators.varbinds import with_varbind

oids = st.lists(st.integers(min_value=0, max_value=99999), min_size=2, max_size=12).map(
    lambda parts: ".".join(str(p) for p in parts))
types = st.sampled_from(["STRING", "INTEGER", "Gauge32", "Counter64", "IpAddress", "Hex-STRING"])
# Made-up values, including separators the parser must not split on.
values = st.text(alphabet=st.sampled_from(list("abcXYZ019 =:-_.,çãé\"")), max_size=30)


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(st.tuples(oids, types, values), min_size=30, max_size=60))
def test_rendered_lines_parse_back(spark, rows):
    lines = [(f".{oid} = {vtype}: \"{value}\"",) for oid, vtype, value in rows]
    df = with_varbind(spark.createDataFrame(lines, "line string"))
    got = [(r.oid, r.value_type, r.value) for r in df.collect()]
    assert got == [(oid, vtype, value) for oid, vtype, value in rows]
