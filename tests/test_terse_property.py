"""Rendered MikroTik terse lines parse back: last pair per key wins."""

from hypothesis import given, settings
from hypothesis import strategies as st

from netlens.operators.sessions import with_terse

words = st.text(alphabet=st.sampled_from(list("abcxyz0129.-_@çé")), min_size=1, max_size=10)
keys = st.sampled_from(["name", "interface", "uptime", "mtu", "actual-mtu", "user", "service"])


@settings(max_examples=6, deadline=None)
@given(lines=st.lists(st.lists(st.tuples(keys, words), max_size=7), min_size=20, max_size=40))
def test_rendered_terse_lines_parse_back(spark, lines):
    rendered, expected = [], []
    for k, pairs in enumerate(lines):
        # Made-up session entries for the test.
        parts = [f" {k} R"]
        last = {}
        for key, word in pairs:
            value = f"<pppoe-{word}>" if key == "name" else word
            parts.append(f"{key}={value}")
            field = "mtu" if key == "actual-mtu" else key
            last[field] = word if key == "name" else value
        rendered.append((" ".join(parts),))
        expected.append((last.get("name", ""), last.get("interface", ""), last.get("uptime", ""),
                         last.get("mtu", ""), "name" in last))
    df = with_terse(spark.createDataFrame(rendered, "line string"))
    got = [(r.name, r.vlan, r.uptime, r.mtu, r.has_name) for r in df.collect()]
    assert got == expected
