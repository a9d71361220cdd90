"""Verdicts on web addresses, with terms found against one regular expression per term."""

import random
import re
from urllib.parse import unquote

from netlens.llm.queries import URL_RULES
from netlens.llm.url_filter import SOFT, STRICT, Rulebook, judge_urls


def _judge(spark, urls):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    return [r.asDict() for r in judge_urls(pages, URL_RULES).orderBy("page_id").collect()]


def test_hosts_paths_and_rules(spark):
    want = {
        "https://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/en/17": ("notexample.org", "/en/17", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?a=/es/": ("example.org", "", None, "allow"),
        "http://b.com/fr/xxx": ("b.com", "/fr/xxx", "com/fr/", "allow"),
        "x://b.com/FR/y://c.org/": ("b.com", "/FR/y://c.org/", None, "allow"),
        "b.com/de/": ("", "", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://b.com:80/de/\n": ("b.com:80", "/de/\n", None, "allow"),
        "http://b.net/xxx": ("b.net", "/xxx", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = _judge(spark, list(want))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(want.values())
    assert _judge(spark, []) == []


def test_equally_long_rules():
    assert Rulebook([("allow", "b.c/"), ("block", "c/de")]).verdict("b.c", "/de") == ("b.c/", "allow")


def test_terms_equal_regular_expressions(spark):
    rng = random.Random(3)
    parts = [*STRICT, *SOFT, "-", ".", "1", "a", "é", "%61ds", "%2D", "BET", "/"]
    urls = ["http://h.net/" + "".join(rng.choice(parts) + rng.choice(["", "-", "-"]) for _ in range(4)) for _ in range(600)] + ["http://h.net/" + "ads-win-" * 50_000]
    for url, row in zip(urls, _judge(spark, urls)):
        text = unquote(url).lower()
        strict, soft = ({t for t in terms if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", text)} for terms in (STRICT, SOFT))
        assert (row["strict_terms"], row["soft_terms"]) == (sorted(strict), sorted(soft))
        assert row["verdict"] == ("block" if strict or len(soft) > 1 else "allow")
