"""Web addresses judged by rules for hosts and paths, and else by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
an address. A term counts where no letter touches it, so that "bet" is found in
"bet365" and not in "alphabet". One strict term, or several different soft
ones, reject the address.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
#: Terms that hardly stand in the address of a page worth reading.
STRICT = ("camgirl", "camgirls", "hentai", "milf", "porn", "porno", "pornhub", "viagra", "cialis", "warez", "xxx", "xvideos")
#: Terms that are harmless alone, and telling together.
SOFT = ("ad", "ads", "adult", "affiliate", "banner", "bet", "bets", "betting", "bonus", "casino", "cheap", "click", "coupon", "crack",
        "deal", "deals", "escort", "farm", "free", "gambling", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pills",
        "poker", "popup", "promo", "replica", "seo", "sex", "slot", "slots", "spam", "sponsored", "torrent", "track", "tracker", "tracking",
        "win", "winner")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(UPPER, LOWER)
Rules = Iterable[tuple[str, str]]


class Rulebook:
    """Verdicts by host and beginning of the path; the longest rule that fits wins, of equally long ones that of the longer host."""

    def __init__(self, rules: Rules):
        self._by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self._by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def verdict(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule for an address and what it says, or nothing."""
        found = [(len(rule), len(start), rule, verdict) for end in self._ends(host)
                 for start, rule, verdict in self._by_host.get(end, ()) if path.startswith(start)]
        return max(found, key=lambda f: (f[0], -f[1]))[2:] if found else (None, None)

    @staticmethod
    def _ends(host: str) -> Iterator[str]:
        """The host and the domains that it belongs to."""
        while host:
            yield host
            host = host.partition(".")[2]


def _automaton(terms: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def terms_in(address: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Different terms in an address that no letter touches; %-escapes are read as what they stand for."""
    text = (unquote(address) if "%" in address else address).translate(_TO_LOWER)
    found = set()
    for end, term in automaton.iter(text):
        start = end - len(term)
        if not (start >= 0 and text[start].isalpha() or text[end + 1:end + 2].isalpha()):
            found.add(term)
    return found


def _judge(rules: list[tuple[str, str]], strict: frozenset[str], soft: frozenset[str], soft_limit: int):
    def judge(batches: Batches) -> Batches:
        book, automaton = Rulebook(rules), _automaton(strict | soft)
        for batch in batches:
            out: dict[str, list] = {"rule": [], "verdict": [], "strict_terms": [], "soft_terms": []}
            for url, host, path in zip(*(batch.column(c).to_pylist() for c in ("url", "host", "path"))):
                rule, verdict = book.verdict(host, path)
                terms = terms_in(url or "", automaton)
                bad = terms & strict or len(terms) >= soft_limit
                for column, value in zip(out.values(), (rule, verdict or ("block" if bad else "allow"), sorted(terms & strict), sorted(terms - strict))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"), *(pa.array(out[c], pa.string()) for c in ("rule", "verdict")),
                 *(pa.array(out[c], pa.list_(pa.string())) for c in ("strict_terms", "soft_terms"))],
                names=["page_id", "host", "path", *out])

    return judge


def judge_urls(pages: DataFrame, rules: Rules, strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT, soft_limit: int = 2) -> DataFrame:
    """A verdict, "allow" or "block", for every address in ``pages`` (page_id, url).

    ``rules`` are pairs of a verdict and a host with the beginning of a path,
    such as ("block", "example.org/shop/"); they hold for subdomains too and
    go before the vocabulary. ``strict`` and ``soft`` are lower-case terms,
    ``soft_limit`` the number of different soft ones that reject.

    Returns page_id, host, path, rule (null if none fits), verdict, and the
    strict and soft terms found. The host is what stands between the first
    "://" and the next "/", "?" or "#", in lower case, the path what follows
    up to "?" or "#". Without "://" both are empty, and no rule fits; a null
    address has no terms either and is allowed. Every row is judged by
    itself, repeated ones alike; other columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", parts, k), F.lit("")) for k in (1, 2))
    rows = pages.select("page_id", "url", F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))
    return rows.mapInArrow(_judge(list(rules), frozenset(strict), frozenset(soft) - frozenset(strict), soft_limit),
                           "page_id long, host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
