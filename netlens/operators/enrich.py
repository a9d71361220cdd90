"""Enrichment: AS names for BGP peers from stored whois replies, and alert
delivery records with the monitoring history behind each alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.constants import ITEM_ID_PATTERN
from netlens.functions.text import body_lines, collapse_spaces, is_blank
from netlens.functions.timeconv import ntz_to_epoch, start_of
from netlens.operators.usage import polls_in_force
from netlens.sources.captures import POLL_KEY

# ---------------------------------------------------------------- whois


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply with the latest ``fetched_at`` per lookup key."""
    newest = Window.partitionBy("lookup_key").orderBy(F.col("fetched_at").desc())
    return (replies.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1)
            .select("lookup_key", "fetched_at", "body"))


def _between_colons(line: Column, first: int) -> Column:
    """Text between the ``first``-th and the next ``':'`` of a line."""
    return F.split_part(line, F.lit(":"), F.lit(first + 1))


def _lstrip(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t]+", "")


def whois_fields(replies: DataFrame) -> DataFrame:
    """AS-name, owner, Org-Name and netname fields, line by line.

    ``AS<n>`` replies give every non-blank line without ``AS Name`` as
    ``as_name``.  Registry replies give ``owner:`` and ``netname:`` values
    (between the first and second colon) and ``network:Org-Name:`` values
    (between the second and third colon), leading blanks removed.  Each
    line is read once; a line may give several fields.
    """
    lines = (latest_replies(replies)
             .select("lookup_key", F.posexplode(body_lines(F.col("body"))).alias("pos", "line"))
             .withColumn("line_no", (F.col("pos") + 1).cast("int")))
    line = F.col("line")
    is_asn = F.col("lookup_key").startswith("AS")

    def field(cond: Column, name: str, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("field"), value.alias("value")))

    found = F.array(
        field(is_asn & ~is_blank(line) & ~line.contains("AS Name"), "as_name",
              F.regexp_replace(line, r"^\s+|\s+$", "")),
        field(~is_asn & line.contains("owner:"), "owner", _lstrip(_between_colons(line, 1))),
        field(~is_asn & line.contains("network:Org-Name:"), "org_name", _lstrip(_between_colons(line, 2))),
        field(~is_asn & line.contains("netname:"), "netname", _lstrip(_between_colons(line, 1))),
    )
    return (lines.select("lookup_key", "line_no", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_f"))
            .select("lookup_key", "line_no", "_f.field", "_f.value"))


def reply_candidates(replies: DataFrame) -> DataFrame:
    """Per lookup key, each name candidate: values joined by spaces in line
    order, white space collapsed and trimmed; ``NO_NAME`` counts as empty."""
    f = whois_fields(replies)
    joined = (f.groupBy("lookup_key", "field")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_v"))
              .select("lookup_key", "field",
                      collapse_spaces(F.array_join(F.transform("_v", lambda x: x["value"]), " ")).alias("text")))
    pivot = (joined.groupBy("lookup_key")
             .agg(*[F.max(F.when(F.col("field") == k, F.col("text"))).alias(k)
                    for k in ("as_name", "owner", "org_name", "netname")]))
    return pivot.withColumn("as_name", F.when(F.col("as_name") != "NO_NAME", F.col("as_name")))


def resolve_as_names(peers: DataFrame, replies: DataFrame) -> DataFrame:
    """Name every BGP peer's AS: ASN reply, then the IP's owner, Org-Name,
    netname, else ``NO_NAME``; ``source`` tells which one answered."""
    cand = reply_candidates(replies)
    by_asn = cand.select(F.col("lookup_key").alias("_asn_key"), F.col("as_name").alias("_c_asn"))
    by_ip = cand.select(F.col("lookup_key").alias("_ip_key"), F.col("owner").alias("_c_owner"),
                        F.col("org_name").alias("_c_org"), F.col("netname").alias("_c_net"))
    p = (peers.withColumn("_asn_key", F.concat(F.lit("AS"), F.col("asn").cast("string")))
         .join(by_asn, "_asn_key", "left")
         .join(by_ip, F.col("peer_ip") == F.col("_ip_key"), "left"))
    options = [("_c_asn", "asn"), ("_c_owner", "owner"), ("_c_org", "org_name"), ("_c_net", "netname")]
    name = F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c, _ in options], F.lit("NO_NAME"))
    source = F.lit("none")
    for c, label in reversed(options):
        source = F.when(F.col(c) != "", F.lit(label)).otherwise(source)
    return p.select("peer_ip", "device_id", "asn", name.alias("as_name"), source.alias("source"))


def peer_asn_summary(peers: DataFrame, replies: DataFrame) -> DataFrame:
    """Peers and routers per ASN, with the ASN reply's name when usable."""
    cand = reply_candidates(replies).select(F.col("lookup_key").alias("_k"), F.col("as_name").alias("_n"))
    counts = (peers.filter(F.col("asn").isNotNull()).groupBy("asn")
              .agg(F.countDistinct("peer_ip").alias("peers"), F.countDistinct("device_id").alias("routers")))
    return (counts.join(cand, F.concat(F.lit("AS"), F.col("asn").cast("string")) == F.col("_k"), "left")
            .select("asn", "peers", "routers", F.when(F.col("_n") != "", F.col("_n")).alias("as_name")))


def peer_lookup_gaps(peers: DataFrame, replies: DataFrame) -> DataFrame:
    """Peers with no stored reply for their ASN nor for their address."""
    keys = replies.select(F.col("lookup_key").alias("_k")).distinct()
    no_asn = peers.join(keys, F.concat(F.lit("AS"), F.col("asn").cast("string")) == F.col("_k"), "left_anti")
    return (no_asn.join(keys, F.col("peer_ip") == F.col("_k"), "left_anti")
            .select("peer_ip", "device_id", "asn", F.lit("both").alias("missing")))


# ---------------------------------------------------------------- alerts


def item_id(message: Column) -> Column:
    """Digits after the first ``Item ID:`` in an alert message, as bigint, else null."""
    digits = F.regexp_extract(message, ITEM_ID_PATTERN, 1)
    return F.when(message.rlike(ITEM_ID_PATTERN), digits.try_cast("bigint"))


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts delivered twice are identical rows; keep one per alert id."""
    return alerts.dropDuplicates(["alert_id"])


def alert_outbox(alerts: DataFrame, destination: str) -> DataFrame:
    """The chat delivery record of every alert.

    The caption is the title, a blank line and the message; the graph file
    is ``graph_<item_id>.png``, null when the message names no item (the
    alert is still delivered).
    """
    a = distinct_alerts(alerts).withColumn("item_id", item_id(F.col("message")))
    return a.select(
        "alert_id", "item_id", F.col("chat_id").alias("number"),
        F.concat(F.coalesce("title", F.lit("")), F.lit("\n\n"), F.coalesce("message", F.lit(""))).alias("caption"),
        F.when(F.col("item_id").isNotNull(),
               F.concat(F.lit("graph_"), F.col("item_id").cast("string"), F.lit(".png"))).alias("filepath"),
        F.lit(destination).alias("destination"))


def alert_history(alerts: DataFrame, history: DataFrame, lookback_seconds: int = 3600,
                  bucket_seconds: int = 600) -> DataFrame:
    """The samples behind each alert's chart: its item's history in the hour up to the alert.

    A range join made an equi-join: each alert is expanded to the time
    buckets its window touches, and history joins on ``(itemid, bucket)``
    before the exact ``clock`` range filter.  A hot item's history is thus
    cut into buckets instead of being paired with every alert of that item.
    Identical history rows appear once (de-duplicated after the join, on
    the small result).  Alerts with no sample keep one row of nulls.
    """
    a = (distinct_alerts(alerts).withColumn("item_id", item_id(F.col("message")))
         .filter(F.col("item_id").isNotNull())
         .select("alert_id", "item_id", ntz_to_epoch(F.col("alert_ts")).alias("_t")))
    first = F.floor((F.col("_t") - F.lit(lookback_seconds)) / F.lit(bucket_seconds)).cast("bigint")
    last = F.floor(F.col("_t") / F.lit(bucket_seconds)).cast("bigint")
    expanded = a.withColumn("_bucket", F.explode(F.sequence(first, last)))
    h = history.select(F.col("itemid").alias("item_id"), "clock", "value",
                       F.floor(F.col("clock") / F.lit(bucket_seconds)).cast("bigint").alias("_bucket"))
    hits = (expanded.join(h, ["item_id", "_bucket"])
            .filter((F.col("clock") >= F.col("_t") - F.lit(lookback_seconds)) & (F.col("clock") <= F.col("_t")))
            .select("alert_id", "item_id", "clock", "value")
            .distinct())
    return (a.select("alert_id", "item_id").join(hits.drop("item_id"), "alert_id", "left")
            .select("alert_id", "item_id", "clock", "value"))


def alerts_without_item(alerts: DataFrame, items: DataFrame) -> DataFrame:
    """Alerts whose chart cannot be built, with the reason."""
    a = distinct_alerts(alerts).withColumn("item_id", item_id(F.col("message")))
    known = items.select(F.col("itemid").alias("item_id")).distinct().withColumn("_known", F.lit(True))
    a = a.join(known, "item_id", "left")
    reason = (F.when(F.col("message").isNull(), "no_message")
              .when(F.col("item_id").isNull(), "no_item_id")
              .when(F.col("_known").isNull(), "unknown_item"))
    return a.select("alert_id", "alert_ts", reason.alias("reason")).filter(F.col("reason").isNotNull())


def alert_counts_per_item(alerts: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """How often each item raised alerts, first and last time, with host and name."""
    a = alerts.withColumn("item_id", item_id(F.col("message"))).filter(F.col("item_id").isNotNull())
    counts = (a.groupBy("item_id")
              .agg(F.countDistinct("alert_id").alias("alerts"), F.min("alert_ts").alias("first_alert"),
                   F.max("alert_ts").alias("last_alert")))
    labels = (items.join(hosts, "hostid", "left")
              .select(F.col("itemid").alias("item_id"), "host", "name"))
    return (counts.join(labels, "item_id", "left")
            .select("item_id", "host", "name", "alerts", "first_alert", "last_alert"))


def alert_triage(alerts: DataFrame, labelled_items: DataFrame, sessions: DataFrame, polls: DataFrame) -> DataFrame:
    """For alerts about a subscriber: was it online, and how many of its neighbours on the VLAN were?

    ``sessions`` has the poll, subscriber and segment (or null) of every
    session, ``polls`` the polls that count.  An alert is judged by its
    router's latest poll up to then; neighbours are those who shared the
    segment when the subscriber was last seen.  They are counted once per
    segment and pair of polls, however many alerts ask.
    """
    known = labelled_items.select(F.col("itemid").alias("item_id"), "host", "subscriber").distinct()
    asked = (distinct_alerts(alerts).select("alert_id", "alert_ts", item_id(F.col("message")).alias("item_id")).join(known, "item_id")
             .withColumn("day", start_of("DAY", F.col("alert_ts"))))
    slices = polls_in_force(asked.select(F.col("host").alias("device_id"), F.col("day").alias("period")), polls, "DAY")
    asked = asked.join(slices, (F.col("host") == F.col("device_id")) & (F.col("day") == F.col("period"))
                       & (F.col("alert_ts") >= F.col("since")) & (F.col("alert_ts") < F.col("until")), "left").drop("device_id")

    sessions = sessions.join(polls, POLL_KEY, "left_semi")
    present = sessions.groupBy(*POLL_KEY, "subscriber").agg(F.max("segment").alias("segment"))
    cases = asked.filter(F.col("poll_ts").isNotNull()).select(F.col("host").alias("device_id"), "subscriber", "poll_ts").distinct()
    sightings = present.join(cases, ["device_id", "subscriber"], "left_semi").select(
        "device_id", "subscriber", "poll_ts", F.struct(F.col("poll_ts").alias("last_seen"), "segment").alias("seen"), F.lit(False).alias("case"))
    so_far = Window.partitionBy("device_id", "subscriber").orderBy("poll_ts", "case").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sightings.unionByName(cases.withColumn("case", F.lit(True)), allowMissingColumns=True)
            .withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).filter("case")
            .select(F.col("device_id").alias("host"), "subscriber", "poll_ts", "seen.last_seen", "seen.segment"))

    place = ["host", "segment", "last_seen"]
    members = (sessions.filter(F.col("segment").isNotNull())
               .select(F.col("device_id").alias("host"), "segment", F.col("poll_ts").alias("last_seen"), "subscriber").distinct())
    online = present.select(F.col("device_id").alias("host"), "poll_ts", "subscriber", F.lit(1).alias("there"))
    counts = (last.select(*place, "poll_ts").distinct().join(members, place).join(online, ["host", "poll_ts", "subscriber"], "left")
              .groupBy(*place, "poll_ts").agg(F.count(F.lit(1)).alias("members"), F.count("there").alias("there")))
    is_online = F.when(F.col("poll_ts").isNotNull(), F.coalesce(F.col("last_seen") == F.col("poll_ts"), F.lit(False)))
    return (asked.join(last, ["host", "subscriber", "poll_ts"], "left").join(counts, [*place, "poll_ts"], "left")
            .select("alert_id", "alert_ts", "host", "subscriber", "poll_ts", is_online.alias("online"), "last_seen", "segment",
                    (F.col("members") - 1).alias("neighbours"), (F.col("there") - is_online.cast("int")).alias("neighbours_online")))
