"""Worked examples for each parser and rule, on tiny made-up inputs."""

import datetime as dt
from decimal import Decimal

from netlens.constants import (CMD_ACTIVE, CMD_LOGIN,
                                CMD_TERSE, CMD_VLAN)
from netlens.functions.naming import HUAWEI, MIKROTIK
from netlens.operators import enrich as en
from netlens.operators import presence as pr
from netlens.operators import traffic as tr
from netlens.operators.sessions import active_sessions, assemble_sessions, terse_sessions
from netlens.operators.varbinds import snmp_varbinds
from netlens.sources.captures import all_lines, capture_lines, dense_lines, latest_captures
from netlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def captures_of(spark, rows, device="hw-bng-00001", ts=T0):
    polls = spark.createDataFrame([(device, ts, True)], SCHEMAS["polls"])
    caps = spark.createDataFrame([(device, ts, cmd, body, ts) for cmd, body in rows], SCHEMAS["captures"])
    return latest_captures(caps, polls)


def varbinds_of(spark, rows, **kw):
    return snmp_varbinds(capture_lines(captures_of(spark, rows, **kw)))


def test_terse_lines(spark):
    body = (" 0 DR name=<pppoe-ana> user=ana service=svc interface=vlan10 uptime=1h2m mtu=1480\n"
            " 1 DR name=<pppoe-bo> mtu=1480 actual-mtu=1492\n"
            "\n"
            "no pairs here\r\n")
    t = terse_sessions(dense_lines(captures_of(spark, [(CMD_TERSE, body)], device="mk-bng-00002")))
    got = [(r.line_no, r.name, r.vlan, r.uptime, r.mtu) for r in t.orderBy("line_no").collect()]
    assert got == [(1, "ana", "vlan10", "1h2m", "1480"), (2, "bo", "", "", "1492"), (3, "", "", "", "")]


def test_active_lines(spark):
    body = ("Flags: R - RADIUS\nColumns: NAME, SERVICE, CALLER-ID, ADDRESS\n"
            "#   NAME  SERVICE  CALLER-ID  ADDRESS\n"
            " 0 R ana pppoe 02:00:00:00:00:01 192.0.2.10\n"
            "   #   NAME  SERVICE  CALLER-ID  ADDRESS\n"
            " 1 bo pppoe 02:00:00:00:00:02 192.0.2.11")
    lines = all_lines(captures_of(spark, [(CMD_ACTIVE, body)], device="mk-bng-00002"))
    got = [(r.name, r.address) for r in active_sessions(lines).orderBy("line_no").collect()]
    assert got == [("ana", "192.0.2.10"), ("SERVICE", "ADDRESS"), ("pppoe", "192.0.2.11")]


def test_whois_names(spark):
    replies = spark.createDataFrame([
        ("AS64512", T0, "AS Name\nNO_NAME\n"),
        ("AS64513", T0, "AS Name\nExample   ASN  Net\n"),
        ("192.0.2.1", T0, "owner:   Example  Net\nnetname: EX-NET\n"),
        ("192.0.2.2", T0, "network:Org-Name:  Org Two:x\n"),
        ("192.0.2.3", T0 - dt.timedelta(days=1), "owner: Older\n"),
        ("192.0.2.3", T0, "netname:   NET-3\n"),
    ], SCHEMAS["whois_replies"])
    peers = spark.createDataFrame([("192.0.2.1", "r1", 64512), ("192.0.2.1", "r2", 64513),
                                   ("192.0.2.2", "r1", None), ("192.0.2.3", "r1", 64599), ("192.0.2.9", "r1", 1)],
                                  SCHEMAS["bgp_peers"])
    got = {(r.peer_ip, r.device_id): (r.as_name, r.source) for r in en.resolve_as_names(peers, replies).collect()}
    assert got == {("192.0.2.1", "r1"): ("Example Net", "owner"), ("192.0.2.1", "r2"): ("Example ASN Net", "asn"),
                   ("192.0.2.2", "r1"): ("Org Two", "org_name"), ("192.0.2.3", "r1"): ("NET-3", "netname"),
                   ("192.0.2.9", "r1"): ("NO_NAME", "none")}
    gaps = [r.peer_ip for r in en.peer_lookup_gaps(peers, replies).collect()]
    assert gaps == ["192.0.2.9"]


def test_alert_outbox_and_item_id(spark):
    # Made-up alerts for the test.
    alerts = spark.createDataFrame([
        (1, T0, "Link down. Item ID:  42", "PROBLEM", "chat-1"),
        (1, T0, "Link down. Item ID:  42", "PROBLEM", "chat-1"),
        (2, T0, "no id here", None, "chat-2"),
        (3, T0, None, "T", None),
    ], SCHEMAS["alerts"])
    got = {r.alert_id: (r.item_id, r.caption, r.filepath) for r in en.alert_outbox(alerts, "out/").collect()}
    assert got == {1: (42, "PROBLEM\n\nLink down. Item ID:  42", "graph_42.png"),
                   2: (None, "\n\nno id here", None), 3: (None, "T\n\n", None)}


def test_alert_history_window_ends(spark):
    alerts = spark.createDataFrame([(1, dt.datetime(1970, 1, 1, 2, 0, 0, 900000), "Item ID: 5", "t", "c"),
                                    (2, dt.datetime(1970, 1, 1, 2, 0, 0), "Item ID: 6", "t", "c")],
                                   SCHEMAS["alerts"])
    history = spark.createDataFrame([(5, 3599, 1), (5, 3600, 2), (5, 7200, 3), (5, 7200, 3), (5, 7201, 4)],
                                    SCHEMAS["history_uint"])
    got = sorted((r.alert_id, r.clock, r.value) for r in en.alert_history(alerts, history).collect())
    assert got == [(1, 3600, 2), (1, 7200, 3), (2, None, None)]


def test_item_names_and_latest_value(spark):
    items = spark.createDataFrame([(1, 10, "Cliente ana: Bits received"), (2, 10, "Cliente ana - 24 Horas"),
                                   (3, 10, "Uplink - Cliente bob: Bits sent"),
                                   (4, 20, "Interface <pppoe-ana>: Bits sent"), (5, 20, "pppoe-bob: Bits sent")],
                                  SCHEMAS["zbx_items"])
    hosts = spark.createDataFrame([(10, "hw-bng-1"), (20, "mk-bng-2")], SCHEMAS["zbx_hosts"])
    got = {(r.vendor, r.itemid): (r.subscriber, r.metric) for r in tr.all_subscriber_items(items, hosts).collect()}
    assert got == {("huawei", 1): ("ana", "download"), ("huawei", 2): ("ana", "h24"), ("huawei", 3): ("Uplink", "upload"),
                   ("mikrotik", 4): ("ana", "upload"), ("mikrotik", 5): ("bob: Bits sent", "upload")}
    history = spark.createDataFrame([(1, 10, 900), (1, 20, 5), (1, 20, 7)], SCHEMAS["history_uint"])
    assert [tuple(r) for r in tr.latest_samples(history).collect()] == [(1, 20, 7)]
    report = tr.traffic_report(history, items, hosts, HUAWEI).collect()
    assert [(r.subscriber, r.download) for r in report] == [("ana", 7)]
    assert tr.traffic_report(history, items, hosts, MIKROTIK).count() == 0


def test_presence_worked_example(spark):
    """Sessions (index:login) t1 1:ana 2:bo 3:cy; t2 1:ana 4:bo; t3 failed; t4 1:dee 4:bo;
    t5 empty; t6 5:cy."""
    polls_def = [({1: "ana", 2: "bo", 3: "cy"}, True), ({1: "ana", 4: "bo"}, True), (None, False),
                 ({1: "dee", 4: "bo"}, True), ({}, True), ({5: "cy"}, True)]
    ts = [T0 + dt.timedelta(hours=3 * k) for k in range(6)]
    hw_polls, hw_caps, mk_caps = [], [], []
    for k, (snap, ok) in enumerate(polls_def):
        hw_polls += [("hw-bng-00001", ts[k], ok), ("mk-bng-00002", ts[k], ok)]
        if ok:
            body = "\n".join(f'.1.3.6.1.4.1.2011.5.2.1.15.1.3.{i} = STRING: "{v}"' for i, v in snap.items())
            hw_caps.append(("hw-bng-00001", ts[k], CMD_LOGIN, body, ts[k]))
            hw_caps.append(("hw-bng-00001", ts[k], CMD_VLAN, "", ts[k]))
            mk_caps.append(("mk-bng-00002", ts[k], CMD_TERSE,
                            "\n".join(f" {i} R name=<pppoe-{v}> interface=vlan1" for i, v in snap.items()), ts[k]))
    polls = spark.createDataFrame(hw_polls, SCHEMAS["polls"])
    caps = spark.createDataFrame(hw_caps + mk_caps, SCHEMAS["captures"])
    hw_snaps = pr.huawei_snapshots(assemble_sessions(snmp_varbinds(capture_lines(
        latest_captures(caps, polls, device_prefix="hw-")))))
    hw = {(r.login, r.offline_start) for r in
          pr.huawei_offline_history(hw_snaps, pr.poll_sequence(polls, "hw-")).collect()}
    assert hw == {("dee", ts[3]), ("bo", ts[3])}
    mk_snaps = pr.mikrotik_snapshots(terse_sessions(dense_lines(latest_captures(caps, polls, device_prefix="mk-"))))
    mk = {(r.name, r.created_at) for r in pr.mikrotik_offline_table(mk_snaps, pr.poll_sequence(polls, "mk-")).collect()}
    assert mk == {("ana", ts[3]), ("dee", ts[4]), ("bo", ts[4])}


def test_capture_validation_rules(spark):
    from netlens.operators.health import validate_captures
    t1 = T0 + dt.timedelta(seconds=5)
    polls = spark.createDataFrame([("hw-1", T0, True), ("hw-1", T0, True), ("hw-2", T0, False)], SCHEMAS["polls"])
    caps = spark.createDataFrame([
        ("hw-1", T0, "a", "x", T0), ("hw-1", T0, "a", "x", t1),          # older copy, newest copy
        ("hw-1", T0, "b", "y", T0), ("hw-1", T0, "b", "y", T0),          # identical rows
        ("hw-1", T0, "c", "p", T0), ("hw-1", T0, "c", "q", T0),          # same time, different bodies
        ("hw-1", T0, "d", None, T0),
        ("hw-1", T0, "e", "Timeout: No Response from 192.0.2.1", T0),
        ("hw-2", T0, "a", "x", T0),
        ("hw-3", T0, "a", "x", T0),
    ], SCHEMAS["captures"])
    got = sorted((r.device_id, r.command, r.received_at, r.status) for r in validate_captures(caps, polls).collect())
    assert got == sorted([
        ("hw-1", "a", T0, "duplicate"), ("hw-1", "a", t1, "ok"),
        ("hw-1", "b", T0, "duplicate"), ("hw-1", "b", T0, "ok"),
        ("hw-1", "c", T0, "ok"), ("hw-1", "c", T0, "ok"),
        ("hw-1", "d", T0, "null_body"), ("hw-1", "e", T0, "timeout"),
        ("hw-2", "a", T0, "failed_poll"), ("hw-3", "a", T0, "unrecorded_poll"),
    ])


def test_poll_health_counts(spark):
    from netlens.operators.health import poll_health
    t1, t2, t3 = (T0 + dt.timedelta(hours=3 * k) for k in (1, 2, 3))
    polls = spark.createDataFrame([("mk-1", T0, True), ("mk-1", T0, True), ("mk-1", t1, False),
                                   ("mk-1", t2, True)], SCHEMAS["polls"])
    caps = spark.createDataFrame([
        ("mk-1", T0, "a", "x", T0), ("mk-1", T0, "a", "x", T0 + dt.timedelta(seconds=2)),
        ("mk-1", t1, "a", None, t1),
        ("mk-1", t2, "a", "x", t2 + dt.timedelta(hours=8)),
        ("mk-1", t3, "a", "x", t3),
        ("mk-9", t3, "a", "x", t3),
    ], SCHEMAS["captures"])
    got = {r.device_id: tuple(r)[1:] for r in poll_health(caps, polls).collect()}
    assert got == {"mk-1": (3, 2, 1, 1, 1, 1, 1), "mk-9": (0, 0, 0, 1, 0, 0, 0)}
