"""The one-pass replay equals applying the sync rules poll by poll."""

from collections import Counter

import pytest

from netlens.constants import HUAWEI_PREFIX, MIKROTIK_PREFIX
from netlens.operators import presence as pr
from netlens.operators.sessions import assemble_sessions, terse_sessions
from netlens.operators.varbinds import snmp_varbinds
from netlens.sources.captures import capture_lines, dense_lines, latest_captures
from netlens.sources.tables import SCHEMAS
from tests import synthetic


@pytest.fixture(scope="module")
def synthetic_tables(spark):
    polls_rows, capture_rows, histories = synthetic.build(seed=5, devices=24, n_polls=24)
    polls = spark.createDataFrame(polls_rows, SCHEMAS["polls"])
    captures = spark.createDataFrame(capture_rows, SCHEMAS["captures"])
    return polls, captures, histories


def test_huawei_replay_equals_fold(synthetic_tables):
    polls, captures, histories = synthetic_tables
    latest = latest_captures(captures, polls, device_prefix=HUAWEI_PREFIX)
    snaps = pr.huawei_snapshots(assemble_sessions(snmp_varbinds(capture_lines(latest))))
    got = Counter()
    for r in pr.huawei_offline_history(snaps, pr.poll_sequence(polls, HUAWEI_PREFIX)).collect():
        got[(r.device_id, r.login, r.offline_start, r.vlan)] += r.copies
    want = Counter()
    for device, hist in histories.items():
        if device.startswith(HUAWEI_PREFIX):
            valid = [(ts, snap) for ts, ok, snap, _ in hist if ok]
            for row in synthetic.fold_huawei(valid):
                want[(device, *row)] += 1
    assert got == want


def test_mikrotik_replay_equals_fold(synthetic_tables):
    polls, captures, histories = synthetic_tables
    latest = latest_captures(captures, polls, device_prefix=MIKROTIK_PREFIX)
    snaps = pr.mikrotik_snapshots(terse_sessions(dense_lines(latest)))
    got = Counter()
    for r in pr.mikrotik_offline_table(snaps, pr.poll_sequence(polls, MIKROTIK_PREFIX)).collect():
        got[(r.device_id, r.name, r.vlan, r.uptime, r.mtu, r.created_at)] += r.copies
    want = Counter()
    for device, hist in histories.items():
        if device.startswith(MIKROTIK_PREFIX):
            valid = [(ts, snap) for ts, ok, snap, _ in hist if ok]
            for row in synthetic.fold_mikrotik(valid):
                want[(device, *row)] += 1
    assert got == want
    assert sum(want.values()) > 0


def test_replay_does_not_depend_on_partitioning(spark, synthetic_tables):
    polls, captures, _ = synthetic_tables
    results = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        latest = latest_captures(captures.repartition(n), polls, device_prefix=HUAWEI_PREFIX)
        snaps = pr.huawei_snapshots(assemble_sessions(snmp_varbinds(capture_lines(latest))))
        results.append(sorted(pr.huawei_offline_history(snaps, pr.poll_sequence(polls, HUAWEI_PREFIX)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
