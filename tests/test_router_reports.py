"""Reports that join presence, traffic and alerts, against minute-by-minute counts over made-up histories."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from netlens.operators import enrich, usage
from netlens.operators import presence as pr
from netlens.plans import presence, reports, traffic
from netlens.plans.jobs import JOBS
from netlens.sinks.archive import archive_history, archived_samples

START = dt.datetime(2026, 11, 1)
ITEMS = [(1, "hw-a", "ana", "download"), (2, "hw-a", "ana", "upload"), (3, "hw-a", "ana", "download"), (4, "hw-a", "Ana", "download"),
         (5, "hw-a", "ana", "h3"), (6, "mk-b", "bo", "upload"), (7, "mk-c", "cy", "download")]
POLL = "device_id string, poll_ts timestamp_ntz"


def _at(minute):
    return START + dt.timedelta(minutes=minute)


def _epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def world(spark):
    """Two polled routers and one never polled: polls, sessions as (router, minute, subscriber, segment) and samples."""
    rng = random.Random(5)
    polls = {d: sorted(rng.sample(range(60, 1500), 14)) for d in ("hw-a", "mk-b")}
    polls["hw-a"][3] = polls["hw-a"][3] // 60 * 60
    sessions = [(d, m, s, g) for d, minutes in polls.items() for m in minutes for s in ("ana", "Ana", "bo", "di") for g in ("10", "9", None) if rng.random() < .35]
    samples = [(i, _epoch(_at(rng.randrange(1700))), rng.randrange(1000)) for i in range(1, 8) for _ in range(30)]
    frames = {"history": spark.createDataFrame(samples + samples[:20], "itemid long, clock long, value long"),
              "items": spark.createDataFrame(ITEMS + ITEMS[:2], "itemid long, host string, subscriber string, metric string"),
              "polls": spark.createDataFrame([(d, _at(m)) for d, minutes in polls.items() for m in minutes], POLL),
              "sessions": spark.createDataFrame([(d, _at(m), s, g) for d, m, s, g in sessions + sessions[:5]], POLL + ", subscriber string, segment string")}
    return polls, sessions, samples, frames


def _minutes(samples):
    """Item, minute and rate of every minute that an item holds."""
    rates = defaultdict(dict)
    for item, clock, value in samples:
        rates[item][clock] = max(value, rates[item].get(clock, 0))
    for item, values in rates.items():
        clocks = sorted(values)
        for a, b in zip(clocks, clocks[1:]):
            for clock in range(a, b, 60):
                yield item, (clock - _epoch(START)) // 60, values[a]


def test_segment_traffic_minute_by_minute(world):
    polls, sessions, samples, f = world
    place = defaultdict(str)
    for d, m, s, g in sessions:
        place[d, m, s] = max(place[d, m, s], g or "")
    label = {i: rest for i, *rest in ITEMS}
    moved, who = defaultdict(int), defaultdict(set)
    for item, minute, rate in _minutes(samples):
        host, subscriber, metric = label[item]
        if metric != "h3":
            poll = max((m for m in polls.get(host, ()) if m <= minute), default=None)
            key = host, place[host, poll, subscriber], _at(minute // 60 * 60)
            moved[(*key, metric)] += rate * 60
            who[key].add(subscriber)
    found = usage.segment_traffic_hourly(usage.volume_per_poll(f["history"], f["items"], f["polls"]), f["sessions"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (moved[(*k, "download")] / 8, moved[(*k, "upload")] / 8, len(s)) for k, s in who.items()}
    assert len(found) == len(who) and {r.segment for r in found} == {"", "9", "10"}


def test_a_poll_within_a_second_divides_it(spark, world):
    items = world[3]["items"]
    history = spark.createDataFrame([(4, _epoch(START), 8000), (4, _epoch(START) + 2, 0)], "itemid long, clock long, value long")
    polls = spark.createDataFrame([("hw-a", START + dt.timedelta(milliseconds=250))], POLL)
    rows = usage.volume_per_poll(history, items, polls).collect()
    assert {r.poll_ts: r.microbits for r in rows} == {None: Decimal(2_000_000_000), START + dt.timedelta(milliseconds=250): Decimal(14_000_000_000)}


def test_a_sample_held_for_hours_stays_whole_until_a_poll(spark, world):
    history = spark.createDataFrame([(4, _epoch(START), 8000), (4, _epoch(START) + 6 * 3600, 0)], "itemid long, clock long, value long")
    polls = spark.createDataFrame([("hw-a", _at(150))], POLL)
    rows = usage.volume_per_poll(history, world[3]["items"], polls).collect()
    assert sorted((r.poll_ts or START, r.microbits) for r in rows) == [(START, 8000 * 9000 * 10**6), (_at(150), 8000 * 12_600 * 10**6)]


def test_connection_records_minute_by_minute(spark, world):
    polls, sessions, samples, f = world
    held = [(d, _at(m), s, f"10.0.0.{(m + len(s)) % 3}") for d, m, s, _ in sessions if m % 4]
    minutes = list(_minutes(samples))
    want = {}
    for d, s in {(d, s) for d, _, s, _ in sessions}:
        run = []
        for m in [*polls[d], None]:
            if (d, m, s) in {x[:3] for x in sessions}:
                run.append(m)
            elif run:
                moved = defaultdict(int)
                for item, minute, rate in minutes:
                    if run[0] <= minute < run[-1] and list((d, s)) == list(ITEMS[item - 1][1:3]):
                        moved[ITEMS[item - 1][3], item] += rate * 60
                addresses = sorted({a for dd, ts, ss, a in held if (dd, ss) == (d, s) and _at(run[0]) <= ts <= _at(run[-1])})
                volume = [max((v / 8 for (m_, _), v in moved.items() if m_ == metric), default=None) for metric in ("download", "upload")]
                want[d, s, _at(run[0])] = (_at(run[-1]), run[-1] == polls[d][-1], addresses, *volume)
                run = []
    sequence = pr.in_sequence(f["polls"])
    volume = usage.volume_per_poll(f["history"], f["items"], sequence)
    rows = pr.connection_records(f["sessions"], sequence, spark.createDataFrame(held, POLL + ", subscriber string, address string"), volume).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)
    assert any(v[3] for v in want.values())


def test_alert_triage_alert_by_alert(spark, world):
    polls, sessions, _, f = world
    rng = random.Random(9)
    alerts = [(k, _at(rng.randrange(4000)), f"Item ID: {rng.randrange(1, 9)}") for k in range(80)]
    alerts += [(100, _at(polls["hw-a"][5]), "Item ID: 1"), (101, _at(3), "Item ID: 1"), (102, None, "Item ID: 1"), (103, _at(900), None)]
    want = {}
    for k, ts, message in alerts:
        item = int(message[9:]) if message else 8
        if item == 8:
            continue
        _, host, who, _ = ITEMS[item - 1]
        poll = max((m for m in polls.get(host, ()) if ts and _at(m) <= ts), default=None)
        there = lambda m: {s for d, mm, s, _ in sessions if (d, mm) == (host, m)}
        seen = max((m for m in polls.get(host, ()) if poll is not None and m <= poll and who in there(m)), default=None)
        segment = max((g for d, m, s, g in sessions if (d, m, s) == (host, seen, who) and g), default=None)
        near = {s for d, m, s, g in sessions if (d, m, g) == (host, seen, segment)} - {who}
        want[k] = (ts, host, who, None if poll is None else _at(poll), None if poll is None else seen == poll, None if seen is None else _at(seen), segment,
                   *((len(near), len(near & there(poll))) if segment else (None, None)))
    found = enrich.alert_triage(spark.createDataFrame(alerts + alerts[:9], "alert_id long, alert_ts timestamp_ntz, message string"),
                                f["items"], f["sessions"], f["polls"]).collect()
    assert {r.alert_id: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_address_pools(spark):
    held = [(0, "10.0.0.1", "a"), (0, "10.0.0.1", "b"), (0, "10.0.0.9", "c"), (0, "10.0.1.255", "d"), (1, "10.0.0.2", "a"), (1, "10.0.0.3", "b"),
            (1, "10.0.0.03", "c"), (1, "10.0.0.256", "c"), (1, "fe80::1", "c"), (2, "10.0.0.7", "a"), (9, "10.0.0.7", "a"), (30, "255.255.255.255", "a")]
    held = spark.createDataFrame([("hw-a", START + dt.timedelta(hours=h), a, s) for h, a, s in held], POLL + ", address string, subscriber string")
    polls = spark.createDataFrame([("hw-a", START + dt.timedelta(hours=h)) for h in (0, 1, 2, 3, 30)], POLL)
    rows = {tuple(r)[1:3]: tuple(r)[3:] for r in pr.address_pool_usage(held, polls, 24).collect()}
    day = START.date()
    assert rows == {("10.0.0.0/24", day): (2, START, 1.25, 5), ("10.0.1.0/24", day): (1, START, .25, 1),
                    ("255.255.255.0/24", day + dt.timedelta(1)): (1, START + dt.timedelta(hours=30), 1.0, 1)}
    assert {r.pool for r in pr.address_pool_usage(held, polls, 23).collect()} == {"10.0.0.0/23", "255.255.254.0/23"}


def test_archive_in_portions(spark, scratch):
    rng = random.Random(2)
    rows = [(rng.randrange(4), _epoch(START) + rng.randrange(4 * 86_400), rng.randrange(3) * 10**15) for _ in range(300)]
    rows += rows[:40] + [(1, _epoch(START), 5), (1, _epoch(START), 6), (1, None, 5), (None, None, None)]
    frame = lambda part: spark.createDataFrame(part, "itemid long, clock long, value long")
    whole = {r.day: r for r in archive_history(frame(rows), f"{scratch}/whole").collect()}
    assert sum(r.input_rows for r in whole.values()) == len(rows)
    for part in (rows[200:], rows[:250], rows[100:], rows[200:]):
        archive_history(frame(part), f"{scratch}/parts")
    again = {r.day: r for r in archive_history(frame(rows), f"{scratch}/parts").collect()}
    assert again == whole
    samples = archived_samples(spark, f"{scratch}/parts").collect()
    assert len(samples) == len(set(rows)) and {tuple(r)[:3] for r in samples} == set(rows)
    assert all(r.day == (r.clock and dt.datetime.fromtimestamp(r.clock, dt.timezone.utc).date()) for r in samples)


def test_archive_with_a_repeated_sample_is_refused(spark, scratch):
    history = spark.createDataFrame([(1, _epoch(START), 5)], "itemid long, clock long, value long")
    archive_history(history, scratch)
    archived_samples(spark, scratch).write.mode("append").partitionBy("day").parquet(f"{scratch}/samples")
    with pytest.raises(ValueError, match="1 samples"):
        archive_history(history, scratch)


def test_daily_report_counts_every_source_row_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    rows = JOBS["router_daily_report"](spark, root, scratch).collect()
    assert len({(r.device_id, r.day) for r in rows}) == len(rows)
    total = lambda c: sum(r[c] or 0 for r in rows)
    drops = presence.huawei_drop_events(spark, root).count() + presence.mikrotik_drop_events(spark, root).count()
    assert (total("drops"), total("outages")) == (drops, presence.access_segment_outages(spark, root).count())
    used = traffic.subscriber_usage_daily(spark, root).groupBy().sum("download_bytes", "upload_bytes").first()
    assert (total("download_bytes"), total("upload_bytes")) == pytest.approx(tuple(used))
    best = {}
    for r in presence.online_counts_per_poll(spark, root).collect():
        key = r.device_id, (r.poll_ts - dt.timedelta(hours=3)).date()
        best[key] = max(best.get(key, (-1, 0)), (r.subscribers, -_epoch(r.poll_ts)))
    assert {(r.device_id, r.day): (r.peak_online, -_epoch(r.peak_at)) for r in rows if r.peak_at} == best


def test_records_are_the_episodes(spark, data_dir):
    root = f"{data_dir}/odd"
    key = ["device_id", "subscriber", "first_seen", "last_seen", "still_online"]
    records, episodes = (sorted(map(tuple, q(spark, root).select(*key).collect())) for q in (reports.connection_records, presence.session_episodes))
    assert records == episodes
