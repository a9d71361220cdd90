"""Time-weighted traffic on worked values; all samples are made up."""

import datetime as dt
import random
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

from netlens.functions.naming import HUAWEI
from netlens.operators.traffic import traffic_report
from netlens.operators.usage import router_busy_hour, subscriber_usage_daily

UTC = dt.timezone.utc
LABELS = [(1, "hw-a", "ana", "download"), (2, "hw-a", "ana", "upload"), (3, "hw-a", "ana", "download"), (4, "hw-a", "Ana", "download"), (5, "hw-a", "ana", "h3")]


def _at(*when, zone="America/Sao_Paulo", fold=0):
    return int(dt.datetime(*when, tzinfo=ZoneInfo(zone), fold=fold).timestamp())


def _frames(spark, samples):
    return (spark.createDataFrame(samples, "itemid long, clock long, value long"),
            spark.createDataFrame(LABELS, "itemid long, host string, subscriber string, metric string"))


def test_a_span_over_midnight_is_divided(spark):
    night = _at(2026, 11, 2, 23, 50)
    samples = [(1, night, 800), (1, night, 100), (1, night, 800), (1, night + 1800, 0), (1, night + 3600, 5),
               (3, night, 80), (3, night + 600, 999), (2, night + 1800, 7)]
    rows = sorted(map(tuple, subscriber_usage_daily(*_frames(spark, samples), "America/Sao_Paulo").collect()))
    assert rows == [("hw-a", "ana", dt.date(2026, 11, 2), 60_000.0, None), ("hw-a", "ana", dt.date(2026, 11, 3), 120_000.0, None)]


def test_days_and_hours_at_clock_changes(spark):
    # In 2018 midnight of 4 November was skipped in this zone; in 2019 the hour before midnight of 17 February came twice.
    short, long = _at(2018, 11, 3, 0), _at(2019, 2, 16, 0)
    samples = [(1, short, 8), (1, _at(2018, 11, 5, 0), 0), (4, long, 8), (4, _at(2019, 2, 17, 0), 0)]
    frames = _frames(spark, samples)
    days = {(r.subscriber, r.day): r.download_bytes for r in subscriber_usage_daily(*frames, "America/Sao_Paulo").collect()}
    assert days["ana", dt.date(2018, 11, 3)] == 86_400 and days["ana", dt.date(2018, 11, 4)] == 82_800
    assert days["Ana", dt.date(2019, 2, 16)] == 90_000
    hours = {r.day: (r.busy_hour, r.mean_bps) for r in router_busy_hour(*frames, "America/Sao_Paulo").collect()}
    assert hours[dt.date(2018, 11, 4)] == (dt.datetime(2018, 11, 4, 1), 8.0)
    assert hours[dt.date(2019, 2, 16)] == (dt.datetime(2019, 2, 16, 23), 16.0)


def test_equals_counting_second_by_second(spark):
    rng = random.Random(3)
    start = _at(2026, 11, 2, 20)
    samples = [(i, start + 60 * rng.randrange(60 * 60), rng.randrange(1000)) for i in (1, 2, 3, 4) for _ in range(40)]
    rates = defaultdict(dict)
    for item, clock, value in samples:
        rates[item][clock] = max(value, rates[item].get(clock, 0))
    by_hour, by_day = defaultdict(int), defaultdict(int)
    for item, values in rates.items():
        clocks = sorted(values)
        for a, b in zip(clocks, clocks[1:]):
            for minute in range(a, b, 60):
                hour = dt.datetime.fromtimestamp(minute, ZoneInfo("America/Sao_Paulo")).replace(minute=0, second=0, tzinfo=None)
                by_hour[item, hour] += 60 * values[a]
                by_day[item, hour.date()] += 60 * values[a]
    frames = _frames(spark, samples + samples[:9])
    for r in subscriber_usage_daily(*frames, "America/Sao_Paulo").collect():
        down = [by_day[i, r.day] for i, _, s, m in LABELS if s == r.subscriber and m == "download" and (i, r.day) in by_day]
        assert r.download_bytes == (max(down) / 8 if down else None)
    found = router_busy_hour(*frames, "America/Sao_Paulo").collect()
    assert {r.day for r in found} == {h.date() for i, h in by_hour if i != 2}
    for r in found:
        totals = defaultdict(int)
        for (item, hour), bits in by_hour.items():
            if item != 2 and hour.date() == r.day:
                totals[hour] += bits
        assert (r.busy_hour, r.mean_bps) == min(((h, b / 3600) for h, b in totals.items()), key=lambda x: (-x[1], x[0]))


def test_report_time_of_a_database_in_another_zone(spark):
    items = spark.createDataFrame([(1, 9, "Cliente a: Bits received"), (2, 9, "Cliente b: Bits received")], "itemid long, hostid long, name string")
    hosts = spark.createDataFrame([(9, "hw-x")], "hostid long, host string")
    # The last hour of summer time and the first after it, both 23:30 on the wall.
    clocks = [_at(2019, 2, 16, 23, 30, fold=f) for f in (0, 1)]
    history = spark.createDataFrame([(1, clocks[0], 5), (2, clocks[1], 5)], "itemid long, clock long, value long")
    assert clocks[1] - clocks[0] == 3600
    local = {r.subscriber: r.latest_timestamp for r in traffic_report(history, items, hosts, HUAWEI, source_tz="America/Sao_Paulo").collect()}
    assert local == dict.fromkeys("ab", dt.datetime(2019, 2, 17, 2, 30))
    utc = {r.subscriber: r.latest_timestamp for r in traffic_report(history, items, hosts, HUAWEI).collect()}
    assert utc == {"a": dt.datetime(2019, 2, 17, 4, 30), "b": dt.datetime(2019, 2, 17, 5, 30)}


def test_long_held_samples_are_not_divided_into_hours(spark):
    hours = router_busy_hour(*_frames(spark, []), "America/Sao_Paulo")
    plan = hours._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [itemid" in line and "period" in line]


def test_an_item_idle_for_days_holds_its_rate_in_every_hour(spark):
    start = _at(2026, 11, 2, 22, 30)
    samples = [(1, start, 40), (1, start + 3 * 86_400, 0), (4, start + 86_400, 0), (4, start + 90_000, 7), (4, start + 90_060, 1)]
    rows = sorted(map(tuple, router_busy_hour(*_frames(spark, samples), "America/Sao_Paulo").collect()))
    days = [dt.date(2026, 11, d) for d in (2, 3, 4, 5)]
    assert rows == [("hw-a", days[0], dt.datetime(2026, 11, 2, 23), 40.0), ("hw-a", days[1], dt.datetime(2026, 11, 3, 23), 40 + 7 * 60 / 3600),
                    ("hw-a", days[2], dt.datetime(2026, 11, 4, 0), 40.0), ("hw-a", days[3], dt.datetime(2026, 11, 5, 0), 40.0)]


def test_daily_usage_prepares_only_samples_it_needs(spark):
    days = subscriber_usage_daily(*_frames(spark, []), "America/Sao_Paulo")
    plan = days._jdf.queryExecution().analyzed().toString()
    assert plan.count("LeftSemi") and not re.search(r"Aggregate \[itemid#\d+L, clock#\d+L\]", plan)
