"""Made-up router histories for tests, rendered as landed captures.

All names, addresses and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from netlens.constants import CMD_IP, CMD_LOGIN, CMD_TERSE, CMD_TIME, CMD_VLAN

START = dt.datetime(2026, 11, 1, 0, 0, 0)


def huawei_history(rng: random.Random, device: str, n_polls: int):
    """Random polls of one Huawei router: (poll_ts, ok, snapshot or None).

    Snapshots map index -> (login, vlan).  Histories include failed polls,
    empty polls, index reuse, logins moving index and double sessions.
    """
    logins = [f"user{rng.randint(0, 9)}" for _ in range(6)]
    polls = []
    current: dict[int, tuple[str, int]] = {}
    for k in range(n_polls):
        ts = START + dt.timedelta(hours=3 * k, milliseconds=rng.randint(0, 999))
        roll = rng.random()
        if roll < 0.12:
            polls.append((ts, False, None))
            continue
        if roll < 0.2:
            current = {}
        else:
            for _ in range(rng.randint(0, 3)):
                action = rng.random()
                if action < 0.4 and current:
                    current.pop(rng.choice(sorted(current)))
                else:
                    current[rng.randint(1, 8)] = (rng.choice(logins), rng.choice([100, 200, 300]))
        polls.append((ts, True, dict(current)))
    return polls


def mikrotik_history(rng: random.Random, device: str, n_polls: int):
    """Random polls of one MikroTik router: (poll_ts, ok, list of (name, vlan, uptime, mtu))."""
    names = [f"sub{rng.randint(0, 7)}" for _ in range(6)]
    polls = []
    current: list[tuple[str, str, str, str]] = []
    for k in range(n_polls):
        ts = START + dt.timedelta(hours=3 * k, minutes=7, milliseconds=rng.randint(0, 999))
        roll = rng.random()
        if roll < 0.12:
            polls.append((ts, False, None))
            continue
        if roll < 0.2:
            current = []
        else:
            for _ in range(rng.randint(0, 3)):
                if rng.random() < 0.4 and current:
                    current.pop(rng.randrange(len(current)))
                else:
                    current.append((rng.choice(names), f"vlan{rng.randint(1, 3)}", f"{rng.randint(1, 9)}h",
                                    rng.choice(["1480", "1492"])))
        polls.append((ts, True, list(current)))
    return polls


def render_huawei(device: str, ts, snapshot, landed) -> list[tuple]:
    login_lines = [f'.1.3.6.1.4.1.2011.5.2.1.15.1.3.{i} = STRING: "{lg}"' for i, (lg, _) in sorted(snapshot.items())]
    vlan_lines = [f".1.3.6.1.4.1.2011.5.2.1.15.1.11.{i} = INTEGER: {v}" for i, (_, v) in sorted(snapshot.items())]
    ip_lines = [f".1.3.6.1.4.1.2011.5.2.1.15.1.15.{i} = IpAddress: 100.64.0.{i}" for i in sorted(snapshot)]
    time_lines = [f".1.3.6.1.4.1.2011.5.2.1.16.1.18.{i} = INTEGER: {1000 + i}" for i in sorted(snapshot)]
    return [(device, ts, CMD_LOGIN, "\n".join(login_lines), landed),
            (device, ts, CMD_VLAN, "\r\n".join(vlan_lines), landed + dt.timedelta(seconds=1)),
            (device, ts, CMD_IP, "\n".join(ip_lines), landed + dt.timedelta(seconds=2)),
            (device, ts, CMD_TIME, "\n".join(time_lines), landed + dt.timedelta(seconds=3))]


def render_mikrotik(device: str, ts, entries, landed) -> list[tuple]:
    lines = [f" {k} R name=<pppoe-{n}> user={n} service=svc caller-id=02:00:00:00:00:0{k % 10} "
             f"interface={v} uptime={u} mtu={m} mru=1480" for k, (n, v, u, m) in enumerate(entries)]
    return [(device, ts, CMD_TERSE, "\n".join(lines), landed)]


def build(seed: int = 11, devices: int = 12, n_polls: int = 20, late_share: float = 0.1):
    """Polls and captures rows for Huawei and MikroTik routers.

    Returns (polls_rows, capture_rows, histories) where histories maps a
    device to its list of (poll_ts, ok, snapshot, landed_at).
    """
    rng = random.Random(seed)
    polls_rows, capture_rows, histories = [], [], {}
    for d in range(devices):
        vendor = "hw" if d % 2 == 0 else "mk"
        device = f"{vendor}-bng-{d:05d}"
        hist = huawei_history(rng, device, n_polls) if vendor == "hw" else mikrotik_history(rng, device, n_polls)
        out = []
        for ts, ok, snap in hist:
            late = rng.random() < late_share
            landed = ts + dt.timedelta(hours=rng.randint(7, 30) if late else 0, seconds=5)
            polls_rows.append((device, ts, ok))
            if ok:
                rendered = render_huawei(device, ts, snap, landed) if vendor == "hw" else \
                    render_mikrotik(device, ts, snap, landed)
                capture_rows.extend(rendered)
            out.append((ts, ok, snap, landed))
        histories[device] = out
    return polls_rows, capture_rows, histories


def fold_huawei(polls):
    """The offline history after applying polls one by one, literally."""
    offline: list[tuple] = []
    previous = None
    prev_ts = None
    for ts, snap in polls:
        if previous is not None:
            for idx, (login, vlan) in previous.items():
                if idx not in snap:
                    offline.append((login, prev_ts, "" if vlan is None else str(vlan)))
        present = {login for login, _ in snap.values()}
        offline = [row for row in offline if row[0] not in present]
        previous, prev_ts = snap, ts
    return offline


def fold_mikrotik(polls):
    """The MikroTik offline table after applying polls one by one, literally."""
    offline: list[tuple] = []
    previous: dict[str, tuple] | None = None
    for ts, entries in polls:
        names_now = {e[0] for e in entries}
        offline = [row for row in offline if row[0] not in names_now]
        if previous is not None:
            for name, attrs in previous.items():
                if name not in names_now:
                    offline.append((name, *attrs, ts))
        last: dict[str, tuple] = {}
        for name, vlan, uptime, mtu in entries:
            last[name] = (vlan, uptime, mtu)
        previous = last
    return offline


def applied_polls(history):
    """Valid polls applied by the landing rule: newer than every poll landed before."""
    valid = [(ts, snap, landed) for ts, ok, snap, landed in history if ok]
    applied, newest = [], None
    for ts, snap, landed in sorted(valid, key=lambda r: (r[2], r[0])):
        if newest is None or ts > newest:
            applied.append((ts, snap))
            newest = ts
    return sorted(applied, key=lambda r: r[0])
