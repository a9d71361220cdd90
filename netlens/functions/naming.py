"""Subscriber and metric names cut from Zabbix item names.

Cuts use ``substring_index``: a missing delimiter keeps the whole text, so odd
item names become odd subscribers rather than being dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.constants import HUAWEI_PREFIX, MIKROTIK_PREFIX


def huawei_subscriber(name: Column) -> Column:
    """Before the first ``' -'``, then after the last ``'Cliente '``, then before the first ``':'``."""
    step = F.substring_index(name, " -", 1)
    step = F.substring_index(step, "Cliente ", -1)
    return F.substring_index(step, ":", 1)


def mikrotik_subscriber(name: Column) -> Column:
    """After the last ``'pppoe-'``, then before the first ``'>'``, spaces trimmed."""
    step = F.substring_index(name, "pppoe-", -1)
    return F.trim(F.substring_index(step, ">", 1))


# Item-name endings and the report column each feeds, per vendor.
HUAWEI_METRICS = (
    (": Bits received", "download"),
    (": Bits sent", "upload"),
    ("- 3 Horas", "h3"),
    ("- 24 Horas", "h24"),
    ("- 7 Dias", "d7"),
    ("- 15 Dias", "d15"),
    ("- 30 Dias", "d30"),
)
MIKROTIK_METRICS = tuple(m for m in HUAWEI_METRICS if m[1] != "h24")


def metric_of(name: Column, metrics) -> Column:
    """The metric named by an item's ending, or null."""
    expr = None
    for ending, metric in metrics:
        cond = name.endswith(ending)
        expr = F.when(cond, F.lit(metric)) if expr is None else expr.when(cond, F.lit(metric))
    return expr


@dataclass(frozen=True)
class VendorProfile:
    """What distinguishes one vendor's subscriber items."""

    vendor: str
    host_prefix: str
    name_marker: str
    metrics: tuple

    def subscriber(self, name: Column) -> Column:
        if self.vendor == "huawei":
            return huawei_subscriber(name)
        return mikrotik_subscriber(name)

    def metric(self, name: Column) -> Column:
        return metric_of(name, self.metrics)

    @property
    def metric_columns(self) -> list[str]:
        return [m for _, m in self.metrics]


HUAWEI = VendorProfile("huawei", HUAWEI_PREFIX, "Cliente", HUAWEI_METRICS)
MIKROTIK = VendorProfile("mikrotik", MIKROTIK_PREFIX, "pppoe", MIKROTIK_METRICS)
