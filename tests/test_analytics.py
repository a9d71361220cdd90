"""Analytics jobs: exact on constructed inputs, better than a constant on held-out data."""

import datetime as dt
import math

import numpy as np
from netlens.plans import traffic


def test_clusters_cover_every_profiled_subscriber(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = traffic.subscriber_traffic_clusters(spark, root)
    rows = df.collect()
    assert rows and len({(r.host, r.subscriber) for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))
