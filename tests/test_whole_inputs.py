"""Results that must not depend on how large or how old the input is; all rows are made up for the tests."""

import datetime as dt

import pytest
from netlens.operators import traffic as tr
from netlens.session import checkpoint_root
from netlens.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 11, 1, 12)


def test_latest_samples_of_extreme_values(spark):
    top = 2**63 - 1
    rows = [(1, 5, 0), (1, 9, top), (1, 9, 3), (2, 7, top), (2, 8, 0), (3, 1_796_083_200, top - 1), (4, 0, 0), (5, 3, -2**63)]
    found = tr.latest_samples(spark.createDataFrame(rows, SCHEMAS["history_uint"])).collect()
    assert sorted(map(tuple, found)) == [(1, 9, top), (2, 8, 0), (3, 1_796_083_200, top - 1), (4, 0, 0), (5, 3, -2**63)]


def test_cluster_needs_a_shared_checkpoint_folder():
    class Nothing:
        def get(self, *_):
            return None

        def isDefined(self):
            return False

        def getCheckpointDir(self):
            return self

        def sc(self):
            return self

        def getConf(self):
            return self

    cluster = Nothing()
    cluster.conf, cluster.sparkContext, cluster._jsc, cluster.master = cluster, cluster, cluster, "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
