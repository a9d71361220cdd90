"""Every query that has reference SQL returns exactly what the SQL returns,
on the regular tables and on the small copy with nulls, repeats and odd rows."""

import pytest

from netlens.plans import reference_sql, reference_sql_names
from netlens.plans.catalog import QUERIES
from tests.compare import diff, duck, duck_rows, spark_rows

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, root):
    path = f"{data_dir}/{root}"
    got = spark_rows(QUERIES[name](spark, path))
    want = duck_rows(duck(path), reference_sql(name))
    assert got == want, diff(got, want)
