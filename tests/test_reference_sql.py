import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from sectorlens.plans import jobs
from sectorlens.plans.reference_sql import REFERENCE_SQL

TABLES = ("stock_lines", "index_lines", "listings", "tracked_indices")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    base = os.path.join(data_root, "sf0.001")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    got_df = getattr(jobs, name)(spark, small_dir)
    got = [tuple(r) for r in got_df.collect()]
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    assert len(got) == len(want)
    gb, wb = _bag(got), _bag(want)
    if gb != wb:
        only_got = list((gb - wb).elements())[:5]
        only_want = list((wb - gb).elements())[:5]
        pytest.fail(f"{name}: spark-only {only_got} reference-only {only_want}")
