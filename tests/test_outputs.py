"""Results that replace earlier ones, and refreshes that rewrite only what changed."""

import datetime as dt
import os
import shutil

import pytest

from sectorlens.operators import clean
from sectorlens.plans import jobs, refresh, tables
from sectorlens.plans.workspace import list_children, new_work_dir, output_dir, read_table, replace_table
from sectorlens.sources.landed import STOCKS
from tests.conftest import lines_frame
from tests.test_refresh import FILES, HEAD, same


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory):
    """A data folder of its own, so that outputs of other tests don't count."""
    path = tmp_path_factory.mktemp("market")
    for name in ("stock_lines", "index_lines", "listings"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), path)
    return str(path)


def test_a_table_has_one_current_copy(spark):
    out = new_work_dir(spark, "outputs-test")
    first = replace_table(spark, spark.range(3), out)
    second = replace_table(spark, spark.range(5), out)
    assert (first.count(), second.count(), read_table(spark, out).count()) == (3, 5, 5)
    third = replace_table(spark, spark.range(7), out)
    assert (second.count(), third.count(), read_table(spark, out).count()) == (5, 7, 7)
    assert sorted(c for c in list_children(spark, out) if c[0] != "_") == ["a", "b"]


def test_a_stopped_run_changes_nothing(spark):
    out = new_work_dir(spark, "outputs-test")
    replace_table(spark, spark.range(3), out)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark, spark.range(5).selectExpr("raise_error('made to fail') AS id"), out)
    assert read_table(spark, out).count() == 3


def test_second_run_replaces_the_first(spark, folder):
    first, second = (jobs.stock_master_table(spark, folder) for _ in range(2))
    assert same(first, second)
    assert same(read_table(spark, f"{output_dir(spark, folder, 'cleaned')}/stock_master"), second)
    loads = [sorted(map(tuple, jobs.load_market_tables(spark, folder).collect())) for _ in range(3)]
    assert loads[0] == loads[1] == loads[2]
    out = output_dir(spark, folder, "market_tables")
    assert len(list_children(spark, f"{out}/_versions")) == 2
    assert {t: df.count() for t, df in tables.read_tables(spark, out).items()} == dict(loads[0])


def test_second_refresh_has_nothing_to_do(spark, folder):
    first = jobs.scheduled_refresh(spark, folder)
    out = f"{output_dir(spark, folder, 'refresh')}/daily_prices"
    before = refresh._newest_buckets(spark, out)
    assert same(jobs.scheduled_refresh(spark, folder), first)
    assert refresh._newest_buckets(spark, out) == before


def test_refresh_rewrites_only_touched_buckets(spark):
    out = new_work_dir(spark, "refresh-test")
    refresh.refresh_table(spark, lines_frame(spark, FILES), STOCKS, out)
    before = refresh._newest_buckets(spark, out)
    more = FILES | {("stock_BBB.csv", "2021-01-08T09:00:00"): [HEAD, "2021-01-05,1,1,1,66,5"]}
    got = refresh.refresh_table(spark, lines_frame(spark, more), STOCKS, out)
    assert list(map(tuple, got.collect())) == [(dt.date(2021, 1, 8), 1, 1, 0)]
    after = refresh._newest_buckets(spark, out)
    assert before.keys() == after.keys() and sum(before[k] != after[k] for k in before) == 1
    assert same(refresh.refreshed_table(spark, out), clean.clean_stock_bars(lines_frame(spark, more)))
