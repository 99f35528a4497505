import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("sectorlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session: give it a shared working folder when none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sectorlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def lines_frame(spark, files):
    """Landed-lines frame from ``{(file_name, landed_at_iso): [line, ...]}``."""
    import datetime as dt

    rows = []
    for (name, landed), lines in files.items():
        ts = dt.datetime.fromisoformat(landed)
        for i, text in enumerate(lines, start=1):
            rows.append((name, ts, i, text))
    return spark.createDataFrame(
        rows, "file_name string, landed_at timestamp, line_no bigint, line_text string"
    )
