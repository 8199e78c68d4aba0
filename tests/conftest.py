import tempfile

import pytest
from data_folders import data_root
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("msgflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="msgflow-test-"))
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="msgflow-run-")
