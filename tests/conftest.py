import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("reviewlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import scale_dir

    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.helpers import scale_dir

    return scale_dir("sf0.001")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="reviewlens-case-")
