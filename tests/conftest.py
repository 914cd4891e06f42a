import os
import sys
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from estately.session import build_session

    os.environ.setdefault("PYTHONPATH", ROOT)
    work = tempfile.mkdtemp(prefix="estately-test-")
    session = build_session("local[4]", "estately-tests", 8, {
        "spark.checkpoint.dir": os.path.join(work, "ckpt"),
        "spark.estately.output.dir": os.path.join(work, "out"),
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": ROOT,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def least_squares_dir(small_dir, tmp_path_factory):
    """The small tables with least squares as the only candidate, so that training is quick."""
    tables = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != "model_candidates.parquet":
            os.symlink(os.path.join(small_dir, name), tables / name)
    candidates = pq.read_table(os.path.join(small_dir, "model_candidates.parquet"))
    pq.write_table(candidates.filter(pc.equal(candidates["position"], 1)), tables / "model_candidates.parquet")
    return str(tables)
