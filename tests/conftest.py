import math
import os
import sys
import tempfile
from datetime import date, datetime

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["districts", "search_pages", "ad_pages", "raw_listings", "card_details"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from rentlens.session import RECOMMENDED_CONF

    # Python workers start in the current folder; starting elsewhere proves the
    # package's UDF code reaches them with the tasks, not through the repo folder.
    os.chdir(tempfile.mkdtemp(prefix="rentlens-cwd-"))
    builder = (SparkSession.builder.master("local[4]").appName("rentlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-tests-"))
    yield session


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (date, datetime)):
        return (5, v.isoformat())
    return (6, str(v))


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == 4:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _coarse(row):
    return tuple((k, round(v, 3) if k == 2 else v) if not isinstance(v, tuple) or k != 4 else (k, v)
                 for k, v in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Multiset equality with a relative tolerance on numbers."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: repr(_coarse(r)))
    e = sorted(expected, key=lambda r: repr(_coarse(r)))
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
