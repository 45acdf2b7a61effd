import math
import os

import duckdb
import pandas as pd
import pytest

from cardsentry.session import local_session

TABLES = ("payments", "pending_payments", "payment_submissions", "model_scores", "model_registry", "model_trees")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session("cardsentry-tests", cores="*", partitions=8)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _same(a, b, tol=1e-6) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key, tol=1e-6):
    """Compare two result tables row by row on ``key``, numbers within ``tol``."""
    key = list(key)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            x = None if x is pd.NA else x
            y = None if y is pd.NA else y
            if not _same(x, y, tol):
                bad.append((c, got.loc[i, key].tolist(), x, y))
                break
    assert not bad, bad[:10]


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
