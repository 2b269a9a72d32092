import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from adlift.sources.schemas import LAYOUTS

EXPORT_TABLES = ("facebook_ads", "google_ads", "tiktok_ads")
PARAMETER_TABLES = ("budgets", "cpa_targets", "reallocation_scenarios", "scale_scenarios")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("adlift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="adlift-run-")


def duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in EXPORT_TABLES + PARAMETER_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, datetime):
        return _utc_naive(v).isoformat()
    return str(v)


def _utc_naive(v):
    return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def _same(u, v):
    if isinstance(u, float) or isinstance(v, float):
        if u is None or v is None:
            return u is None and v is None
        if math.isnan(u) or math.isnan(v):
            return math.isnan(u) and math.isnan(v)
        return math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(u, datetime) and isinstance(v, datetime):
        return _utc_naive(u) == _utc_naive(v)
    return u == v


def assert_same_rows(actual, expected):
    """Equal multisets of rows, doubles compared within 1e-9."""
    a = sorted((tuple(r) for r in actual), key=lambda r: tuple(_norm(x) for x in r))
    b = sorted((tuple(r) for r in expected), key=lambda r: tuple(_norm(x) for x in r))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)), f"{x} != {y}"


def export_rows(platform, rows):
    """Complete export rows from partial dicts; unspecified optional columns are NULL."""
    layout = LAYOUTS[platform]
    out = []
    for r in rows:
        full = {c: None for c in layout.columns}
        full.update(
            {
                "date": date(2026, 1, 5),
                "campaign_id": "1",
                "campaign_name": "C1",
                layout.columns[3]: "g1",
                layout.columns[4]: "G1",
                "impressions": 1000,
                "clicks": 10,
                layout.spend: 10.0,
                "conversions": 1,
                "exported_at": datetime(2026, 1, 6, 6, 0, tzinfo=timezone.utc),
            }
        )
        full.update({layout.export_name(k) or k: v for k, v in r.items()})
        out.append(tuple(full[c] for c in layout.columns))
    return out


@pytest.fixture
def make_exports(spark):
    """Build export DataFrames from partial row dicts, keyed by platform."""

    def build(**rows_by_platform):
        return {
            p: spark.createDataFrame(export_rows(p, rows), LAYOUTS[p].schema)
            for p, rows in rows_by_platform.items()
        }

    return build
