"""Each job with reference SQL is compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from vigil.plans import oracles


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        # Sums may differ in the last bits with the order of addition.
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


_CONNECTIONS = {}


def _duck(folder):
    """DuckDB with every table of ``folder`` registered as a view of its name."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _compare(spark, folder, name):
    duck = _duck(folder)
    job, sql = oracles.CHECKED[name]
    got = job(spark, folder)
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert got.columns == cols
    # Spark returns session-zone (UTC) naive datetimes; DuckDB aware ones.
    assert _rows(got.collect()) == _rows(expected)
    return len(expected)


# sf0.01, and the small tables with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.CHECKED))
def test_matches_reference_sql(spark, data_root_dir, tables, name):
    _compare(spark, os.path.join(data_root_dir, tables), name)
