"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "bid",
    "bid_shipper",
    "service_group",
    "ceiling_service",
    "shipper_service",
    "target_price",
    "zone_weight",
    "incentive_cell",
    "accessorial",
    "response",
    "service_product",
    "incentive_cap",
    "prev_bid",
    "prev_service_group",
    "prev_shipper_service",
    "prev_target_price",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _is_num(v) -> bool:
    return isinstance(v, float)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_num(a) and _is_num(b):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row) -> tuple:
    return tuple(("n",) if _is_num(v) else ("v", str(v)) for v in row)


def _order(row) -> tuple:
    return tuple((0, 0.0) if v is None else (1, v if _is_num(v) and not math.isnan(v) else 0.0) for v in row)


def same_rows(got, expected) -> tuple[bool, list, list]:
    """Multiset equality; floats compared with a relative tolerance after
    grouping rows on their other values."""
    groups: dict[tuple, list[list]] = {}
    for side, rows in ((0, got), (1, expected)):
        for r in rows:
            nr = tuple(_norm(v) for v in r)
            groups.setdefault(_key(nr), [[], []])[side].append(nr)
    only_g, only_e = [], []
    for g, e in groups.values():
        g.sort(key=_order)
        e.sort(key=_order)
        if len(g) != len(e) or not all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e)):
            only_g += g[:3]
            only_e += e[:3]
    return not only_g and not only_e, only_g[:5], only_e[:5]


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    names, expected = duckdb_rows(folder, sql)
    cols = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    ok, only_g, only_e = same_rows(got, expected)
    if not ok:
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; Spark {only_g}; SQL {only_e}")
    return len(got)


def assert_same_frames(got_df, expected_df) -> int:
    """Two Spark results hold the same rows (as a multiset) under the same
    column names, floats compared with a relative tolerance."""
    assert got_df.columns == expected_df.columns, (got_df.columns, expected_df.columns)
    got = [tuple(r) for r in got_df.collect()]
    expected = [tuple(r) for r in expected_df.collect()]
    ok, only_g, only_e = same_rows(got, expected)
    if not ok:
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; got {only_g}; expected {only_e}")
    return len(got)
