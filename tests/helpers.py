"""Row comparison between Spark results, DuckDB results and plain Python."""

from __future__ import annotations

import datetime as dt
import math
import struct
from decimal import Decimal

from pyspark.sql import Row


def norm(value, digits: int | str = 9):
    """A hashable canonical form of one value.

    Floats keep ``digits`` significant digits, or are rounded to single
    precision when ``digits`` is ``"f32"`` (values read back from text).
    """
    if isinstance(value, Row):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if digits == "f32":
            return struct.unpack("f", struct.pack("f", value))[0]
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def spark_rows(df, columns=None, digits: int = 9):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def duck_rows(con, sql: str, columns, digits: int = 9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(row[i], digits) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same(left, right, label: str = ""):
    if left == right:
        return
    ls, rs = set(left), set(right)
    only_l = sorted(ls - rs, key=repr)[:5]
    only_r = sorted(rs - ls, key=repr)[:5]
    raise AssertionError(
        f"{label}: {len(left)} vs {len(right)} rows; only left {only_l}; only right {only_r}")
