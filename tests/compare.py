"""Multiset comparison of a Spark result with rows from DuckDB, with a tolerance for doubles."""

import datetime
import math
from collections import defaultdict


def _plain(v):
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _is_float(v):
    return isinstance(v, float) or (isinstance(v, tuple) and any(isinstance(x, float) for x in v))


def _close(a, b, rel, abs_tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple(None if _is_float(v) else v for v in row)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, tuple):
            out.append((3, tuple(float("-inf") if x is None else x for x in v)))
        elif isinstance(v, float):
            out.append((2, v))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, columns=None):
    a = [tuple(_plain(x) for x in r) for r in spark_rows]
    b = [tuple(_plain(x) for x in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)} columns={columns}"
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a:
        ga[_key(r)].append(r)
    for r in b:
        gb[_key(r)].append(r)
    bad = []
    for k in set(ga) | set(gb):
        xs = sorted(ga.get(k, []), key=_sort_key)
        ys = sorted(gb.get(k, []), key=_sort_key)
        if len(xs) != len(ys) or not all(_close(x, y, rel, abs_tol) for x, y in zip(xs, ys)):
            bad.append((xs[:2], ys[:2]))
    if bad:
        raise AssertionError(f"{len(bad)} groups differ, columns={columns}; first: {bad[:3]}")
