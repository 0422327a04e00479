"""Row-set comparison helpers for tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(expected: Counter, actual: Counter, label: str = "") -> None:
    missing = list((expected - actual).elements())
    extra = list((actual - expected).elements())
    # Rows that differ only by float rounding are paired with a tolerance.
    unmatched = []
    for row in missing:
        for i, other in enumerate(extra):
            if _close(row, other):
                del extra[i]
                break
        else:
            unmatched.append(row)
    if unmatched or extra:
        raise AssertionError(
            f"{label}: {len(unmatched)} expected rows missing, {len(extra)} unexpected rows\n"
            f"missing e.g. {unmatched[:5]}\nunexpected e.g. {extra[:5]}"
        )


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd tables folders."""
    return os.environ["TEST_DATA_DIR"]
