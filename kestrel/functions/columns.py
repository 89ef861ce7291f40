"""Scalar column functions of the workflow, all built-in Spark expressions.

Everything here returns a ``Column`` and runs inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title: the first run of ASCII letters right after a space and right before a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for NULL and for NaN (NaN only exists in floating columns)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def present(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_double(c) -> Column:
    """The value as a double with NaN turned into NULL."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def extract_title(name) -> Column:
    """Title from a name; no match gives '' and NULL stays NULL."""
    return F.regexp_extract(_col(name), TITLE_PATTERN, 1)


def family_size(sibsp, parch) -> Column:
    """SibSp + Parch + 1; NULL propagates."""
    return (_col(sibsp) + _col(parch) + F.lit(1)).cast("int")


def is_alone(family) -> Column:
    """1 when the family size is 1, else 0 (NULL also gives 0)."""
    return F.when(_col(family) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def keyed_uniform(seed, *keys) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns.

    The first 8 hex digits of md5("<seed>:<key>:...") divided by 2**32.  It
    depends only on the values, never on partitioning or row order.
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digits = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2**32))


def keyed_index(seed, n, *keys) -> Column:
    """A repeatable integer in [0, n) from 15 hex digits of the keyed md5."""
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digits = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15)
    return F.pmod(F.conv(digits, 16, 10).cast("bigint"), _col(n) if not isinstance(n, int) else F.lit(n))


def perturb_scale(c, u, low: float = 1.2, high: float = 1.5) -> Column:
    """Multiply by a factor uniform in [low, high) taken from ``u``; missing stays."""
    c = _col(c)
    return F.when(present(c), c * (F.lit(low) + F.lit(high - low) * u)).otherwise(c)


def perturb_shift(c, u, low: int = -5, high: int = 5) -> Column:
    """Add a uniform integer in low ... high-1 taken from ``u``; missing stays."""
    c = _col(c)
    step = F.lit(low) + F.floor(F.lit(high - low) * u)
    return F.when(present(c), c + step).otherwise(c)


def clip_lower(c, low: float = 0.0) -> Column:
    """Raise values below ``low`` to it; NULL and NaN stay as they are."""
    c = _col(c)
    return F.when(c < F.lit(low), F.lit(low)).otherwise(c)


def utc_ts(c) -> Column:
    """A stored wall-clock UTC time as a TIMESTAMP column."""
    return _col(c).cast("timestamp")
