"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the JVM; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent. Anything else ("N/A", "12d", "NaN", "1,234.50", "") is missing.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Written dates: ISO day first (anything after the day is ignored) or US month-first.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: str | Column, b: str | Column) -> Column:
    """Division that yields NULL instead of failing on a zero divisor (ANSI mode)."""
    return F.try_divide(col_(a), col_(b))


def series_window(keys: tuple[str, ...] | list[str], order: str = "date") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(keys: tuple[str, ...] | list[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def rolling(agg, x: str | Column, k: int, w: WindowSpec) -> Column:
    """``agg`` over the current row and the k - 1 rows before it.

    NULL until the frame holds k non-null values, as a trailing k-row mean is
    undefined before that; Spark alone would aggregate the partial frame.
    """
    frame = w.rowsBetween(-(k - 1), 0)
    x = col_(x)
    return F.when(F.count(x).over(frame) == k, agg(x).over(frame))


def parse_decimal(field: str | Column, allow_dollar: bool = True) -> Column:
    """A trimmed text field as a double, or NULL unless it is a decimal number.

    One leading ``$`` is removed first when ``allow_dollar`` is set. The
    pattern guard is needed because a bare cast accepts ``NaN`` and
    ``Infinity``.
    """
    f = F.trim(col_(field))
    if allow_dollar:
        f = F.when(f.startswith("$"), F.substring(f, 2, 2**31 - 1)).otherwise(f)
    return F.when(f.rlike(DECIMAL_PATTERN), f.try_cast("double"))


def parse_day(field: str | Column) -> Column:
    """The calendar day written in a text field, or NULL when unreadable.

    ``YYYY-MM-DD`` with anything after it (a time, an offset) keeps the written
    day: the text is never turned into an instant first, so an offset cannot
    move the day. ``MM/DD/YYYY`` is the other accepted form.
    """
    f = F.trim(col_(field))
    us = F.concat_ws("-", F.substring(f, 7, 4), F.substring(f, 1, 2), F.substring(f, 4, 2))
    # A cast reads ISO days many times faster than a date pattern does.
    return (F.when(f.rlike(ISO_DAY_PATTERN), F.substring(f, 1, 10))
            .when(f.rlike(US_DAY_PATTERN), us)).try_cast("date")


def varies(value: Column) -> Column:
    """Aggregate: whether a column has two different values.

    Merged partial variances of a constant column can come out just above 0,
    so a variance does not tell.
    """
    return F.min(value) < F.max(value)


def pair_corr(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when undefined.

    Spark's ``corr`` fails on a constant column under ANSI mode, so the
    correlation is assembled from the regression sums instead.
    """
    a, b = col_(a), col_(b)
    both = varies(F.when(b.isNotNull(), a)) & varies(F.when(a.isNotNull(), b))
    return F.when(both, F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the inverse of the
# standard normal distribution, accurate to about 1e-16: numerator and
# denominator of the central region (|p - 0.5| <= 0.425), then of the two
# tail regions split at r = 5.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2,
            5.3941960214247511077e3, 2.1213794301586595867e4, 3.9307895800092710610e4,
            2.8729085735721942674e4, 5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0,
            6.89767334985100004550e-1, 1.48103976427480074590e-1, 1.51986665636164571966e-2,
            5.47593808499534494600e-4, 1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1,
            1.48753612908506148525e-2, 7.86869131145613259100e-4, 1.84631831751005468180e-5,
            1.42151175831644588870e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: str | Column) -> Column:
    """Inverse standard normal CDF as a column expression (AS 241)."""
    p = col_(p)
    q = p - 0.5
    r_central = 0.180625 - q * q
    central = q * _poly(_AS241_A, r_central) / _poly(_AS241_B, r_central)
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    near = r - 1.6
    far = r - 5.0
    tail = F.when(r <= 5.0, _poly(_AS241_C, near) / _poly(_AS241_D, near)) \
        .otherwise(_poly(_AS241_E, far) / _poly(_AS241_F, far))
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


SQRT_2PI = math.sqrt(2.0 * math.pi)


def normal_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / SQRT_2PI
