"""Column rules for logged cookies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

SECONDS_PER_DAY = 86400


def lifetime_label(expires="cookie_expires", observed="cookie_date") -> Column:
    """Remaining lifetime of a cookie when it was observed.

    ``Session`` for a negative expiry (the browser's -1), ``Expired`` when the
    expiry (epoch seconds) lies before the observation, else the whole number
    of days left followed by `` days``. A null, NaN or infinite expiry gives
    null.
    """
    exp = col(expires)
    seen = F.unix_micros(col(observed)) / F.lit(1_000_000.0)
    days = F.floor((exp - seen) / F.lit(float(SECONDS_PER_DAY)))
    return (
        F.when(exp.isNull() | F.isnan(exp), F.lit(None).cast("string"))
        .when(exp < 0, F.lit("Session"))
        .when(exp < seen, F.lit("Expired"))
        .when(exp == float("inf"), F.lit(None).cast("string"))
        .otherwise(F.concat(days.cast("string"), F.lit(" days")))
    )


def outlives(expires="cookie_expires", observed="cookie_date", max_months: int = 13) -> Column:
    """Whether a cookie expires more than ``max_months`` calendar months (in UTC) after it was observed.

    Session cookies (null, NaN or negative expiry) never do.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(observed).cast("timestamp_ntz"))
    limit = utc + F.make_ym_interval(F.lit(0), F.lit(max_months))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), limit)
    return (col(expires) >= 0) & ~F.isnan(col(expires)) & (col(expires) > micros / 1_000_000)
