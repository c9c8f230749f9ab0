"""Column expressions shared by the audit operators.

Everything here is a composition of built-in Spark SQL functions, so it runs
inside whole-stage code generation on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(col(ts))


def url_host(url, stop_chars: str = "/?#:") -> Column:
    """Host of a URL: the text between '://' and the next stop character.

    Lower-cased (ASCII letters only, as hosts are ASCII). Null when the URL
    has no '://'.
    """
    u = col(url)
    stop = "".join("\\" + ch for ch in stop_chars)
    host = F.regexp_extract(u, f"://([^{stop}]*)", 1)
    return F.when(u.contains("://"), F.lower(host))


def escape_key(name) -> Column:
    """Stored-key form of a cookie name: '__x' becomes '*__x*'."""
    n = col(name)
    return F.when(n.startswith("__"), F.concat(F.lit("*"), n, F.lit("*"))).otherwise(n)


def rtrim_unicode(s) -> Column:
    """Remove all trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col(s), r"(?U)\s+$", "")


def blank_to_null(s) -> Column:
    """Empty strings become null; other values pass through."""
    c = col(s)
    return F.when(c != "", c)


def strip_newlines(s) -> Column:
    return F.translate(col(s), "\n", "")


def trim_space(s) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(s), r"^\s+|\s+$", "")


def entries(array):
    """Number of elements of an array, 0 for null, whatever the session's ANSI mode."""
    array = F.col(array) if isinstance(array, str) else array
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def percent_decoded(text) -> Column:
    """``text`` with its percent-encoding decoded once as UTF-8; null if it has none or an invalid one.

    A plus sign stays as it is.
    """
    t = col(text)
    unknown = "\ufffd"  # what the decoder puts in place of bytes that are not UTF-8
    decoded = F.try_url_decode(F.replace(t, F.lit("+"), F.lit("%2B")))

    def count(value, pattern: str):
        return F.regexp_count(value, F.lit(pattern))

    sound = ~t.rlike("%(?![0-9A-Fa-f]{2})") & (count(decoded, unknown) == count(t, f"{unknown}|(?i)%EF%BF%BD"))
    return F.when(t.contains("%") & sound, decoded)


def json_object(text, schema: T.StructType) -> Column:
    """The JSON object in ``text`` by ``schema``; null unless the text is exactly one valid object.

    Spark's parser ignores what comes after a value. So the text is read twice,
    inside an array and inside an object: whatever closes one of them early
    leaves the other one invalid.
    """
    t = col(text)
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<struct<_: boolean>>", STRICT_JSON)) == 1
    inside = F.from_json(F.concat(F.lit('{"value":'), t, F.lit("}")), T.StructType([T.StructField("value", schema)]), STRICT_JSON)
    return F.when(alone, inside["value"])
