"""The scanners' CSV logs: cookie files in four layouts, error and source files, site lists.

Every reader declares its schema and reads by position; no schema is
inferred. Writers and readers share one convention for missing values:
null is written as ``\\N`` and an empty string as ``""``, so a round trip
keeps the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import global_positions
from ..schemas import COOKIE_COLUMNS, COOKIE_SCHEMA, ERRORS_SCHEMA

NULL_TOKEN = "\\N"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NAIVE_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_S = T.StringType()

# Column layouts of the cookie files, by layout name, in file order.
LAYOUTS = {
    # date, siteURL, phase, sameSite, name, value, domain, path, expires, httpOnly, secure; ISO time.
    "standard": [(c, COOKIE_SCHEMA[c].dataType if c != "cookie_date" else _S) for c in COOKIE_COLUMNS],
    # The same columns with the time as epoch milliseconds.
    "epoch": [(c, COOKIE_SCHEMA[c].dataType if c != "cookie_date" else T.LongType()) for c in COOKIE_COLUMNS],
    # The site split into the initial and the redirected URL.
    "redirect": [("cookie_date", _S), ("initalURL", _S), ("redirectedURL", _S)]
    + [(c, COOKIE_SCHEMA[c].dataType) for c in COOKIE_COLUMNS[2:]],
    # Jar fields first, then site, phase and a naive time; a header line on every append.
    "pandas": [
        ("name", _S),
        ("value", _S),
        ("domain", _S),
        ("path", _S),
        ("expires", T.DoubleType()),
        ("httpOnly", T.BooleanType()),
        ("secure", T.BooleanType()),
        ("sameSite", _S),
        ("site", _S),
        ("phase", _S),
        ("time", _S),
    ],
}

_PANDAS_TO_COOKIE = {
    "name": "cookie_name",
    "value": "cookie_value",
    "domain": "cookie_domain",
    "path": "cookie_path",
    "expires": "cookie_expires",
    "httpOnly": "cookie_httpOnly",
    "secure": "cookie_secure",
    "sameSite": "cookie_sameSite",
    "site": "cookie_siteURL",
    "phase": "cookie_phase",
}


def layout_schema(layout: str) -> T.StructType:
    fields = [T.StructField(n, t) for n, t in LAYOUTS[layout]]
    if layout == "pandas":
        fields = [T.StructField(n, _S) for n, _ in LAYOUTS[layout]]
    return T.StructType(fields + [T.StructField("_corrupt", _S)])


def _csv_reader(spark: SparkSession, schema: T.StructType):
    return spark.read.schema(schema).options(**csv_options("standard"))


def _parsed(raw: DataFrame):
    """True for lines that parsed. The data columns are named in the test as well,
    so that a bare ``count()`` still parses them; Spark refuses a scan that
    needs the corrupt-record column alone."""
    data = [F.col(c).cast("string") for c in raw.columns if c != "_corrupt"]
    return F.col("_corrupt").isNull() & (F.size(F.array(*data)) > 0)


def _escaped(df: DataFrame) -> DataFrame:
    """Put one more backslash before texts that look like the null token, so that null stays apart from every text."""
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            alike = F.col(f.name).rlike(r"^\\+N$")
            df = df.withColumn(f.name, F.when(alike, F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)))
    return df


def _unescaped(df: DataFrame) -> DataFrame:
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name != "_corrupt":
            alike = F.col(f.name).rlike(r"^\\{2,}N$")
            df = df.withColumn(f.name, F.when(alike, F.substring(f.name, 2, 1 << 30)).otherwise(F.col(f.name)))
    return df


def typed_cookie_rows(raw: DataFrame, layout: str, rejects: bool = False) -> DataFrame:
    """Turn lines of a cookie layout into the typed cookie table.

    Lines that do not parse are dropped or, with ``rejects``, kept in an added
    column ``rejected_line``, with all other columns null.
    """
    parsed = _parsed(raw)
    if rejects:
        lines = raw.select(*[F.when(parsed, F.col(c)).alias(c) for c in raw.columns if c != "_corrupt"], "_corrupt")
    else:
        lines = raw.where(parsed)
    good = _unescaped(lines)
    if layout == "standard":
        rows = good.withColumn("cookie_date", F.to_timestamp("cookie_date", ISO_MICROS))
    elif layout == "epoch":
        rows = good.withColumn("cookie_date", F.timestamp_millis("cookie_date"))
    elif layout == "redirect":
        site = F.coalesce(F.nullif("redirectedURL", F.lit("")), F.nullif("initalURL", F.lit("")))
        rows = good.withColumn("cookie_siteURL", site).withColumn("cookie_date", F.to_timestamp("cookie_date", ISO_MICROS))
    elif layout == "pandas":
        header = F.col("name") == "name"
        body = good.where(~F.coalesce(header, F.lit(False)))
        typed = [
            F.col(src).cast(COOKIE_SCHEMA[dst].dataType).alias(dst) for src, dst in _PANDAS_TO_COOKIE.items()
        ]
        rows = body.select(
            F.to_timestamp(F.concat(F.col("time"), F.lit("Z")), NAIVE_MICROS + "X").alias("cookie_date"),
            *typed,
            "_corrupt",
        )
    else:
        raise ValueError(f"unknown cookie layout: {layout}")
    return rows.select(*COOKIE_COLUMNS, *[F.col("_corrupt").alias("rejected_line")] * rejects)


def csv_options(layout: str) -> dict[str, str]:
    """Reader options shared by batch and streaming reads of cookie files."""
    return {
        "sep": ",",
        "header": "false",
        "escape": '"',
        "nullValue": NULL_TOKEN,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt",
        "multiLine": "true",
    }


def read_cookie_log(spark: SparkSession, path: str, layout: str = "standard") -> DataFrame:
    """Load cookie CSV files of one layout into the typed cookie table.

    Lines that do not parse (such as two records fused on one line) are
    dropped from the table; ``read_cookie_log_rejects`` returns them.
    """
    raw = _csv_reader(spark, layout_schema(layout)).csv(path)
    return typed_cookie_rows(raw, layout)


def read_cookie_log_rejects(spark: SparkSession, path: str, layout: str = "standard") -> DataFrame:
    """Lines of cookie files that do not parse in ``layout``."""
    # Spark answers a query on the corrupt-record column alone only over a cached scan.
    raw = _csv_reader(spark, layout_schema(layout)).csv(path).cache()
    return raw.where(F.col("_corrupt").isNotNull()).select(F.col("_corrupt").alias("line"))


def write_cookie_log(cookies: DataFrame, path: str, layout: str = "standard") -> None:
    """Append cookie rows as CSV files in one of the scanners' layouts."""
    c = F.col
    if layout == "standard":
        cols = [F.date_format("cookie_date", ISO_MICROS).alias("cookie_date")] + [c(x) for x in COOKIE_COLUMNS[1:]]
    elif layout == "epoch":
        cols = [F.unix_millis("cookie_date").alias("cookie_date")] + [c(x) for x in COOKIE_COLUMNS[1:]]
    elif layout == "redirect":
        cols = [
            F.date_format("cookie_date", ISO_MICROS).alias("cookie_date"),
            c("cookie_siteURL").alias("initalURL"),
            c("cookie_siteURL").alias("redirectedURL"),
        ] + [c(x) for x in COOKIE_COLUMNS[2:]]
    elif layout == "pandas":
        cols = [c(dst).alias(src) for src, dst in _PANDAS_TO_COOKIE.items()] + [
            F.date_format(F.to_utc_timestamp("cookie_date", F.current_timezone()), NAIVE_MICROS).alias("time")
        ]
    else:
        raise ValueError(f"unknown cookie layout: {layout}")
    writer = (
        _escaped(cookies.select(*cols))
        .write.mode("append")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", ",")
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", '""')
        .option("header", layout == "pandas")
    )
    writer.csv(path)


# Headerless scan logs, by kind, with their columns in file order.
SCAN_LOG_SCHEMAS = {
    "errors": ERRORS_SCHEMA,
    "sources": T.StructType(
        [
            T.StructField("site_scanned", _S),
            T.StructField("cookie_siteURL", _S),
            T.StructField("cookie_name", _S),
            T.StructField("cookie_sources", _S),
        ]
    ),
}


def read_scan_log(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load headerless error or cookie-source CSV files by position."""
    schema = SCAN_LOG_SCHEMAS[kind]
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("multiLine", True)
        .option("timestampFormat", ISO_MICROS)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_scan_log(df: DataFrame, path: str, kind: str) -> None:
    """Append error or cookie-source rows as headerless CSV, all values quoted."""
    schema = SCAN_LOG_SCHEMAS[kind]
    (
        df.select(*schema.fieldNames())
        .write.mode("append")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", False)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", '""')
        .option("timestampFormat", ISO_MICROS)
        .csv(path)
    )


def read_site_list(spark: SparkSession, path: str, scheme: str = "https", header: bool = True) -> DataFrame:
    """Read a one-column site list into scan start URLs, keeping duplicates and order.

    ``pos`` numbers the data lines from 0 in file order (file, block, line),
    computed without gathering the list in one task. Empty lines give no row.
    """
    table = spark.read.option("header", header).option("escape", '"').csv(path)
    raw = (
        table.select(
            F.col(table.columns[0]).alias("site"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        )
    )
    numbered = global_positions(raw, [F.col("_file"), F.col("_block"), F.col("_line")], "pos", base=0)
    return numbered.select("pos", "site", F.concat(F.lit(scheme + "://"), F.col("site")).alias("url"))
