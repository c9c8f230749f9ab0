"""Whole jobs: each reads the stored tables under a data folder and runs operators.

Every runner takes ``(spark, data_dir)`` and returns a DataFrame. Where a
query's result can be stated in plain SQL, a DuckDB-dialect constant named
``<QUERY>_SQL`` sits beside its runner; the test suite compares the two.
"""


def ordered_report_sql(base_sql: str, columns: list[str], keys: list[str]) -> str:
    """SQL numbering the rows of ``base_sql`` by ``keys`` then the other columns, nulls first."""
    order = ", ".join(f"{c} NULLS FIRST" for c in keys + [c for c in columns if c not in keys])
    return f"SELECT row_number() OVER (ORDER BY {order}) AS position, {', '.join(columns)} FROM ({base_sql}) AS r"
