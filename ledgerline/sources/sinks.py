"""Writing result tables as CSV files for people and mailing tools.

A list is written as a folder of CSV part files in the requested order (a
range-partitioned sort: each part holds one key range, parts in order).  For
small lists a single file can be requested; then one task writes it.  Values
keep their padding, and quotes inside values are doubled, as spreadsheets
expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_csv(
    df: DataFrame,
    path: str,
    order_by: list[Column] | None = None,
    single_file: bool = False,
    sep: str = ",",
) -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header, ordered by ``order_by``."""
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
