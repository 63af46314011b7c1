"""Reading the hand-downloaded export files.

Monthly extract files arrive as ``<entity>/<year>/<year>-<month>.csv``;
estimates are comma-separated and invoices tab-separated.  Their headers
drift: the estimate tax column was ``Sales tax`` before 2024 and ``Tax`` since,
one file has neither, and columns come in different orders.  A multi-file CSV
read maps columns by position, so files are grouped by their header line and
each group is read with its own column names, then the groups are unioned by
name.  Only header lines (one short line per file) are read on the driver.

Values are read as text, never inferred, so postal codes keep their zeros.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import CLIENT_EXPORT, raw_extract_schema
from ledgerline.sources.quoted_records import parsed, quoted_records, with_doubled_quotes
from ledgerline.workspace import cut_lineage, hadoop_fs

log = logging.getLogger(__name__)

# Export headers and the column each one maps to.
DOCUMENT_HEADERS = {
    "Estimate #": "estimate_number",
    "Invoice #": "invoice_number",
    "Client Name": "client_name",
    "Subtotal": "subtotal",
    "Sales tax": "sales_tax",
    "Tax": "tax",
    "Total": "total",
    "Date Issued": "date_issued",
    "Date Created": "date_created",
    "Payment Received Less Refunds": "payment_received_less_refunds",
}
CLIENT_HEADERS = {
    "Name": "full_name",
    "Email Address": "email_address",
    "Phone (mobile)": "phone_mobile",
    "Phone (other)": "phone_other",
    "Address": "address",
    "Address 2": "address_2",
    "City": "city",
    "State / Province": "state_province",
    "Zip / Postal Code": "zip_postal_code",
    "Private Notes": "private_notes",
}
# The client ID column's header carries a vendor-specific prefix; it ends with this.
CLIENT_ID_HEADER_SUFFIX = "Client ID"

SEPARATORS = {"estimate": ",", "invoice": "\t"}


def list_files(spark: SparkSession, root: str, suffix: str = ".csv") -> list[str]:
    """Every file under ``root`` (recursively) whose name ends with ``suffix``."""
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = str(it.next().getPath().toString())
        name = p.rsplit("/", 1)[-1]
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            found.append(p)
    return sorted(found)


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, without its line end or a byte-order mark."""
    fs, jpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("\ufeff")


def _split_header(line: str, sep: str) -> list[str]:
    return [h.strip().strip('"') for h in line.split(sep)]


def read_csv_group(spark: SparkSession, paths: list[str], columns: list[str | None], sep: str, files_before: int = 0) -> DataFrame:
    """Files sharing one header, every column as text, with the source file path.

    Large files are split over tasks.  ``row_pos`` grows in file order, after that of ``files_before`` other files.
    """
    records = quoted_records(spark, paths, sep, backslash_escapes=False).where("record_no > 1")
    fields = parsed(F.col("record"), ", ".join(f"_c{i} string" for i in range(len(columns))), sep)
    return records.select("path", "file_no", "record_no", fields.alias("f")).select(
        *[F.col(f"f._c{i}").alias(c) for i, c in enumerate(columns) if c is not None],
        F.col("path").alias("_source"),
        _position(files_before).alias("row_pos"),
    )


def _position(files_before: int) -> Column:
    """A position key of ``quoted_records`` without their header, growing by file and record."""
    return (F.col("file_no") - 1 + files_before).cast("long") * (1 << 40) + F.col("record_no") - 1


def group_by_header(spark: SparkSession, paths: list[str], sep: str) -> dict[tuple[str, ...], list[str]]:
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        groups.setdefault(tuple(_split_header(header_line(spark, p), sep)), []).append(p)
    return groups


def relative_path(root: str) -> F.Column:
    """The source path relative to ``root``, as the extracts name their files."""
    import re

    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root.rstrip("/"))
    # Spark reports paths percent-encoded; a plus sign is itself there, not a space.
    source = F.url_decode(F.replace(F.col("_source"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(source, re.escape(root_path) + "/(.*)$", 1)


def read_extract_files(spark: SparkSession, root: str, kind: str, sep: str | None = None) -> DataFrame | None:
    """All monthly files of one entity under ``root``, in the raw extract shape.

    Columns: row_pos (position key, ascending in file order), file_path
    (relative to ``root``), then every raw field as text; a field that a file
    lacks is NULL.  Unknown headers are dropped and reported.  Returns None
    when there are no files.
    """
    paths = list_files(spark, root)
    if not paths:
        log.warning("no %s files under %s", kind, root)
        return None
    return read_extract_paths(spark, paths, kind, root, sep or SEPARATORS[kind])


def read_month_file(spark: SparkSession, root: str, kind: str, file_path: str) -> DataFrame:
    """One monthly file, ``file_path`` under ``root``, in the raw extract shape; no rows, and a warning, without it."""
    path = f"{root.rstrip('/')}/{file_path}"
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        log.warning("no file %s", path)
        return spark.createDataFrame([], raw_extract_schema(kind))
    return read_extract_paths(spark, [path], kind, root, SEPARATORS[kind])


def read_extract_paths(spark: SparkSession, paths: list[str], kind: str, root: str, sep: str) -> DataFrame:
    """The given extract files, grouped by header and unioned by name (see read_extract_files)."""
    schema = raw_extract_schema(kind)
    wanted = set(schema.fieldNames())
    frames, files = [], 0
    for header, group in group_by_header(spark, paths, sep).items():
        columns = [DOCUMENT_HEADERS.get(h) for h in header]
        unknown = [h for h, c in zip(header, columns) if c is None or c not in wanted]
        if unknown:
            log.warning("dropping unknown columns %s in %d files", unknown, len(group))
        columns = [c if c in wanted else None for c in columns]
        frames.append(read_csv_group(spark, group, columns, sep, files))
        files += len(group)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = [
        (F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
        if f.name not in ("row_pos", "file_path")
    ]
    return out.select("row_pos", relative_path(root).alias("file_path"), *cols)


def read_client_snapshot(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame | None:
    """The client snapshot, a file or a folder of files, in the export shape.

    Quotes inside quoted fields may be doubled or follow a backslash, even in one
    record, and fields may hold line breaks.  ``row_pos`` grows in file order and
    counts a single file's records from 1; empty fields are NULL.  With ``multiline=False`` every line is a record.
    Returns None with a warning when there is no file.
    """
    paths = list_files(spark, path)
    if not paths:
        log.warning("client snapshot %s not found; nothing loaded", path)
        return None
    frames, files = [], 0
    for header, group in group_by_header(spark, paths, ",").items():
        ids = [h for h in header if h.endswith(CLIENT_ID_HEADER_SUFFIX)]
        if len(ids) > 1:
            raise ValueError(f"several client ID columns in {group[0]}: {ids}")
        columns = ["source_client_id" if h in ids else CLIENT_HEADERS.get(h) for h in header]
        position = {c: i for i, c in enumerate(columns) if c is not None}
        records = quoted_records(spark, group, multiline=multiline).where("record_no > 1")
        fields = parsed(with_doubled_quotes(F.col("record")), ", ".join(f"_c{i} string" for i in range(len(header))))
        frames.append(
            records.select("file_no", "record_no", fields.alias("f")).select(
                _position(files).alias("row_pos"),
                *(
                    (F.nullif(F.col(f"f._c{position[f.name]}"), F.lit("")) if f.name in position else F.lit(None))
                    .try_cast(f.dataType)
                    .alias(f.name)
                    for f in CLIENT_EXPORT.fields
                    if f.name != "row_pos"
                ),
            )
        )
        files += len(group)
    return reduce(DataFrame.unionByName, frames)


def malformed_records(
    spark: SparkSession, paths: list[str], field_count: int, sep: str = ",", escape: str = "\\", header: bool = True
) -> DataFrame:
    """Records that do not parse under the expected dialect, instead of aborting.

    The whole record width is parsed (every column is selected), because
    Spark flags a record only against the columns it materializes.  Returns
    file_path, record (the raw text of the malformed record) and the fields
    as far as they were parsed.
    """
    schema = T.StructType(
        [T.StructField(f"_c{i}", T.StringType()) for i in range(field_count)]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", escape)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(paths)
    )
    full = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_corrupt_record").alias("record"),
        *[F.col(f"_c{i}").alias(f"field_{i + 1}") for i in range(field_count)],
    )
    # Materialize the full-width parse, so later projections cannot narrow it.
    return cut_lineage(full).filter(F.col("record").isNotNull())
