"""Web archives (WARC): writing pages and reading records back.

An archive is read in parallel by splitting it at the text that begins every
record.  A payload may hold that text as well, so each candidate states where
its successor begins, and only candidates that the chain from the start of the
file reaches are records.  Candidates that follow each other without a gap
form a run; pointer jumping over the runs finds the reachable ones in as many
steps as the logarithm of their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import whole
from ledgerline.workspace import cut_lineage

MAGIC = "WARC/1."
LINE, GAP = "\r\n", "\r\n\r\n"
# Payloads below this size are always stored again.
REVISIT_BYTES = 1000
# What the standard calls a revisit whose payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """A header line; line breaks in the value become spaces."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(LINE))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), whole(record_id), F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one record per page into new archive files in ``folder``.

    Of pages with equal payloads of at least REVISIT_BYTES bytes the one with
    the largest id is stored as a response, and the others as revisits that refer to
    it.  A null payload or url is empty.  ``date`` is the capture time
    (``2025-01-31T00:00:00Z``).
    """
    payload = whole(F.col(payload_col))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("key")
    )
    # Written, so that the rows of a very common payload can be split in the join.
    stored = cut_lineage(
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("key")
        .agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisit = F.coalesce(F.col("id") != F.col("stored_id"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(GAP),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit(f"{MAGIC}0{LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_uri(F.col("id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", whole(F.col("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        F.when(
            revisit,
            F.concat(_header("WARC-Refers-To", _record_uri(F.col("stored_id"))), _header("WARC-Profile", F.lit(SAME_PAYLOAD))),
        ).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(GAP),
        block,
    )
    # Every record ends with two line breaks, which the text writer adds.
    rows.join(stored, "key", "left").select(record.alias("record")).write.option("lineSep", GAP).text(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archive files in ``folder``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``digest`` (as stated), ``http_headers`` and ``payload`` (binary; empty for
    revisits).  Files may be compressed as a whole.  What follows a damaged record in its file
    is left out, since nothing tells where the next one begins.  An archive
    without records gives no rows.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.monotonically_increasing_id().alias("piece"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )
    index = _record_index(pieces)
    # Nearly all pieces are whole records; only the others travel.
    unusual = cut_lineage(index.where("not is_whole"))
    whole_records = pieces.join(unusual.select("piece"), "piece", "left_anti").select("text")
    parts = pieces.join(unusual.where("record is not null").select("piece", "record", "place"), "piece")
    joined = (
        parts.groupBy("record")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("parts"))
        .select(F.array_join("parts.text", MAGIC).alias("text"))
    )
    return _parsed(whole_records.unionByName(joined))


def _head(text: Column) -> Column:
    return F.substring_index(text, GAP, 1)


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?i)\n{name}: *([^\r\n]*)", 1), F.lit(""))


def _record_index(pieces: DataFrame) -> DataFrame:
    """Per piece: whether it is a whole record of its file's chain, else the record it is part of, if any."""
    head = _head(F.col("text"))
    length = F.when(F.col("text").contains(GAP), _field(head, "Content-Length").try_cast("long"))
    slim = cut_lineage(
        pieces.select(
            "piece",
            "file",
            "block",
            F.octet_length("text").cast("long").alias("size"),
            # From the end of the magic text to the beginning of the next record.
            (F.octet_length(head) + length + 2 * len(GAP)).alias("span"),
        )
    )
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    upto = F.sum(F.col("size") + len(MAGIC)).over(in_file)
    # The first piece of a file is what stands before its first magic text.
    placed = (
        slim.withColumn("end", upto - len(MAGIC))
        .withColumn("start", F.col("end") - F.col("size") - len(MAGIC))
        .where("start >= 0")
        .withColumn("successor", F.col("start") + len(MAGIC) + F.col("span"))
    )
    follows = F.lead("start").over(in_file)
    placed = cut_lineage(placed.withColumn("jumps", ~F.coalesce(F.col("successor") == follows, F.lit(False))))
    jumps = placed.where("jumps and successor is not null").select("file", F.col("successor").alias("start")).distinct()
    marked = placed.join(jumps.withColumn("is_target", F.lit(True)), ["file", "start"], "left")
    begins = F.coalesce(F.lag("jumps").over(in_file), F.lit(True)) | F.coalesce("is_target", F.lit(False))
    runs = marked.withColumn("begins", begins).withColumn("run", F.sum(F.col("begins").cast("int")).over(in_file))
    runs = cut_lineage(runs)
    reached = _reached_runs(runs).withColumn("reached", F.lit(True))
    known = runs.join(reached, ["file", "run"], "left").withColumn("reached", F.coalesce("reached", F.lit(False)))
    # A piece that is no record's beginning is part of the record before it, up to that one's end.
    last = F.last(F.when(F.col("reached"), F.struct("piece", "successor")), ignorenulls=True).over(in_file)
    known = known.withColumn("owner", last)
    inside = F.col("start") < F.col("owner.successor")
    known = known.withColumn("record", F.when(inside, F.col("owner.piece")))
    alone = F.col("reached") & (F.lead("start").over(in_file).isNull() | (F.lead("start").over(in_file) >= F.col("successor")))
    known = known.withColumn("is_whole", F.coalesce(alone, F.lit(False)))
    before_records = slim.join(known.select("piece"), "piece", "left_anti").select("piece", F.lit(False).alias("is_whole"))
    return known.select("piece", "is_whole", "record", F.col("start").alias("place")).unionByName(
        before_records, allowMissingColumns=True
    )


def _reached_runs(runs: DataFrame) -> DataFrame:
    """The runs of candidates that the chain from each file's start reaches."""
    starts = runs.where("begins").select("file", "run", "start")
    ends = runs.where("jumps and successor is not null").select("file", "run", F.col("successor").alias("start"))
    hops = cut_lineage(ends.join(starts.withColumnRenamed("run", "next"), ["file", "start"]).select("file", "run", "next"))
    reached = cut_lineage(starts.where("start = 0").select("file", "run"))
    n_reached = reached.count()
    while True:
        further = reached.join(hops, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = cut_lineage(reached.union(further).distinct())
        if reached.count() == n_reached:
            return reached
        n_reached = reached.count()
        onward = hops.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        hops = cut_lineage(hops.join(onward, ["file", "next"]).select("file", "run", F.col("after").alias("next")))


def _parsed(records: DataFrame) -> DataFrame:
    head = _head(F.col("text"))

    def page_of(name: str) -> Column:
        return F.regexp_extract(_field(F.col("head"), name), "^<urn:page:(.*)>$", 1)

    content = F.expr(f"substring(cast(text as binary), octet_length(head) + {len(GAP)} + 1, length)").cast("string")
    return (
        records.select("text", head.alias("head"))
        .withColumn("length", _field(F.col("head"), "Content-Length").cast("int"))
        .select("head", content.alias("content"))
        .withColumn("http_headers", _head(F.col("content")))
        .select(
            _field(F.col("head"), "WARC-Type").alias("record_type"),
            page_of("WARC-Record-ID").alias("record_id"),
            page_of("WARC-Refers-To").alias("refers_to"),
            _field(F.col("head"), "WARC-Target-URI").alias("url"),
            _field(F.col("head"), "WARC-Payload-Digest").alias("digest"),
            "http_headers",
            F.expr(f"substring(cast(content as binary), octet_length(http_headers) + {len(GAP)} + 1)").alias("payload"),
        )
    )
