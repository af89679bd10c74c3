"""Web archives: pages written as WARC files, and records read back from files of any size.

Spark cuts a large archive anywhere, and its tasks look for the line that opens
a record.  A page may hold that line too, if it is about archives or is one.
So what a task finds are only candidates; each says where the record after it would
begin.  The true records are those that this chain reaches from the start of the
file.  Pointer jumping finds them: every turn doubles how far each candidate
sees, so the turns grow with the logarithm of the records in a file.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diarylake.llm.storage import discard, written

#: Payloads of fewer bytes are stored again, however often they occur.
LEAST_REVISIT_BYTES = 1_000

_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
#: Stands before every record but the first, and in no header: a header's lines begin with a name.
_OPENING = "\nWARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES, fetched: datetime | None = None
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to new files in ``folder``.

    The payload is ``html`` in UTF-8, and empty for NULL.  Of rows with equal
    payloads of ``least_revisit_bytes`` or more, that with the largest ``page_id``
    is written in full as a response; the others are revisits that refer to it.
    All rows that share this largest id are written in full, and so are equal
    payloads of which none has an id.  Line ends in a ``url`` are
    percent-encoded, and a NULL one is left out.  ``fetched`` is the time noted in the
    records, by default now.  Other columns are ignored.  An empty table gives an
    archive without records.
    """
    fetched = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.replace(F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    size = F.octet_length("html")
    pages = pages.withColumn("content", F.when(size >= least_revisit_bytes, F.sha2(F.col("html").cast("binary"), 256)))
    repeated = pages.groupBy("content").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    # Written first, so that Spark knows its size when it plans the join.
    repeated = written(repeated.where("content is not null and copies > 1").drop("copies"), "repeated-pages")
    rows = pages.join(repeated, "content", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))

    response = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}Content-Length: "),
        size.cast("string"), F.lit(_BLANK_LINE), F.when(revisit, F.lit("")).otherwise(F.col("html")),
    )
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    header = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": urn(F.col("page_id")),
        "WARC-Date": F.lit(fetched.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary"))),
        "WARC-Refers-To": F.when(revisit, urn(F.col("original"))),
        "WARC-Profile": F.when(revisit, F.lit(_PROFILE)),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("response").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_LINE_END)) for name, value in header.items()]
    lines = [F.lit(f"WARC/1.1{_LINE_END}"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(_LINE_END)]
    records = rows.withColumn("response", response).select(F.concat(*lines, F.col("response")))
    records.write.option("lineSep", _BLANK_LINE).text(folder)


def field(header: Column, name: str) -> Column:
    """The value of the first line called ``name``, in any case, of a header; NULL without one."""
    value = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _header(text: Column) -> Column:
    """The lines before the first blank one."""
    return F.substring_index(text.cast("string"), _BLANK_LINE, 1)


def _body(text: Column, length: Column) -> Column:
    """The first ``length`` bytes behind the first blank line."""
    return F.substring(text, F.octet_length(_header(text)) + len(_BLANK_LINE) + 1, length)


def _with_earlier(pieces: DataFrame, value: Column, fold: Callable[[Column], Column]) -> DataFrame:
    """Add ``earlier``: ``value`` folded over all stretches of the file before a piece's own.

    Only whole stretches are put in order along a file, so no file goes to one task.
    """
    before = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = pieces.groupBy("file", "stretch").agg(fold(value).alias("own"))
    stretches = stretches.select("file", "stretch", fold(F.col("own")).over(before).alias("earlier"))
    return pieces.join(stretches, ["file", "stretch"])


def reachable(candidates: DataFrame) -> DataFrame:
    """``file, at`` of the ``candidates(file, at, next)`` that the chain from 0 in their file leads to."""
    places = candidates.select("file", F.col("at").alias("next"))
    jumps = written(candidates.join(places, ["file", "next"]).select("file", "at", "next"), "jumps")
    reached = written(candidates.where("at = 0").select("file", "at"), "reached-records")
    while True:
        landed = written(reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at")), "reached-records")
        if landed.isEmpty():
            discard(jumps, landed)
            return reached
        reached = reached.unionByName(landed)
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        former, jumps = jumps, written(jumps.join(further, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "jumps")
        discard(former)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path`` as ``file, header, block``.

    ``header`` holds a record's header lines and ``block`` its content, byte by byte as
    archived.  A record that is cut short isn't returned, nor is anything that
    follows a place where one record ends and none begins.  Compressed archives
    are read as well, each by one task.
    """
    # A piece reaches from one opening to the next.  Its number follows the order within
    # a stretch of a file, and is written down, as another run may cut the files elsewhere.
    pieces = spark.read.option("lineSep", _OPENING).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("stretch"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").cast("binary").alias("piece"),
    )
    pieces = written(pieces, "archive-pieces", compression="zstd")

    header, within = _header(F.col("piece")), Window.partitionBy("file", "stretch").orderBy("number")
    marks = written(pieces.select(
        "file", "stretch", "number",
        (F.octet_length("piece").cast("long") + len(_OPENING)).alias("bytes"),
        F.octet_length(header).alias("header_bytes"),
        field(header, "Content-Length").try_cast("long").alias("length"),
        F.col("piece").cast("string").startswith(_OPENING[1:]).alias("opens"),
    ), "archive-marks")
    # A record's place is where its text begins: behind the opening, but for the first in a file.
    at = F.sum("bytes").over(within) - F.col("bytes") + F.coalesce("earlier", F.lit(0))
    successor = F.col("at") + F.col("header_bytes") + F.col("length") + 2 * len(_BLANK_LINE) + len(_OPENING) - 1
    placed = _with_earlier(marks, F.col("bytes"), F.sum).withColumn("at", at).withColumn("next", successor)
    former, marks = marks, written(placed.select("file", "stretch", "number", "at", "next", "opens"), "archive-chain")
    discard(former)

    reached = reachable(marks.where("at > 0 or opens").select("file", "at", "next"))
    # A piece that begins no record belongs to the last one before it.
    owned = marks.join(reached.withColumn("record", F.col("at")), ["file", "at"], "left")
    latest = F.coalesce(F.max("record").over(within), "earlier")
    owned = written(_with_earlier(owned, F.col("record"), F.max).select("number", "file", "at", latest.alias("record")), "archive-records")
    cut = owned.where("at <> record").select("file", "record").distinct()
    parts = owned.join(cut, ["file", "record"], "left_semi").unionByName(owned.where("record is null"))
    parts = written(parts, "records-in-parts")  # few, as a rule; Spark knows how many when it plans the joins
    discard(marks, owned)

    whole = pieces.join(parts, "number", "left_anti").select("file", "piece")
    text = F.array_sort(F.collect_list(F.struct("at", F.col("piece").cast("string").alias("text"))))
    joined = pieces.drop("file").join(parts.where("record is not null"), "number").groupBy("file", "record").agg(text.alias("texts"))
    joined = joined.select("file", F.array_join("texts.text", _OPENING).cast("binary").alias("piece"))
    length = field(_header(F.col("piece")), "Content-Length").try_cast("int")
    records = whole.unionByName(joined).select(
        "file", F.regexp_replace(_header(F.col("piece")), r"^[^\n]*\n", "").alias("header"), _body(F.col("piece"), length).alias("block")
    )
    return records.where(F.octet_length("block") == field(F.col("header"), "Content-Length").try_cast("int"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages that :func:`write_warc` archived below ``path``.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.  Size and
    SHA-1 digest are those of the full payload: taken from the payload itself where it is
    archived, else from the record, whose ``payload`` is NULL.
    """
    records = read_warc(spark, path)
    value = lambda name: field(F.col("header"), name)
    page = lambda urn: F.nullif(F.regexp_extract(urn, r"urn:page:(-?[0-9]*)", 1), F.lit("")).cast("long")
    payload = F.when(F.col("record_type") == "response", _body(F.col("block"), F.octet_length("block")))
    answer = _header(F.col("block"))
    pages = records.select(
        page(value("WARC-Record-ID")).alias("page_id"), value("WARC-Target-URI").alias("url"),
        value("WARC-Type").alias("record_type"), page(value("WARC-Refers-To")).alias("refers_to"),
        field(answer, "Content-Length").cast("long").alias("sent_bytes"),
        F.substring_index(value("WARC-Payload-Digest"), ":", -1).alias("noted_digest"), "block",
    ).withColumn("payload", payload)
    return pages.select(
        "page_id", "url", "record_type", "refers_to",
        F.coalesce(F.octet_length("payload").cast("long"), "sent_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "noted_digest").alias("payload_digest"), "payload",
    )
