"""Web archives (WARC files): written from a page table and read back by boundary chains.

Reading splits the files at every occurrence of the version line that opens a
record, so that one large archive is read by many tasks. That line may also
stand inside a payload. Each candidate record therefore names the place where
it ends by its own length, and only candidates on the chain of such places
that begins at the start of the file are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

VERSION = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
# Revisit records leave out a payload that an earlier record holds.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def with_first_page(pages: DataFrame, min_bytes: int, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """(id, url, html, digest, size, first): ``first`` is the smallest id of a repeated payload."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    # Only repeated payloads are kept, so this table is small unless most pages have copies;
    # Spark then broadcasts it by its size on disk and the pages stay where they are.
    repeated = stored(rows.where(F.col("size") >= min_bytes).groupBy("digest")
                      .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).select(F.col("digest").alias("_digest"), "first"), "repeated_payloads")
    return rows.join(repeated, F.col("digest") == F.col("_digest"), "left").drop("_digest")


def write_warc(pages: DataFrame, path: str, fetched: str, min_bytes: int = 100, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page to WARC files in the new folder ``path``.

    The payload is the page's text in UTF-8; null counts as empty. Of equal
    payloads of at least ``min_bytes``, the page with the smallest id becomes a
    response and the others revisit it; so do rows with a null id if any other
    has one. ``fetched`` is the records' date (ISO 8601, UTC).
    """
    rows = with_first_page(pages, min_bytes, id_col, url_col, html_col)
    urn = F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(BLANK))
    block = F.concat(http, F.when(~revisit, F.col("html")).otherwise(""))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    refers = F.concat(F.lit(f"<{PAGE_URN}"), F.col("first").cast("string"), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn),
        field("WARC-Date", F.lit(fetched)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.when(revisit, field("WARC-Refers-To", refers)),
        F.when(revisit, field("WARC-Profile", F.lit(PROFILE))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")))
    # Two line ends close every record: they are the line separator of Spark's text writer.
    (rows.withColumn("block", block).select(F.concat(F.lit(VERSION), header, F.lit(BLANK), F.col("block")))
     .write.option("lineSep", BLANK).text(path))


def _field(header: Column, name: str) -> Column:
    """A header field's value, or null."""
    return F.nullif(F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """(file, split, piece, value): what stands between the version lines, in order within a split."""
    return spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"), "value")


def boundaries(pieces: DataFrame) -> DataFrame:
    """(file, piece, start, next, size, run, last): each candidate's place and where it says it ends.

    Candidates that each end where the next one starts form a run; ``last``
    marks the end of one. The windows run over the offsets of one file.
    """
    header = F.substring_index("value", BLANK, 1)
    length = F.octet_length(header) + 2 * len(BLANK) + _field(header, "Content-Length").try_cast("long")
    found = pieces.select("file", "split", "piece", F.octet_length("value").cast("long").alias("size"),
                          length.alias("length"))
    order = Window.partitionBy("file").orderBy("split", "piece")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.col("size") + len(VERSION)).over(before), F.lit(0))
    placed = (found.withColumn("start", at - len(VERSION)).withColumn("next", at + F.col("length"))
              .withColumn("last", ~F.col("next").eqNullSafe(F.lead("start").over(order))))
    return placed.select("file", "piece", "start", "next", "size", "last",
                         F.coalesce(F.sum(F.col("last").cast("long")).over(before), F.lit(0)).alias("run"))


def reachable(places: DataFrame) -> DataFrame:
    """(file, run, since): the runs on the chain from the file's start, and where it enters them.

    Pointer jumping: every round doubles the length of the jumps, so a chain
    through n runs takes about log2(n) rounds.
    """
    jumps = stored(places.where("last").select("file", F.col("run").alias("from"), F.col("next").alias("start"))
                   .join(places.select("file", "start", "run"), ["file", "start"])
                   .select("file", "from", "run", F.col("start").alias("since")), "jumps")
    reached = stored(places.where("start = 0").select("file", "run", F.col("start").alias("since")), "reached")
    n = reached.count()
    while not jumps.isEmpty():
        onward = reached.select("file", F.col("run").alias("from")).join(jumps, ["file", "from"])
        reached = stored(reached.unionByName(onward.drop("from")).distinct(), "reached")
        if n == (n := reached.count()):
            break
        second = jumps.select("file", F.col("from").alias("run"), F.col("run").alias("to"), F.col("since").alias("at"))
        jumps = stored(jumps.join(second, ["file", "run"])
                       .select("file", "from", F.col("to").alias("run"), F.col("at").alias("since")), "jumps")
    return reached


def _exceptions(places: DataFrame) -> DataFrame:
    """(file, piece, record): pieces that are no whole record; ``record`` is the one they belong to, if any."""
    on_chain = places.join(reachable(places), ["file", "run"], "left")
    is_record = F.coalesce(F.col("start") >= F.col("since"), F.lit(False))
    # Pieces of a record with version lines in its payload stand up to the place where it ends.
    wide = (on_chain.where(is_record & (F.col("next") > F.col("start") + len(VERSION) + F.col("size")))
            .select("file", F.col("start").alias("record"), F.col("next").alias("until")))
    ends = places.groupBy("file").agg(F.max(F.col("start") + len(VERSION) + F.col("size")).alias("end"))
    wide = wide.join(ends, "file").where(F.col("until") <= F.col("end")).drop("end")
    single = is_record & (F.col("next") <= F.col("start") + len(VERSION) + F.col("size"))
    return (on_chain.where(~F.coalesce(single, F.lit(False))).select("file", "piece", "start").alias("p")
            .join(wide.alias("w"), (F.col("p.file") == F.col("w.file")) & (F.col("start") >= F.col("record"))
                  & (F.col("start") < F.col("until")), "left")
            .select(F.col("p.file").alias("_file"), F.col("piece").alias("_piece"), "record"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: header fields and payload.

    Columns: file, record_type, record_id, target_uri, refers_to,
    payload_digest, payload_bytes (of the full payload, also for revisits) and
    payload (binary, null for revisits). A record that the end of its file
    cuts short is left out.
    """
    pieces = _pieces(spark, path)
    # Few rows: the head of each file, and what version lines inside payloads have cut up.
    exceptions = stored(_exceptions(stored(boundaries(pieces), "boundaries")), "exceptions")
    marked = pieces.join(exceptions, (F.col("file") == F.col("_file")) & (F.col("piece") == F.col("_piece")), "left")
    whole = marked.where(F.col("_piece").isNull()).select("file", "value")
    parts = F.sort_array(F.collect_list(F.struct("split", "piece", "value")))
    joined = (marked.where(F.col("record").isNotNull()).groupBy("file", "record")
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), VERSION).alias("value")))
    records = whole.unionByName(joined.select("file", "value")).withColumn(
        "header", F.substring_index("value", BLANK, 1))
    header = F.col("header")
    block = F.substring(F.col("value").cast("binary"), F.octet_length(header) + len(BLANK) + 1,
                        _field(header, "Content-Length").cast("int"))
    records = records.select("file", "header", block.alias("block"))
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    payload = F.substring(F.col("block"), F.octet_length(http) + len(BLANK) + 1, F.octet_length("block"))
    kind = _field(header, "WARC-Type")
    return records.select(
        "file", kind.alias("record_type"), _field(header, "WARC-Record-ID").alias("record_id"),
        _field(header, "WARC-Target-URI").alias("target_uri"), _field(header, "WARC-Refers-To").alias("refers_to"),
        _field(header, "WARC-Payload-Digest").alias("payload_digest"),
        _field(http, "Content-Length").cast("long").alias("payload_bytes"),
        F.when(kind != "revisit", payload).alias("payload"))


def page_id(record_id: str | Column) -> Column:
    """The page id in a record id that :func:`write_warc` has given, or null."""
    return F.regexp_extract(record_id, rf"<{PAGE_URN}(-?\d+)>", 1).try_cast("long")
