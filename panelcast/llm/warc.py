"""Writes web pages as WARC archives and reads archives back.

Archives are plain text files of records, written and read through Spark's own
file access, so that they can lie in any store it reaches. Pages with equal
payloads are stored once; the others become ``revisit`` records that name it.

Reading splits files wherever the record magic occurs, also in the middle of a
payload that quotes it. Each such place is a candidate that states its
successor: its offset plus its length. Only candidates that a chain from the
start of the file reaches are records. Most name the very next candidate, so
those links are merged into runs first, and pointer jumping follows the few
links that skip candidates, doubling its stride each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage, run_folder

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads of fewer bytes are always stored, never referred to.
REVISIT_BYTES = 1000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES, compression: str = "gzip") -> None:
    """Writes one record for each row of ``pages`` (page_id, url, html) to files under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with
    the largest page_id holds the payload and the others refer to it; rows that
    repeat that id hold it as well. Null html is an empty payload; a null
    page_id or url leaves its header out.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    # Stored first: once its size is known, Spark joins it without moving the pages if it is small.
    kept = cut_lineage(rows.where(F.col("size") >= revisit_bytes).groupBy("digest", "size")
                       .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(kept, ["digest", "size"], "left")
    stored = F.col("kept").isNull() | F.col("kept").eqNullSafe(F.col("page_id"))
    block = F.when(stored, F.concat(F.lit(HTTP), "html")).otherwise(HTTP)
    record = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(stored, "response").otherwise("revisit")),
        _field("WARC-Record-ID", _page_name("page_id")),
        _field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _field("WARC-Refers-To", F.when(~stored, _page_name("kept"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("Payload-Length", F.col("size").cast("string")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)


def _page_name(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def _header(name: str, text: str = "head") -> Column:
    """The value of a header line, null without one."""
    return F.nullif(F.regexp_extract(text, rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic: its place in the file, the place of the next one
    and the one it states. ``run`` counts the links before it that skip candidates."""
    size = len(MAGIC)
    order = Window.partitionBy("file").orderBy("block", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"), F.octet_length("value").cast("long").alias("size"), "value",
        F.when(F.instr("value", END) > 0, F.substring_index("value", END, 1)).alias("head"))
    length = F.octet_length("head") + len(END) + _header("Content-Length").try_cast("long") + len(END)
    placed = pieces.select("*", length.alias("length")).withColumn("next", F.sum(F.col("size") + size).over(order) - size)
    placed = placed.withColumn("start", F.col("next") - F.col("size") - size)
    placed = placed.withColumn("successor", F.col("start") + size + F.col("length"))
    skips = (~F.col("successor").eqNullSafe(F.col("next"))).cast("long")
    return placed.withColumn("skips", skips).withColumn("run", F.sum("skips").over(order) - F.col("skips")).where("start >= 0")


def _reached_runs(candidates: DataFrame) -> DataFrame:
    """(file, run, entry) for each run of candidates that a chain from the start
    of its file reaches, and where it enters the run."""
    places = cut_lineage(candidates.select("file", "start", "run", "skips", "successor"))
    ends = places.where("skips = 1").select("file", F.col("run").alias("at"), F.col("successor").alias("start"))
    jumps = cut_lineage(ends.join(places, ["file", "start"]).select("file", "at", "run", F.col("start").alias("entry")))
    reached = places.where("start = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        new = reached.select("file", F.col("run").alias("at")).join(jumps, ["file", "at"]).select("file", "run", "entry")
        reached = cut_lineage(reached.union(new))
        onward = jumps.select("file", F.col("run").alias("at"), F.col("at").alias("origin"))
        jumps = cut_lineage(onward.join(jumps, ["file", "at"]).select("file", F.col("origin").alias("at"), "run", "entry"))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: type, page_id, url, refers_to,
    payload_digest, payload_bytes and payload. Digest and size of a stored
    payload come from what was read, those of a revisit from its header."""
    candidates = _candidates(spark, path)
    order = Window.partitionBy("file").orderBy("start")
    own = (candidates.select("file", "start", "run", "value").join(_reached_runs(candidates), ["file", "run"], "left")
           .withColumn("record", F.last(F.when(F.col("start") >= F.col("entry"), F.col("start")), True).over(order)))
    whole = own.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("pieces"))
    text = whole.select(F.array_join("pieces.value", MAGIC).alias("text"))
    head, block = F.substring_index("text", END, 1), F.expr(f"substr(text, instr(text, '{END}') + {len(END)})")
    records = text.select(head.alias("head"), block.alias("block")).select(
        "head", F.expr(f"substr(block, instr(block, '{END}') + {len(END)})").alias("payload"))
    records = records.withColumn("payload", F.expr(f"left(payload, length(payload) - {len(END)})"))
    number = lambda name: F.regexp_extract(F.coalesce(_header(name), F.lit("")), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    stored = _header("WARC-Type") == "response"
    return records.select(
        _header("WARC-Type").alias("record_type"), number("WARC-Record-ID").alias("page_id"),
        _header("WARC-Target-URI").alias("url"), number("WARC-Refers-To").alias("refers_to"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index(_header("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        F.when(stored, F.octet_length("payload")).otherwise(_header("Payload-Length")).cast("long").alias("payload_bytes"),
        "payload")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page in a new folder and lists the records found there."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
