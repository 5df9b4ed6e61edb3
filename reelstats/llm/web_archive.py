r"""WARC archives written and read by Spark, with record boundaries verified as a chain.

`write_archive` turns pages into WARC records.  Pages with equal payloads are
stored once; the others refer to the first.

A reader that starts in the middle of an archive can only look for the line
that begins a record, and a payload may hold that line too.  So tasks read
their parts of the files up to every such line and note, for each candidate
record, where its stated length says that the next one begins.  A record is
genuine if it can be reached over these links from the start of its file.
Candidates that lead to the very next candidate need no search, so only the
jumps over false candidates are followed, by pointer jumping: each round
doubles the length of all jumps.

Archives cut short lose the record that is incomplete, and damaged ones the
records after the damage.  An empty table gives an archive without records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, stored
from reelstats.workspace import new_output_dir

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits at a time are four digits of the result."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _named(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record (column `record`) per row of `pages` (page_id, url, html).

    Of the pages with equal payloads of at least `min_revisit_bytes`, the one
    with the smallest id is stored in full (null ids come last).
    """
    payload = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", sha1_base32(payload).alias("digest"), F.octet_length(payload).alias("size")), "payload-digests")
    shared = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Only repeated payloads matter to the pages; this table is as small as there are repeats.
    shared = stored(shared.where("n > 1 and first is not null").select("digest", "first"), "payload-repeats")

    told = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest")).join(shared, "digest", "left")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("payload")))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    refers = F.concat(F.lit("\r\nWARC-Refers-To: "), _named(F.col("first")))
    return told.select(
        F.concat(
            F.lit(VERSION + "WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: "), _named(F.col("page_id")), F.lit("\r\nWARC-Target-URI: "), address,
            F.when(revisits, refers).otherwise(""), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
            F.lit(END), block,
        ).alias("record")
    )


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write `pages` as WARC files, one per task, into the new folder `path`."""
    archive_records(pages, min_revisit_bytes).write.option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1)


def _records(chunks: DataFrame) -> DataFrame:
    """Adds what the records in column `text` say; offsets count from behind the version line."""
    head = F.substring_index("text", END, 1)
    with_head = chunks.withColumn("head", head).withColumn("length", F.expr(r"try_cast(regexp_extract(head, '(?im)^Content-Length: *([0-9]+)', 1) as bigint)"))
    with_block = with_head.withColumn("block", F.expr(f"substring(cast(text as binary), octet_length(head) + {len(END) + 1}, cast(length as int))"))
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    payload = F.expr(f"substring(block, octet_length(http) + {len(END) + 1})")
    return (
        with_block.withColumn("http", http).withColumn("payload", payload)
        .withColumn("needed", F.octet_length("head") + F.col("length") + 2 * len(END))
    )


def _facts() -> list[Column]:
    kind = _field(F.col("head"), "WARC-Type")
    number = lambda name: F.expr(rf"try_cast(regexp_extract(head, '(?im)^{name}: *<urn:page:([^>]*)>', 1) as bigint)")
    full = kind != "revisit"
    return [
        number("WARC-Record-ID").alias("page_id"), kind.alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.expr(r"try_cast(regexp_extract(http, '(?im)^Content-Length: *([0-9]+)', 1) as bigint)")).alias("payload_bytes"),
        F.when(full, sha1_base32(F.col("payload"))).otherwise(F.regexp_extract("head", r"(?im)^WARC-Payload-Digest: *sha1:(\w+)", 1)).alias("payload_digest"),
    ]


def _candidates(spark: SparkSession, paths: list[str], keep_text: bool) -> DataFrame:
    """Every place where a record may begin: file, offset, size up to the next one, needed size, and what it says."""
    read = spark.read.option("lineSep", VERSION).text(paths)
    chunks = read.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"), F.octet_length("value").cast("long").alias("size"),
    )
    columns = [*_facts(), F.col("text")] if keep_text else _facts()
    found = stored(_records(chunks).select("file", "part", "row", "size", "needed", F.struct(*columns).alias("record")), "archive-candidates")
    # The piece before a file's first version line is no candidate, but counts for the offsets.
    in_file = Window.partitionBy("file").orderBy("part", "row")
    before = F.sum(F.col("size") + len(VERSION)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("offset", before - len(VERSION)).where("offset is not null").select(
        "file", "offset", (F.col("offset") + len(VERSION) + F.col("size")).alias("next"), (F.col("offset") + len(VERSION) + F.col("needed")).alias("successor"), "record"
    )


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain from their file's start leads to, with `owner` for those in between."""
    in_file = Window.partitionBy("file").orderBy("offset")
    jump = F.when(~F.coalesce(F.col("successor") == F.col("next"), F.lit(False)), F.struct("offset", "successor"))
    places = candidates.select("file", "offset", "next", "successor", jump.alias("jump"))
    places = places.withColumn("jump", F.first("jump", ignorenulls=True).over(in_file.rowsBetween(0, Window.unboundedFollowing)))
    places = stored(places, "archive-places")

    # Chains are entered at the start of a file and where a jump ends.
    ends = places.where("jump.offset = offset").select("file", F.col("successor").alias("offset"))
    entries = ends.unionByName(places.where("offset = 0").select("file", "offset")).distinct()
    links = stored(places.join(entries, ["file", "offset"]).select("file", "offset", F.col("jump.successor").alias("to")), "archive-links")
    reached, count = links.where("offset = 0").select("file", "offset"), -1
    while (now := reached.count()) != count:
        count = now
        further = reached.join(links, ["file", "offset"]).where("to is not null").select("file", F.col("to").alias("offset"))
        reached = stored(reached.unionByName(further).distinct(), "archive-reached")
        onward = links.select("file", F.col("offset").alias("to"), F.col("to").alias("beyond"))
        links = stored(links.join(onward, ["file", "to"]).select("file", "offset", F.col("beyond").alias("to")), "archive-links")

    # An entry that was reached makes all candidates genuine up to the next jump.
    entered = places.join(reached.withColumn("entered", F.lit(True)), ["file", "offset"], "left")
    until = F.when(F.col("entered"), F.coalesce("jump.offset", F.lit(2**62)))
    so_far = in_file.rowsBetween(Window.unboundedPreceding, 0)
    marked = entered.withColumn("genuine", F.coalesce(F.max(until).over(so_far) >= F.col("offset"), F.lit(False)))
    owner = F.last(F.when(F.col("genuine"), F.struct("offset", "successor")), ignorenulls=True).over(so_far)
    return marked.withColumn("owner", owner).select("file", "offset", "genuine", "owner")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The genuine records below `path`: page_id, record_type, refers_to, url, payload_bytes, payload_digest.

    Size and digest of a stored payload are those of the bytes read back.
    Files in which some candidate does not lead to the next one are read a
    second time, to put records together that hold false beginnings.
    """
    candidates = _candidates(spark, [path], keep_text=False)
    broken = F.max((~F.coalesce(F.col("successor") == F.col("next"), F.lit(False))).cast("int"))
    files = stored(candidates.groupBy("file").agg(broken.alias("broken")), "archive-files")
    plain = candidates.join(files.where("broken = 0"), "file", "left_semi").select("record.*")
    again = [row["file"] for row in files.where("broken = 1").select("file").collect()]
    if not again:
        return plain
    pieces = _candidates(spark, again, keep_text=True)
    placed = pieces.join(_reachable(pieces), ["file", "offset"]).where("owner is not null and offset < owner.successor")
    whole = (
        placed.groupBy("file", F.col("owner.offset").alias("owner"), F.col("owner.successor").alias("successor"))
        .agg(F.array_sort(F.collect_list(F.struct("offset", "record.text"))).alias("parts"), F.max("next").alias("end"))
        .where("successor <= end").select(F.array_join("parts.text", VERSION).alias("text"))
    )
    return plain.unionByName(_records(whole).select(*_facts()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and tell what it holds for each page."""
    path = new_output_dir(spark, "web-archive")
    write_archive(read_corpus(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
