"""WARC archives of web pages that keep each payload once.

A *response* record holds a page as it was sent; a *revisit* record says that a
page had the same payload as an earlier response and names it. Writing finds the
first page of each payload from the headers alone, keeps its payload, and gives
every other page a fresh revisit header. Reading brings each revisit together
with the response it names, so callers see whole pages again.

Spark's own text source reads and writes the files, with the record separator as
line separator: files are split among tasks, may lie in any store that Spark
reads, and are never held in memory whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.session import work_root

VERSION = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
#: The digits of Spark's base 32 and those of RFC 4648.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Characters that would end a header line or its value.
ESCAPED = {" ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}

RECORD = ("record_id string, record_type string, address string, payload_digest string, refers_to string, payload binary")
FIELDS = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORD.split(", ")])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to ``key, payload_digest, payload_bytes``: the smallest key with
    the same payload, null on that row itself and on payloads under ``least_bytes``."""
    same = ["payload_digest", "payload_bytes"]
    firsts = headers.filter(F.col("payload_bytes") >= least_bytes).groupBy(*same).agg(F.min("key").alias("first"))
    return headers.join(firsts, same, "left").withColumn(
        "refers_to", F.when(F.col("first") < F.col("key"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, path: str, captured: Column | None = None, least_bytes: int = 0,
                   key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write ``pages`` as WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others are revisits of it. Keys are
    integers and name one page each; rows without a key are left out, since
    nothing could refer to them. Rows with the same key and payload are written
    once. A null payload counts as empty, and a null address is left blank.
    ``captured`` is the time of capture, by default now. Other columns are
    ignored. An empty table gives an archive without records.
    """
    work_root(pages.sparkSession)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    address = F.coalesce(F.col(url), F.lit(""))
    for plain, code in ESCAPED.items():
        address = F.replace(address, F.lit(plain), F.lit(code))
    own = pages.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), address.alias("address"), body.alias("payload"),
        F.date_format(F.current_timestamp() if captured is None else captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        base32_sha1(body).alias("payload_digest"), F.octet_length(body).cast("long").alias("payload_bytes"))
    headers = resolve_revisits(own.select("key", "payload_digest", "payload_bytes").distinct(), least_bytes)
    page = ["key", "payload_digest", "payload_bytes"]
    dealt = own.join(headers, page).dropDuplicates(page)
    again = F.col("refers_to").isNotNull()

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    kept = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    size = F.lit(len(HTTP_HEAD)) + F.octet_length(kept)
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("key"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("address")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(again, F.concat(line("WARC-Profile", SAME_PAYLOAD), line("WARC-Refers-To", _record_id(F.col("refers_to")))))
        .otherwise(""),
        line("Content-Type", "application/http; msgtype=response"), F.lit("Content-Length: "), size.cast("string"),
        F.lit(BREAK), F.lit(HTTP_HEAD), kept.cast("string"))
    dealt.select(record).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path`` as they stand: ``record_id,
    record_type, address, payload_digest, refers_to, payload``. Missing header
    fields are null; an archive without records gives an empty table.

    A payload may itself hold the text that separates two records, so a record is
    put together until it is as long as its header says. That needs its file to
    be read by one task, as compressed files are; a record whose end is missing
    is an error.
    """
    pieces = spark.read.option("lineSep", BREAK + VERSION).text(path)
    return (pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
            .mapInArrow(_records, RECORD))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    separator = (BREAK + VERSION).encode()
    file, held, lacking = None, [], 0
    for batch in batches:
        found = []
        for name, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
            if not held and piece in (b"", BREAK.encode()):
                continue
            if held and name != file:
                break
            if held:
                lacking -= len(separator) + len(piece)
            else:
                head, _, block = piece.removeprefix(VERSION.encode()).partition(BREAK.encode())
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
                size = int(fields["Content-Length"])
                piece, lacking = block, size - len(block)
            file = name
            held.append(piece)
            if lacking <= 0:
                body = separator.join(held)[:size].partition(BREAK.encode())[2]
                digest = fields.get("WARC-Payload-Digest")
                found.append((fields.get("WARC-Record-ID"), fields.get("WARC-Type"), fields.get("WARC-Target-URI"),
                              digest and digest.removeprefix("sha1:"), fields.get("WARC-Refers-To"), body))
                held = []
        else:
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), FIELDS)], schema=FIELDS)
            continue
        break
    if held:
        raise ValueError(f"the last record read from {file} lacks {lacking} bytes")


def follow_revisits(records: DataFrame, *values: str) -> DataFrame:
    """Give each revisit the ``values`` of the response that it names; they are
    null where the archive lacks that response."""
    source = records.filter("record_type = 'response'").select(F.col("record_id").alias("_source"), *values)
    named = F.coalesce("refers_to", "record_id")
    return records.drop(*values).join(source, named == F.col("_source"), "left").drop("_source")
