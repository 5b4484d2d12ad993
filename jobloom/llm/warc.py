"""Web archives (WARC 1.1): pages written as records, and records put together again from their segments."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.storage import saved
from jobloom.session import job_dir

# Records with longer blocks are cut into a first segment and continuation records.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 12
RECORDS_PER_FILE = 4000
# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 1000

PAGE = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
VERSION = b"WARC/1.1\r\n"
SEGMENTS = "id string, type string, target string, digest string, refers_to string, number int, total long, block binary"


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing: each chunk after its size in hex, then an empty one."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(framed: bytes) -> bytes:
    """The payload within chunked framing. Raises ValueError if a chunk is cut short or the last one is missing."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if framed[at - 2 : at] != b"\r\n":
            raise ValueError(f"a chunk of {size} bytes is cut short")
        parts.append(framed[end + 2 : at - 2])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that follow it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The records of one row of pages: a revisit without payload, or a response in one or more segments.

    ``page`` and ``refers_to`` are a page id and a row number, so rows that repeat a page id have records of their own.
    """
    name = f"<{PAGE}{page}>"
    target = None if url is None else " ".join(url.split())
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": profile}, b"")
        return
    block = HTTP + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        last = at + SEGMENT_BYTES >= len(block)
        yield _record(
            {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<{PAGE}{page}:{number}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if last else None,
            },
            block[at : at + SEGMENT_BYTES],
        )


def write_archive(pages: DataFrame, path: str) -> None:
    """Write each row of ``pages (page_id, url, html)`` to archives below ``path``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id holds the payload and the
    others are revisits of it. A null html is an empty payload. Rows without a ``page_id`` are left out. The text
    writer puts the bytes down as they are, with the blank lines that end a record as its line separator.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    known = pages.select(
        F.col("page_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("url").cast("string"), payload.alias("payload")
    ).where("page_id IS NOT NULL").withColumn("digest", F.sha1("payload"))
    digests = saved(known.select("page_id", "row", "digest", F.octet_length("payload").alias("size")), "digests")
    large = digests.where(F.col("size") >= REVISIT_BYTES)
    holders = large.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(large.join(holders, "digest").where("page_id <> holder.page_id").select(
        "page_id", "digest", F.concat_ws(":", "holder.page_id", "holder.row").alias("refers_to")
    ).distinct(), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                rows = zip(*(part[c].to_pylist() for c in ("page", "url", "payload", "digest", "refers_to")))
                found = [r for page, url, body, digest, refers in rows for r in page_records(page, url, body, digest, refers, date)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    named = known.join(revisits, ["page_id", "digest"], "left").withColumn("page", F.concat_ws(":", "page_id", "row"))
    written = named.mapInArrow(records, "record binary")
    written.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parsed(archive: bytes) -> Iterator[tuple]:
    """Rows of ``SEGMENTS`` for each record of an archive, found by the lengths that the records state."""
    at = 0
    while at < len(archive):
        if not archive.startswith(VERSION, at):
            raise ValueError(f"no record begins at byte {at}")
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in archive[at + len(VERSION) : body - 4].decode().split("\r\n"))
        end = body + int(fields["Content-Length"])
        total = fields.get("WARC-Segment-Total-Length")
        yield (
            fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])[1:-1], fields["WARC-Type"], fields.get("WARC-Target-URI"),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), fields.get("WARC-Refers-To", "")[1:-1] or None,
            int(fields.get("WARC-Segment-Number", 0)), total and int(total), archive[body:end],
        )
        at = end + 4


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(id, type, target, digest, refers_to, payload)`` for each response and revisit below ``path``.

    Segments are grouped by the record they continue, ordered by number and joined; their length must be the
    total that the last one states. Chunked framing is removed. A revisit has no payload of its own. Damaged
    records raise an error.
    """
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in SEGMENTS.split(", ")])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = list(parsed(content.as_buffer().to_pybytes()))
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i : i + 500]), schema)], schema=schema)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_pylist()
            bodies = [dechunked(b[b.index(b"\r\n\r\n") + 4 :]) if kind == "response" else None for kind, b in zip(batch["type"].to_pylist(), blocks)]
            yield batch.drop_columns(["block"]).append_column("payload", pa.array(bodies, pa.binary()))

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(segments, SEGMENTS)
    # Archives are read once for whole records and once for segments, so that no payload is stored again.
    joined = found.where("number > 0").groupBy("id").agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("type", "target", "digest", "refers_to")),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    whole = joined.select("id", "type", "target", "digest", "refers_to", "total", block.alias("block")).withColumn(
        "block",
        F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
            F.raise_error(F.concat(F.lit("segments are missing of "), F.col("id"))).cast("binary")
        ),
    )
    single = found.where("number = 0")
    columns = ["id", "type", "target", "digest", "refers_to", "block"]
    return single.select(columns).unionAll(whole.select(columns)).mapInArrow(
        payloads, "id string, type string, target string, digest string, refers_to string, payload binary"
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and report what is read back of each page.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``. Size and digest are computed from
    the payload that was read; a revisit has those of the page it refers to. Repeated rows give repeated
    records. An empty table gives no rows.
    """
    spark = pages.sparkSession
    path = job_dir(spark, "archive")
    write_archive(pages, path)
    page = lambda c: F.split_part(F.col(c), F.lit(":"), F.lit(3)).cast("long")
    read = saved(
        read_archive(spark, path).select(
            page("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
            F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
        ),
        "read_back",
    )
    responses = read.where("record_type = 'response'")
    held = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes").join(held, ["refers_to", "payload_digest"])
    return responses.unionAll(revisits.select(responses.columns))
