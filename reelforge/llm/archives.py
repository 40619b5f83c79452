"""Write web pages to WARC archives and read archives back.

Pages whose content an earlier page already holds are archived as revisits of
it.  Responses are framed in chunks as servers send them, and long records are
split into segments.  The reader parses archives record by record, groups
continuation records by the record they continue, orders them by segment
number, verifies the total length and removes the chunk framing.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import small, stored
from reelforge.sources.sinks import drop_scratch, scratch_dir
from reelforge.sources.tables import table_path

END = "\r\n\r\n"
# Shorter payloads are not worth a revisit record.
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 15
# Readers take archives file by file, so a file holds at most this much text, however long its pages are.
ARCHIVE_BYTES = 1 << 29
BATCH_BYTES = 16 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of at most ``size`` bytes that never split a UTF-8 character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in HTTP chunk framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cuts(body, size)) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside HTTP chunk framing; a body that is not framed, as many archives hold, stays as it is."""
    at, parts = 0, []
    while True:
        line = framed.find(b"\r\n", at)
        number = framed[at:line].split(b";")[0].strip()
        if line < 0 or not number or number.strip(b"0123456789abcdefABCDEF"):
            return framed
        size = int(number, 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(kind: str, record_id: str, block: bytes, **fields: str) -> str:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": str(len(block))}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + block.decode("utf-8")


def page_records(page: dict, segment_bytes: int = SEGMENT_BYTES) -> Iterator[str]:
    """The WARC records of one page, without the blank lines that end them."""
    common = {"WARC_Target_URI": " ".join((page["url"] or "").split()), "WARC_Payload_Digest": f"sha256:{page['digest']}",
              "WARC_Date": "1970-01-01T00:00:00Z"}
    if page["page_id"] is not None:
        common["WARC_Page_ID"] = page["page_id"]
    if page["html"] is None:
        yield _record("revisit", page["record_id"], HTTP_HEAD + b"\r\n",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common)
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(page["html"].encode("utf-8"))
    parts = list(_cuts(block, segment_bytes))
    if len(parts) == 1:
        yield _record("response", page["record_id"], block, **common)
        return
    yield _record("response", page["record_id"], parts[0], WARC_Segment_Number="1", **common)
    for n, part in enumerate(parts[1:], 2):
        last = {"WARC_Segment_Total_Length": str(len(block))} if n == len(parts) else {}
        yield _record("continuation", f"{page['record_id'][:-1]}:{n}>", part, WARC_Segment_Origin_ID=page["record_id"], WARC_Segment_Number=str(n), **last)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    Of pages with equal content of 100 bytes or more, that with the smallest id
    is a response and the others revisit it, by its payload digest.  A null html
    is an empty page.  Every row is a record of its own, named by a number; the page's id
    is in the field ``WARC-Page-ID``.  Rows that repeat the smallest id are all
    responses, and so are equal pages none of which has an id.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), (F.octet_length(html) >= MIN_REVISIT_BYTES).alias("long"))
    copies = named.where("long").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = small(stored(copies.select(F.col("digest").alias("copied"), "first_id")))

    original = F.col("copied").isNull() | F.col("page_id").eqNullSafe(F.col("first_id"))
    number = F.monotonically_increasing_id().cast("string")
    rows = named.join(copies, named["digest"] == copies["copied"], "left").select(
        "url", F.when(original, F.col("html")).alias("html"), "digest", F.col("page_id").cast("string").alias("page_id"),
        F.concat(F.lit("<urn:page-record:"), number, F.lit(">")).alias("record_id"))

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = batch.slice(row, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(list(page_records(page, segment_bytes)), pa.string())], ["value"])

    records = rows.mapInArrow(to_records, "value string")
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_BYTES // segment_bytes).text(path)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, gzipped or plain."""
    source = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    stream = io.BufferedReader(source)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


SEGMENTS = ("record_id string, type string, page_id string, refers_to string, target_uri string, payload_digest string, segment int, total_length long, block binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SEGMENTS.split(", ")]
    types = [*[pa.string()] * 6, pa.int32(), pa.int64(), pa.binary()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    for batch in batches:
        for file in batch.column(0):
            rows, size = [], 0
            for head, block in parse(file.as_py()):
                total = head.get("warc-segment-total-length")
                rows.append((head.get("warc-segment-origin-id", head["warc-record-id"]), head["warc-type"], head.get("warc-page-id"), head.get("warc-refers-to"),
                             head.get("warc-target-uri"), head.get("warc-payload-digest"), int(head.get("warc-segment-number", 1)),
                             int(total) if total else None, block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield made(rows)
                    rows, size = [], 0
            if rows:
                yield made(rows)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, whole = [], []
        for parts, total in zip(batch.column(6), batch.column(7).to_pylist(), strict=True):
            numbered = {p["segment"]: p["block"] for p in parts.as_py()}  # a segment met twice counts once
            block = b"".join(numbered[n] for n in sorted(numbered))
            complete = sorted(numbered) == list(range(1, len(numbered) + 1)) and (len(block) == total if total is not None else len(numbered) == 1)
            head, _, body = block.partition(b"\r\n\r\n")
            if complete and b"transfer-encoding: chunked" in head.lower():
                body = unchunked(body)
            payloads.append(body if complete else None)
            whole.append(complete)
        yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(whole), pa.array(payloads, pa.binary())],
                                         ["record_id", "type", "page_id", "refers_to", "target_uri", "payload_digest", "complete", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``, with its segments put together again.

    ``payload`` is the content without HTTP header and chunk framing; for a
    revisit it is empty, and the response with the same ``payload_digest`` holds the content.  A record whose segments are missing or do not add up
    to its stated length has ``complete`` false and a null payload.
    """
    segments = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, SEGMENTS)
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "page_id", "refers_to", "target_uri", "payload_digest")]
    records = segments.groupBy("record_id").agg(*first, F.collect_list(F.struct("segment", "block")).alias("parts"), F.max("total_length").alias("total_length"))
    return records.mapInArrow(_assemble, "record_id string, type string, page_id string, refers_to string, target_uri string, payload_digest string, complete boolean, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's full content and record."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    path = scratch_dir(spark, "archives")
    write_archives(pages, path)

    records = stored(read_archives(spark, path).select(
        F.col("page_id").cast(pages.schema["page_id"].dataType).alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.sha2("payload", 256).alias("own_digest"), F.col("type").alias("record_type"), F.element_at(F.split("payload_digest", ":"), -1).alias("stated")))
    drop_scratch(spark, path)
    responses, revisits = (records.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    originals = stored(responses.where(F.col("own_bytes") >= MIN_REVISIT_BYTES).groupBy("own_digest").agg(
        F.min("page_id").alias("refers_to"), F.first("own_bytes").alias("own_bytes")))
    resolved = revisits.select("page_id", "record_type", "stated").join(originals, F.col("stated") == F.col("own_digest"))
    columns = ["page_id", F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"), "record_type"]
    none = F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to")
    return responses.select(*columns, none).unionByName(resolved.select(*columns, "refers_to"))
