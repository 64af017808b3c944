"""WARC archives of web pages, written and read in segments.

A page is a response record that holds an HTTP message in chunked transfer framing.
Long messages go on in continuation records, which name the first record as their
origin.  A page whose payload another one has already is a revisit record without a
payload.  Spark writes the archives as gzipped files in a shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridgeline.llm.batches import slices, texts_of
from ridgeline.plans.lineage import checkpoint
from ridgeline.plans.lineage import work_dir

LINE = "\r\n"
#: Two line ends close a record; Spark's text writer puts them after each row.
RECORD_END = LINE * 2
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"
CHUNK_CHARS = 65_536
SEGMENT_CHARS = 262_144
#: Records in one archive file, so that a reader can hold a file.
FILE_RECORDS = 2_000
FIELDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"


def chunked(payload: str) -> str:
    """A payload in chunked transfer framing; chunk lengths count bytes."""
    parts = [payload[at : at + CHUNK_CHARS] for at in range(0, len(payload), CHUNK_CHARS)]
    return "".join(f"{len(part.encode()):x}{LINE}{part}{LINE}" for part in parts) + f"0{LINE}{LINE}"


def dechunked(body: bytes) -> bytes:
    """The payload in chunked transfer framing; raises ValueError if a chunk is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at += 2


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, name: str, headers: dict[str, object], block: str) -> str:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    lines |= {key: value for key, value in headers.items() if value is not None}
    head = "".join(f"{key}: {value}{LINE}" for key, value in lines.items())
    return f"WARC/1.1{LINE}{head}Content-Length: {len(block.encode())}{LINE}{LINE}{block}"


def page_records(page_id: int | None, number: int, url: str | None, payload: str, first: str | None) -> Iterator[str]:
    """The records of a page.  ``first`` names the response it revisits, if any."""
    name = record_name(page_id, number)
    data = payload.encode()
    headers = {
        # A line end in an address would end the header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda end: f"%{ord(end[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(data)}",
    }
    if first is not None:
        headers |= {
            "WARC-Refers-To": f"<{first}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        yield _record("revisit", name, headers, f"{HTTP_HEAD}Content-Length: {len(data)}{LINE}{LINE}")
        return
    message = f"{HTTP_HEAD}Transfer-Encoding: chunked{LINE}{LINE}{chunked(payload)}"
    parts = [message[at : at + SEGMENT_CHARS] for at in range(0, len(message), SEGMENT_CHARS)]
    if len(parts) == 1:
        yield _record("response", name, headers, message)
        return
    yield _record("response", name, headers | {"WARC-Segment-Number": 1}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        total = len(message.encode()) if k == len(parts) else None
        more = {"WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": k, "WARC-Segment-Total-Length": total}
        yield _record("continuation", f"{name}:{k}", more, part)


def record_name(page_id: int | None, number: int) -> str:
    """A record's own name: the page's id and the row's number, as rows may share an id."""
    return f"urn:page:{'' if page_id is None else page_id}:{number}"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all pages as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest id is the
    response, and the others revisit it; a null id comes last, and of equal ids one row is first.
    A null html is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.monotonically_increasing_id().alias("number"),
    ).withColumn("payload", F.sha2("html", 256))
    # Written once, so that a row keeps its number in both places where it is read.
    rows = checkpoint(rows)
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "number")
    shared = (
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("payload")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload", F.col("first.page_id").alias("first_id"), F.col("first.number").alias("first_number"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "number", "url", "first_id", "first_number")]
            records = []
            for page_id, number, url, first_id, first, payload in zip(*columns, texts_of(batch, "html")):
                again = None if first is None or first == number else record_name(first_id, first)
                records += page_records(page_id, number, url, payload, again)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    records = rows.join(shared, "payload", "left").mapInArrow(write, "value string")
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def records_in(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record in an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(LINE)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = end + 4
        at = begin + int(headers["Content-Length"])
        yield headers, data[begin:at]
        at += len(RECORD_END)


def _page_id(name: str | None) -> int | None:
    part = (name or "").strip("<>").split(":")
    return int(part[2]) if len(part) > 2 and part[2] else None


def page_of(headers: dict[str, str], message: bytes) -> dict[str, object]:
    """The page that a whole record holds; raises ValueError if its payload doesn't match its digest."""
    head, body = message.split(b"\r\n\r\n", 1)
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        payload, size = None, int(re.search(rb"Content-Length: (\d+)", head)[1])
    else:
        payload = dechunked(body)
        size = len(payload)
        if sha1_base32(payload) != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "record_type": kind,
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": _page_id(headers.get("WARC-Refers-To")),
        "html": None if payload is None else payload.decode(),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the gzipped WARC files of a folder.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``payload_digest`` (base32 SHA-1),
    ``payload_bytes``, ``refers_to`` (the page a revisit repeats) and ``html`` (null for a revisit).
    Segments are put together by their origin and checked against the total length; a missing
    or damaged part is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    fields = f"{FIELDS}, html string"
    segment = "origin string, number int, total long, headers map<string,string>, block binary"
    schema = spark.createDataFrame([], f"page struct<{fields}>, segment struct<{segment}>")
    arrow = schema.toArrow().schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in records_in(_gunzip(content.as_py())):
                    number = headers.get("WARC-Segment-Number")
                    if number is None:
                        rows.append({"page": page_of(headers, block), "segment": None})
                        continue
                    origin = headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"])
                    total = headers.get("WARC-Segment-Total-Length")
                    part = {"origin": origin, "number": int(number), "total": total and int(total)}
                    rows.append({"page": None, "segment": part | {"headers": list(headers.items()), "block": block}})
                yield pa.RecordBatch.from_pylist(rows, arrow)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.schema(arrow.field("page").type)
        for batch in batches:
            pages = []
            for parts in batch.column("parts").to_pylist():
                message = b"".join(part["block"] for part in parts)
                if [part["number"] for part in parts] != [*range(1, len(parts) + 1)] or len(message) != parts[-1]["total"]:
                    raise ValueError(f"segments of {parts[0]['origin']} are missing or repeated")
                pages.append(page_of(dict(parts[0]["headers"]), message))
            yield pa.RecordBatch.from_pylist(pages, names)

    parsed = files.mapInArrow(parse, schema.schema)
    whole = parsed.where("page is not null").select("page.*")
    # Maps can't be sorted, so a part's number leads and the headers follow as entries.
    part = F.struct("segment.number", "segment.origin", "segment.total", F.map_entries("segment.headers").alias("headers"), "segment.block")
    parts = (
        parsed.where("segment is not null")
        .groupBy("segment.origin")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(F.transform("parts", lambda p: p.withField("headers", F.map_from_entries(p["headers"]))).alias("parts"))
    )
    return whole.union(parts.mapInArrow(assemble, fields))


def _gunzip(data: bytes) -> bytes:
    """Unpack a file of one or more gzip members."""
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, and return what the archives hold."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
