"""WARC archives of web pages, written with an index and read back through it.

Every record is a gzip member of its own. Writing tasks return a row for each
record with its archive, offset, length, URL and digest, and these rows are the
index. A task that is lost leaves an archive that no index row names, so a repeated
task cannot duplicate records. Readers pick records from the index, sort them by
place and fetch neighbouring ones with a single byte-range read.

Pages with the payload of another page are written as revisit records, which refer
to that page instead of repeating the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.llm.rows import text_of
from regresskit.session import materialize

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: A new archive is begun beyond this size.
ARCHIVE_BYTES = 256 << 20
#: Ranges this close are read together, up to this many bytes at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Archive bytes that one task reads, unless there would be fewer tasks than cores.
TASK_BYTES = 64 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, url string, digest string, record_type string, page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def arrow_uri(uri: str) -> str:
    """A URI as PyArrow spells it. Hadoop writes local ones with a single slash, and S3's with s3a."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri))


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def record(page_id: int | None, url: str, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record. ``original`` is the page that holds the payload of a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{original}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index.

    Of equal payloads of at least SHARED_BYTES, the page with the largest id is
    written in full and the others revisit it. Null html counts as empty and a null
    url as an empty one; control characters in a URL are percent-encoded. A page with
    a null id revisits others but is never revisited. If a row is repeated, id
    included, each repeat is written in full. Without pages the index is empty.
    """
    html = text_of("html")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
    )
    originals = materialize(
        rows.filter(F.octet_length("html") >= SHARED_BYTES)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1 and original is not null")
        .drop("_n"),
        "shared-payloads",
    )
    rows = rows.join(originals, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
                data = record(page["page_id"], url, page["html"].encode(), page["digest"], page["original"], date)
                member = gzip.compress(data, compresslevel=1, mtime=0)
                out.write(member)
                kind = "response" if page["original"] is None else "revisit"
                index.append((name, offset, len(member), url, page["digest"], kind, page["page_id"]))
                offset += len(member)
            yield table_batch(index, INDEX)
        if out:
            out.close()

    return materialize(rows.mapInArrow(write, INDEX), "warc-index")


def table_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a schema of longs, strings and binaries."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def read_records(index: DataFrame, folder: str, payload: bool = False) -> DataFrame:
    """The records that ``index`` selects: page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Size and digest are those of the whole payload: computed from it for a response,
    and as the record states them for a revisit. With ``payload`` it is returned too
    (null for a revisit). Raises an error if a payload does not have the digest that
    its record states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        for batch in batches:
            for archive, ranges in joined_ranges(batch.to_pylist()):
                with store.open_input_file(f"{path}/{archive}") as file:
                    start = ranges[0][0]
                    data = file.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
                yield table_batch([result(data[a - start : a - start + n], payload) for a, n in ranges], schema)

    schema = RECORD + ", payload binary" * payload
    # Spark would deal the places out by the size of the index, not by that of the archives.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def joined_ranges(places: list[dict]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted (offset, length) of records that one read fetches."""
    held: list[tuple[int, int]] = []
    archive = ""
    for place in places:
        at, n = place["offset"], place["length"]
        near = held and place["archive"] == archive and at - sum(held[-1]) <= GAP_BYTES and at + n - held[0][0] <= READ_BYTES
        if held and not near:
            yield archive, held
            held = []
        archive = place["archive"]
        held.append((at, n))
    if held:
        yield archive, held


def result(member: bytes, with_payload: bool) -> tuple:
    fields, http, payload = parse(zlib.decompress(member, wbits=31))
    found = (re.search(r"-?\d+", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    page_id, refers_to = (int(m[0]) if m else None for m in found)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"page {page_id}: the payload does not have the digest {digest}")
    size = len(payload) if whole else int(http["Content-Length"])
    row = (page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size, digest)
    return (*row, payload if whole else None) if with_payload else row
