"""Web pages in WARC archives: writing with revisits and segments, and reassembly on reading.

Every page becomes a record whose block is an HTTP response in chunked transfer coding. A page whose payload
another page has too becomes a revisit record that refers to it. A block that is too long for one record is
cut into segments: the first record and its continuations, which name it as their origin. Reading groups the
segments by origin, orders them by number, checks the total length and decodes the chunks.

Tasks write archives of gzip members (one a record) under names of their own and report them in a manifest.
An archive left behind by a lost task is in no manifest and is never read.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import stored
from grantlens.session import work_dir

HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
CHUNK_BYTES = 8192
DATE = "2024-01-01T00:00:00Z"

RECORDS = ("page_id long, record_type string, refers_to long, payload_digest string, origin string, "
           "segment int, total_length long, block binary")


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` (hexadecimal SHA-1) and ``refers_to``.

    Of the pages with one payload of at least ``least_bytes`` bytes, that with the largest id holds it and the
    others refer to it. Null pages are empty payloads. Rows with the holder's own id hold the payload too, and
    so do pages without an id if no page with an id has the payload.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    holders = (own.where(F.octet_length("html") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"))
    other = ~F.col("page_id").eqNullSafe(F.col("holder"))
    return (own.join(holders, "digest", "left")
            .select("page_id", "url", "html", "digest", F.when(other, F.col("holder")).alias("refers_to")))


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload in a chunked body; ValueError if its framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where it should")
        parts.append(body[line + 2:at])
        at += 2


def page_records(page_id, url, html, digest, refers_to, name: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page. ``name`` tells repeated rows of a page apart."""
    page = "" if page_id is None else page_id
    record_id = f"<urn:page:{page}#{name}>"
    common = [f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        common.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        yield record(["WARC-Type: revisit", f"WARC-Record-ID: {record_id}", *common,
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      f"WARC-Refers-To: <urn:page:{refers_to}>"], HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(html.encode())
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        head = (["WARC-Type: response", f"WARC-Record-ID: {record_id}", *common] if number == 1 else
                ["WARC-Type: continuation", f"WARC-Record-ID: <urn:page:{page}#{name}-{number}>",
                 f"WARC-Date: {DATE}", f"WARC-Segment-Origin-ID: {record_id}"])
        if len(parts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
        if number == len(parts) > 1:
            head.append(f"WARC-Segment-Total-Length: {len(block)}")
        yield record(head, part)


def record(head: list[str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *head, "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 14,
                   archive_bytes: int = 1 << 26) -> DataFrame:
    """Writes the pages of ``with_revisits`` below ``folder``; returns the manifest (``path``, ``records``).

    ``folder`` is a path or URI that every executor reaches. A task begins a new archive when one has
    ``archive_bytes`` bytes.
    """
    columns = ["page_id", "url", "html", "digest", "refers_to"]

    def write(batches):
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        written, out = [], None
        for batch in batches:
            for row in zip(*(batch[c] for c in columns)):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = uuid.uuid4().hex
                    written.append([f"{name}.warc.gz", 0])
                    out = system.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                for data in page_records(*(x.as_py() for x in row), f"{name}-{written[-1][1]}", segment_bytes):
                    packer = zlib.compressobj(2, wbits=31)
                    out.write(packer.compress(data) + packer.flush())
                    written[-1][1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array([p for p, _ in written], pa.string()),
                                          "records": pa.array([n for _, n in written], pa.int64())})

    return stored(pages.select(columns).mapInArrow(write, "path string, records long"))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise ValueError("the archive ends within a record")
        yield head, block


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").rstrip(">").partition("#")[0]
    return int(number) if number else None


def read_archives(manifest: DataFrame, folder: str, rows_at_once: int = 256) -> DataFrame:
    """One row for every record of the archives in ``manifest``, continuations included."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("origin", pa.string()), ("segment", pa.int32()),
                        ("total_length", pa.int64()), ("block", pa.binary())])

    def read(batches):
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                with gzip.open(system.open_input_file(f"{base}/{path}")) as stream:
                    for head, block in read_records(stream):
                        number = head.get("warc-segment-number")
                        rows.append((
                            _page(head["warc-record-id"]), head["warc-type"], _page(head.get("warc-refers-to")),
                            head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            head.get("warc-segment-origin-id", head["warc-record-id"]),
                            int(number) if number else None,
                            int(head.get("warc-segment-total-length", 0)) or None, block))
                        if len(rows) == rows_at_once:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(max(tasks, manifest.count()), "path").mapInArrow(read, RECORDS)


def reassembled(records: DataFrame) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload`` of every page.

    Segments are grouped by their origin and ordered by number. The payload is null if a segment is missing,
    the total length is wrong or the chunks are broken, and for revisits.
    """
    whole = records.where("segment is null").select(
        "page_id", "record_type", "refers_to", "payload_digest", F.array("block").alias("blocks"))
    part = F.struct("segment", "block")
    joined = (records.where("segment is not null").groupBy("origin")
              .agg(F.max("page_id").alias("page_id"), F.max("payload_digest").alias("payload_digest"),
                   F.max("total_length").alias("total_length"), F.sort_array(F.collect_list(part)).alias("parts"))
              .withColumn("blocks", F.transform("parts", lambda x: x["block"]))
              .withColumn("bytes", F.aggregate("blocks", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x)))
              .withColumn("blocks", F.when(
                  (F.col("bytes") == F.col("total_length"))
                  & (F.transform("parts", lambda x: x["segment"]) == F.sequence(F.lit(1), F.size("parts"))),
                  F.col("blocks")))
              .select("page_id", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
                      "payload_digest", "blocks"))

    @F.arrow_udf("binary")
    def payload(pages: pa.Array) -> pa.Array:
        found = []
        for blocks in pages:
            try:
                found.append(unchunked(b"".join(blocks.as_py()).partition(b"\r\n\r\n")[2])
                             if blocks.is_valid else None)
            except ValueError:
                found.append(None)
        return pa.array(found, pa.binary())

    body = F.when(F.col("record_type") == "response", F.col("blocks"))
    return whole.union(joined).select(
        "page_id", "record_type", "refers_to", "payload_digest", payload(body).alias("payload"))


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to archives, reads them back and describes every page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (of the payload read back), ``record_type`` and
    ``refers_to``. A revisit has the figures of the payload it refers to, also where several payloads have
    the id of that page. Without a ``folder`` the archives go to a
    new one in the shared checkpoint folder.
    """
    folder = folder or work_dir(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if not folder.startswith("file://") else folder
    manifest = write_archives(with_revisits(pages), folder)
    found = stored(reassembled(read_archives(manifest, folder)).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha1("payload"))
        .alias("payload_digest")))
    held = (found.where("record_type = 'response'")
            .groupBy(F.col("page_id").alias("held_id"), F.col("payload_digest").alias("held_digest"))
            .agg(F.max("payload_bytes").alias("held_bytes")))
    # Only revisits are joined: the null references of all other pages would meet in one task.
    revisits = (found.where("refers_to is not null").drop("payload_bytes")
                .join(held, (F.col("refers_to") == F.col("held_id")) & (F.col("payload_digest") == F.col("held_digest")),
                      "left")
                .select("page_id", "held_bytes", "held_digest", "record_type", "refers_to"))
    return found.where("refers_to is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").union(revisits)
