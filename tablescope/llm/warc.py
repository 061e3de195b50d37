"""Web archives: WARC files written with an index, and read back through it.

Pages with equal payloads are stored once: one is the response record, the others
are revisit records that name it. The index has a row per record with its file,
offset, length, URL and digest, so that chosen records are read by byte ranges,
neighbours with one request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.files import NewFile, read_range
from tablescope.llm.storage import saved

#: Shorter payloads are always stored.
LEAST_SHARED = 1000
#: A task begins a new file beyond so many bytes.
FILE_BYTES = 1 << 30
#: Ranges with a smaller gap are read with one request, up to so many bytes.
GAP, REQUEST_BYTES = 64 << 10, 8 << 20

INDEX = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
_INDEX_SQL = "page_id long, url string, digest string, record_type string, file string, offset long, length long"


def _record_id(page: int | None, file: str, offset: int) -> str:
    """The id of the record at one place of one file. Places differ where page ids repeat."""
    name = file.rpartition("/")[2].partition(".")[0]
    return f"<urn:page:{'' if page is None else page}:{name}:{offset}>"


def _page_of(record_id: str) -> int | None:
    number = record_id.split(":")[2]
    return int(number) if number else None


def record(record_id: str, url: str | None, size: int, digest: str, payload: bytes | None, refers_to: str | None, date: str) -> bytes:
    """One WARC record, gzipped by itself; a revisit names another record and has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", refers_to), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> dict:
    """Read one gzipped record; payload is null for a revisit. A wrong digest raises an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": None if revisit else payload,
    }


def _write(folder: str, date: str):
    """Write the rows of each task: page, url, html, and for revisits size, digest and the record they name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            rows = []
            for page, url, html, size, digest, first, first_file, first_offset in zip(*batch.columns):
                page, url, payload, refers_to = page.as_py(), url.as_py(), None, None
                if first.is_valid:
                    size, digest = size.as_py(), digest.as_py()
                    refers_to = _record_id(first.as_py(), first_file.as_py(), first_offset.as_py())
                else:
                    payload = (html.as_py() or "").encode()
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if file and file.size >= FILE_BYTES:
                    file.close()
                    file = None
                file = file or NewFile(folder, ".warc.gz")
                data = record(_record_id(page, file.path, file.size), url, size, digest, payload, refers_to, date)
                rows.append((page, url, digest, "revisit" if refers_to else "response", file.path, file.write(data), len(data)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * 7, INDEX)], schema=INDEX)
        if file:
            file.close()

    return run


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", date: str = "2000-01-01T00:00:00Z"
) -> DataFrame:
    """Write one WARC record per page into ``folder`` and return the index of records.

    pages: an integer id, a URL and HTML text per row; other columns are ignored. The
    payload is the HTML in UTF-8, empty for null. Of pages with equal payloads of at
    least ``LEAST_SHARED`` bytes, that with the largest id is the response and the
    others revisit it; rows that repeat that id and payload, and pages with a null id,
    are responses as well. Pages that share an id but not a payload are pages of their
    own. ``date`` is the capture time of all records. An empty table gives an empty index.

    Responses are written first, so that revisits can name their records. Only digests,
    ids and URLs are grouped; revisits are written from them. The HTML itself is not
    shuffled unless the table of revisits is too large to be sent to every task.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    long = rows.where((F.octet_length(payload) >= LEAST_SHARED) & F.col("page").isNotNull())
    described = saved(long.select("page", "url", F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest")), "page-digests")
    shared = described.groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(described.join(shared, "digest").where("page <> first"), "revisits")

    known = revisits.select("page", "digest").distinct()
    responses = rows.withColumn("digest", F.sha1(payload)).join(known, ["page", "digest"], "left_anti")
    no_target = {"size": "int", "digest": "string", "first": "long", "file": "string", "offset": "long"}
    none = [F.lit(None).cast(kind).alias(name) for name, kind in no_target.items()]
    index = saved(responses.select("page", "url", "html", *none).mapInArrow(_write(folder, date), _INDEX_SQL), "archive-index")

    place = F.min(F.struct("file", "offset")).alias("place")
    named = index.withColumnRenamed("page_id", "first").join(revisits.select("digest", "first").distinct(), ["digest", "first"]).groupBy("digest").agg(place)
    again = revisits.join(named, "digest").select("page", "url", F.lit(None).cast("string").alias("html"), "size", "digest", "first", "place.file", "place.offset")
    return index.union(saved(again.mapInArrow(_write(folder, date), _INDEX_SQL), "revisit-index"))


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _read(with_payload: bool):
    def requests(rows: Iterator[dict]) -> Iterator[list[dict]]:
        """Runs of index rows that one request covers."""
        run: list[dict] = []
        for row in rows:
            if run and (
                row["file"] != run[0]["file"]
                or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP
                or row["offset"] + row["length"] > run[0]["offset"] + REQUEST_BYTES
            ):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in requests(row for batch in batches for row in batch.to_pylist()):
            start = run[0]["offset"]
            data = read_range(run[0]["file"], start, run[-1]["offset"] + run[-1]["length"] - start)
            found = [parse(data[row["offset"] - start : row["offset"] - start + row["length"]]) for row in run]
            yield pa.RecordBatch.from_pylist([x if with_payload else x | {"payload": None} for x in found], _RECORD)

    return read


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists: all of an archive's index, or any selection of it.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest (SHA-1,
    lower-case hex) and payload (null for revisits; left out unless ``with_payload``).
    Index rows are dealt out by file and stretch of it, sorted by offset, and
    neighbouring records are read together.
    """
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("offset") / REQUEST_BYTES)
    dealt = index.select("file", "offset", "length").repartition(parts, "file", stretch).sortWithinPartitions("file", "offset")
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    out = dealt.mapInArrow(_read(with_payload), columns)
    return out if with_payload else out.drop("payload")
