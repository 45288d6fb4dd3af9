"""Web archives (WARC) and a two-level index of their captures.

Pages are written as gzipped WARC records; a page whose content another page
also has is a ``revisit`` that names the other.  The index sorts captures by
their URL with the host reversed (``com,example)/path``), so that a site's
pages lie together, and stores them in compressed blocks.  Beside each index
file lies a sparse directory with the first key of every block.  A lookup
finds the file by binary search over the files' first keys, the block by
binary search over its directory, reads that one block, and then only the
record's own bytes.

Archive and index files are written by tasks into a folder that all executors
share, under fresh names.  A table lists the captures and files of the tasks
that succeeded, so files of a task that was lost and ran again are never read.

Defined results for odd rows: null html is an empty payload; a null URL is
archived without one; repeated rows are archived once each; a page without an
id can't be named by other records and is left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import join_counted
from vitrine.llm.store import stored
from vitrine.session import new_run_dir

URL = re.compile(r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)(.*)", re.IGNORECASE | re.DOTALL)
BLOCK = 2000  # captures per compressed block
ARCHIVE_BYTES = 1_000_000_000
CAPTURE = "key string, page_id long, archive string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, as the index sorts it."""
    parts = URL.fullmatch(url or "")
    if not parts:
        return url or ""
    host, _, port = parts[1].lower().partition(":")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts[2] or "/")


def record(page_id: int, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    """One gzipped WARC record: the page's response, or a revisit without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if refers_to is not None else http + html
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += [
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of a record; the digest of a response is that of its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    number = re.compile(r"<urn:page:(-?\d+)>")
    return {
        "page_id": int(number.fullmatch(fields["WARC-Record-ID"])[1]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(number.fullmatch(fields["WARC-Refers-To"])[1]),
        "payload": payload if is_response else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def same_payload(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, refers_to) of pages whose html a page with a larger id also has."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    digests = stored(digests, "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    shared = stored(shared.where(F.col("pages") > 1), "shared-payloads")
    frequent, others = join_counted(digests, shared, ["digest"], "pages", digests.count())
    return (
        frequent.unionByName(others)
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return their captures."""
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    )
    revisits = same_payload(pages, min_bytes).withColumnRenamed("page_id", "revisit")
    rows = pages.join(
        revisits, (F.col("page_id") == F.col("revisit")) & (F.sha1("html") == F.col("digest")), "left"
    ).select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, offset = None, 0
        for batch in batches:
            captures = []
            for page_id, url, html, refers_to in zip(*batch.columns):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py())
                out.write(data)
                captures.append((url_key(url.as_py()), page_id.as_py(), name, offset, len(data)))
                offset += len(data)
            if captures:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*captures)], ["key", "page_id", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, int, str]]:
    """Write the index; returns each file's first key, first page and name.

    There is one file per partition of the sort, so the list is bounded by
    their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, directory, block, offset = uuid.uuid4().hex, [], [], 0
        with store.open_output_stream(f"{root}/{name}.cdx.gz", compression=None) as out:

            def flush() -> int:
                data = gzip.compress(json.dumps(block).encode(), 6, mtime=0)
                out.write(data)
                directory.append((*block[0][:2], offset, len(data)))
                block.clear()
                return len(data)

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    block.append(row)
                    if len(block) == BLOCK:
                        offset += flush()
            if block:
                flush()
        if directory:
            with store.open_output_stream(f"{root}/{name}.directory") as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*directory[0][:2], name)], ["key", "page_id", "file"])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    files = ordered.mapInArrow(run, "key string, page_id long, file string")
    return sorted(tuple(r) for r in stored(files, "index-files").collect())


def find_captures(wanted: DataFrame, files: list[tuple[str, int, str]], folder: str) -> DataFrame:
    """Captures of the ``wanted`` pages (page_id, url), looked up in the index."""
    firsts = [f[:2] for f in files]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(u) for u in batch["url"].to_pylist()]
            at = [bisect_right(firsts, x) - 1 for x in zip(keys, batch["page_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), batch["page_id"], pa.array(at, pa.int32())], ["key", "page_id", "file"]
            )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened = read = -1
        for batch in batches:
            found = []
            for key, page_id, file in zip(*(c.to_pylist() for c in batch.columns)):
                if file < 0:
                    continue  # before the first capture
                if file != opened:
                    with store.open_input_stream(f"{root}/{files[file][2]}.directory") as source:
                        directory = [tuple(x) for x in json.loads(source.read())]
                    opened, read, starts = file, -1, [x[:2] for x in directory]
                # Equal captures can run over from the block before.
                first = max(0, bisect_right(starts, (key, page_id - 1)) - 1)
                for block in range(first, max(first, bisect_right(starts, (key, page_id)) - 1) + 1):
                    if block != read:
                        with store.open_input_file(f"{root}/{files[file][2]}.cdx.gz") as source:
                            source.seek(directory[block][2])
                            rows = json.loads(gzip.decompress(source.read(directory[block][3])))
                        read, keys = block, [tuple(r[:2]) for r in rows]
                    end = bisect_right(keys, (key, page_id))
                    while end and keys[end - 1] == (key, page_id):
                        end -= 1
                        found.append(rows[end])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "page_id", "archive", "offset", "length"])

    wanted = wanted.where(F.col("page_id").isNotNull()).select("url", F.col("page_id").cast("long")).distinct()
    placed = wanted.mapInArrow(locate, "key string, page_id long, file int")
    order = ("file", "key", "page_id")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(look_up, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The archived records of ``captures``, each read by its own range of bytes."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        source, opened = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = []
                for name, offset, length in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                    if name != opened:
                        source, opened = store.open_input_file(f"{root}/{name}"), name
                    source.seek(offset)
                    found.append(parse_record(source.read(length)))
                yield pa.RecordBatch.from_pylist(found, schema)

    order = ("archive", "offset")
    rows = captures.select("archive", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(
        run,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string",
    )


def archive_and_read(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, index the archives, and read every page back by its URL."""
    folder = new_run_dir(pages.sparkSession, "archive")
    _make_folder(pages, folder)
    files = write_index(write_archives(pages, folder, min_bytes), folder)
    return read_records(stored(find_captures(pages, files, folder), "found-captures"), folder)


def _make_folder(df: DataFrame, folder: str) -> None:
    """Create ``folder`` through Hadoop, so that tasks on any machine find it."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(conf).mkdirs(path)
