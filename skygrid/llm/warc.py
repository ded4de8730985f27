"""WARC archives of web pages with a two-level capture index.

Every record is a gzip member of its own, so one record can be read by its byte range.  The
index holds a line per capture, sorted by the URL with its host reversed, in compressed
blocks; a sparse directory knows the first key of each block.  A look-up searches the
directory, reads one block by range, searches its lines, and reads the records by range.
Files have names of their own for each task attempt, and only those of attempts that ended
well are in the index, so lost executors leave nothing that a reader would see.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import saved, ship, small_side
from skygrid.plans.workspace import run_dir
from skygrid.sources.files import filesystem_for
from skygrid.sources.tables import load

# Smaller payloads are always written out.
REVISIT_BYTES = 100
FILE_BYTES = 256 << 20
BLOCK_LINES = 1_000
# The directory is held in memory; blocks grow so that it has no more entries than this.
DIRECTORY_ENTRIES = 200_000
_PLACE = "key string, page_id string, file string, start long, length long"
_RECORD = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def url_key(url: str | None) -> str:
    """The URL's sort key: reversed host, then the rest.  What is no URL is its own key."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def _record(page: dict) -> bytes:
    payload = (page["html"] or "").encode()
    kind = "response" if page["refers_to"] is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or ""),
        f"WARC-Page-ID: {json.dumps(page['page_id'])}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
    ]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To-Page: {json.dumps(page['refers_to'])}", f"WARC-Payload-Length: {len(payload)}"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", 3, mtime=0)


def read_record(member: bytes) -> dict:
    """Page id, payload size and digest, type and reference of one record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    payload = rest[: int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": fields["WARC-Page-ID"], "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"], "refers_to": fields["WARC-Refers-To-Page"] if revisit else None,
    }


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; returns where each record is.

    Of equal payloads of at least 100 bytes, the page with the smallest id is written out
    and the others revisit it; repeated rows of that id are all written out.  A null html
    is an empty payload."""
    ship(pages.sparkSession)
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    rows = pages.select("page_id", "url", "html").withColumn("digest", digest)
    first = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = small_side(saved(first.where("n > 1").drop("n"), "repeated-payloads"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", refers_to)

    def run(batches):
        filesystem, path = filesystem_for(folder)
        filesystem.create_dir(path, recursive=True)
        name, out = "", None
        for batch in batches:
            places = []
            for page in (x for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = filesystem.open_output_stream(f"{path}/{name}", compression=None)
                member = _record(page)
                places.append({"key": url_key(page["url"]), "page_id": json.dumps(page["page_id"]), "file": name, "start": out.tell(), "length": len(member)})
                out.write(member)
            if places:
                yield pa.RecordBatch.from_pylist(places)
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(run, _PLACE), "warc-records")


def index(places: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index of ``places`` in blocks; returns the directory of blocks."""
    ship(places.sparkSession)
    lines = max(BLOCK_LINES, -(-places.count() // DIRECTORY_ENTRIES))

    def run(batches):
        filesystem, path = filesystem_for(folder)
        filesystem.create_dir(path, recursive=True)
        name, rows, entries = f"index-{uuid.uuid4().hex}.gz", [], []
        with filesystem.open_output_stream(f"{path}/{name}", compression=None) as out:

            def flush(block):
                data = gzip.compress("\n".join(json.dumps(list(r.values())) for r in block).encode(), 5, mtime=0)
                entries.append({"first": block[0]["key"], "last": block[-1]["key"], "file": name, "start": out.tell(), "length": len(data)})
                out.write(data)

            for batch in batches:
                rows += batch.to_pylist()
                while len(rows) >= lines:
                    flush(rows[:lines])
                    rows = rows[lines:]
            if rows:
                flush(rows)
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    ordered = places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "file", "start")
    return saved(ordered.mapInArrow(run, "first string, last string, file string, start long, length long"), "index-directory")


def look_up(urls: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """All captures of the URLs in ``urls`` (url), read from the archives in ``folder``.

    Ids come back as JSON text.  A URL asked for repeatedly is answered once; an unknown
    one gives no row."""
    spark = urls.sparkSession
    ship(spark)
    entries = sorted(tuple(r) for r in directory.collect())
    shared = spark.sparkContext.broadcast(entries)

    def find(batches):
        first, last = [e[0] for e in shared.value], [e[1] for e in shared.value]
        for batch in batches:
            keys = sorted({url_key(x) for x in batch.column("url").to_pylist()})
            hits = [(b, k) for k in keys for b in range(bisect.bisect_left(last, k), bisect.bisect_right(first, k))]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in hits], pa.int64()), pa.array([k for _, k in hits], pa.string())], ["block", "key"])

    asked = urls.select("url").distinct().mapInArrow(find, "block long, key string").distinct()

    def read(batches):
        filesystem, path = filesystem_for(folder)
        files, now, lines, keys = {}, None, [], []

        def part(name, start, length):
            if name not in files:
                if len(files) > 50:
                    files.pop(next(iter(files))).close()
                files[name] = filesystem.open_input_file(f"{path}/{name}")
            return files[name].read_at(length, start)

        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                found = []
                for block, key in zip(*(c.to_pylist() for c in batch.slice(a, 1000).columns), strict=True):
                    if block != now:
                        now = block
                        lines = [json.loads(x) for x in gzip.decompress(part(*shared.value[block][2:])).split(b"\n")]
                        keys = [x[0] for x in lines]
                    found += [read_record(part(*line[2:])) for line in lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]]
                if found:
                    yield pa.RecordBatch.from_pylist(found, pa.schema([(x.split()[0], pa.int64() if "long" in x else pa.string()) for x in _RECORD.split(", ")]))

    return asked.repartition("block").sortWithinPartitions("block", "key").mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, index them, and read every record back by its URL."""
    pages = load(spark, tables_dir, "pages")
    folder = run_dir(spark, "warc")
    directory = index(write(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    found = look_up(pages, directory, folder)
    back = [F.when(F.col(c) != "null", F.col(c)).cast(kind).alias(c) for c in ("page_id", "refers_to")]
    return found.select(back[0], "payload_bytes", "payload_digest", "record_type", back[1])
