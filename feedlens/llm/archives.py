"""Web pages in WARC archives: write them, make them seekable, read them back.

Spark writes archives as plain gzip files, one stream for all records of a file,
which can only be read from the start. ``normalise`` inflates each file once and
writes every record as a gzip member of its own, with an index of their offsets
beside the archive, so any record can then be read alone.

The archives lie in a folder that all executors share. Tasks reach it through Arrow's
file systems: a mounted path, or an address that Arrow knows, such as s3:// or gs://.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.lookups import bounded_broadcast
from feedlens.session import checkpoint_dir

# Pages whose payloads are equal and have so many bytes are stored once.
LEAST_SHARED_BYTES = 1000

# An archive file ends after so many records; its size only sets how evenly tasks are loaded.
RECORDS_PER_FILE = 20_000

END = "\r\n\r\n"  # behind every record
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers


def _id(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _page(record_id: Column) -> Column:
    return F.regexp_extract(record_id, "^<urn:x-page:(.*)>$", 1).try_cast("bigint")


def warc_records(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """One WARC record (``record`` string) for each row of ``page_id, url, html``.

    Of pages with equal payloads of ``least_shared`` bytes or more, that with the largest
    id holds the payload; the others are revisit records that name it. A null html is
    an empty payload, a null url is left out, and rows with equal ids and payloads
    all hold it. White space in addresses is percent-encoded, as it would end the field.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    key = F.when(size >= least_shared, F.sha2(html, 256))
    held = (pages.select(key.alias("payload"), "page_id").filter("payload IS NOT NULL").groupBy("payload")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    joined = pages.select("page_id", "url", html.alias("html"), key.alias("key")).join(
        bounded_broadcast(held), F.col("key") == F.col("payload"), "left")
    again = F.col("payload").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    body = F.when(again, F.lit("")).otherwise(F.col("html"))
    url = F.col("url")
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": _id(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
        "WARC-Profile": F.when(again, F.lit(SAME_PAYLOAD)),
        "WARC-Refers-To": F.when(again, _id(F.col("holder"))),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(body)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null without a value
    return joined.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), http, body).alias("record"))


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write all pages as WARC files, each one gzip stream; see ``warc_records``."""
    (warc_records(pages, least_shared).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _fields(stream) -> dict[str, str]:
    """Header fields up to the blank line, after a line with the version or status."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode()
    return fields


def rewrite_records(stream, out) -> Iterator[dict]:
    """Write each record of an inflated archive to ``out`` as a gzip member of its
    own, and give its place. Records of any length pass in small pieces."""
    at = 0
    while (version := stream.readline()):
        if not version.strip():
            continue  # between records
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines[1:-1])}
        pack = zlib.compressobj(wbits=GZIP)
        size = out.write(pack.compress(b"".join(lines)))
        left = int(fields[b"content-length"])
        while left:
            piece = stream.read(min(left, CHUNK))
            if not piece:
                raise EOFError("archive ends within a record")
            left -= len(piece)
            size += out.write(pack.compress(piece))
        size += out.write(pack.compress(END.encode()) + pack.flush())
        yield {"offset": at, "length": size, "record_id": fields[b"warc-record-id"].decode()}
        at += size


def normalise(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite all gzip archives of ``source`` into ``target``; return the number of records.

    Each becomes ``<name>.warc.gz`` with ``<name>.jsonl``, the index. A task that runs
    again replaces its files by equal ones, and unfinished files have other names.
    """
    def run(batches):
        for batch in batches:
            for address in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"records": [rewrite(address)]})

    def rewrite(address: str) -> int:
        name = address.rsplit("/", 1)[1].split(".")[0]
        here, path = FileSystem.from_uri(address)
        there, folder = FileSystem.from_uri(target)
        there.create_dir(folder)
        part = f"{folder}/{name}.{uuid.uuid4().hex}.part"
        records = 0
        with here.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream, \
                there.open_output_stream(part, compression=None) as out, \
                there.open_output_stream(f"{part}.index") as index:
            for place in rewrite_records(stream, out):
                index.write(json.dumps({"archive": f"{name}.warc.gz", **place}).encode() + b"\n")
                records += 1
        there.move(part, f"{folder}/{name}.warc.gz")
        there.move(f"{part}.index", f"{folder}/{name}.jsonl")
        return records

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return files.mapInArrow(run, "records bigint").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, offset, length, record_id`` of every record in a normalised folder."""
    return spark.read.schema("archive string, offset bigint, length bigint, record_id string").option(
        "pathGlobFilter", "*.jsonl").json(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, each by its place.

    Columns: record_id, record_type, url, refers_to, declared_digest, declared_bytes
    (of the payload, as its headers say) and payload (null in revisit records).
    """
    fields = ["record_id", "record_type", "url", "refers_to", "declared_digest", "declared_bytes", "payload"]
    kinds = ["string"] * 5 + ["bigint", "binary"]

    def run(batches):
        files, base = FileSystem.from_uri(folder)
        for batch in batches:
            made, size, name, archive = [], 0, None, None
            for wanted, at, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != name:
                    name, archive = wanted, files.open_input_file(f"{base}/{wanted}")
                made.append(parse(gzip.GzipFile(fileobj=pa.BufferReader(archive.read_at(length, at)))))
                size += len(made[-1][-1] or b"")
                if size >= CHUNK:
                    yield packed(made)
                    made, size = [], 0
            yield packed(made)

    def parse(stream) -> tuple:
        stream.readline()
        warc = _fields(stream)
        stream.readline()
        http = _fields(stream)
        size = int(http["content-length"])
        held = None if warc["warc-type"] == "revisit" else stream.read(size)
        return (warc["warc-record-id"], warc["warc-type"], warc.get("warc-target-uri"), warc.get("warc-refers-to"),
                warc["warc-payload-digest"].removeprefix("sha1:"), size, held)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=fields)

    return index.select("archive", "offset", "length").mapInArrow(run, ", ".join(map(" ".join, zip(fields, kinds))))


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages below the checkpoint folder and describe what is read back.

    Sizes and digests of stored payloads are taken from the payloads themselves; those of
    revisit records from their headers.
    """
    spark = pages.sparkSession
    run = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, f"{run}/streams")
    normalise(spark, f"{run}/streams", f"{run}/records")
    read = read_records(archive_index(spark, f"{run}/records"), f"{run}/records")
    return read.select(
        _page(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "declared_digest").alias("payload_digest"),
        "record_type", _page(F.col("refers_to")).alias("refers_to"), "url")
