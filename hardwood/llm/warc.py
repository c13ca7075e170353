"""Writes pages as web archives in which repeated payloads become revisit records, and reads them back."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.idfilter import drop_ids
from hardwood.session import fresh_workspace

CRLF = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds digest, bytes and ``refers_to``: for a page whose payload a page with a larger id repeats, the largest such id.

    Expects columns id, uri and payload (binary).  Payloads under ``min_bytes``
    are never compared.  Only headers are shuffled by digest.  Revisits need no
    payload (theirs is null here), and the payloads of all other pages stay where
    they are.  Headers are stored once, so a payload may belong to any share of the
    pages.
    """
    spark = pages.sparkSession
    path = fresh_workspace(spark, "revisits")
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    pages = pages.withColumn("key", F.xxhash64("id", "digest"))
    pages.where(F.col("bytes") >= min_bytes).drop("payload").write.parquet(f"{path}/headers")
    headers = spark.read.parquet(f"{path}/headers")
    repeated = headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies"))
    repeated.where("copies > 1 and refers_to is not null").drop("copies").write.parquet(f"{path}/repeated")
    revisits = headers.join(spark.read.parquet(f"{path}/repeated"), "digest").where("id is null or id < refers_to")
    revisits.write.parquet(f"{path}/revisits")
    revisits = spark.read.parquet(f"{path}/revisits")
    stored = drop_ids(pages, revisits.select("key"), "key")
    return stored.unionByName(revisits, allowMissingColumns=True).drop("key")


def _record(date: str) -> Column:
    """A whole record as text, without the two line ends that close it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
        F.col("bytes"),
        F.lit(CRLF + CRLF),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))

    def urn(page: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    uri = F.regexp_replace(F.coalesce("uri", F.lit("urn:unknown")), r"[\r\n]", "%0A")
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), urn("id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    )
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    return F.concat(header, F.lit(CRLF + CRLF), http, payload)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 1000,
    records_per_archive: int = 2000,
    date: str | None = None,
) -> None:
    """Writes one record per page into gzipped archive files under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is stored as response; the others become revisit records with
    fresh headers that name it.  A null payload is stored as empty and a null
    address as ``urn:unknown``.  Pages that tie for the largest id all stay
    responses; a page with a null id never is the original of one that has an id.

    Records carry ``date``, by default the time of writing.  The table may hold
    further columns; they are not archived.
    """
    date = date or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(uri_col).alias("uri"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    )
    records = resolve_revisits(rows, min_bytes).select(_record(date).alias("value"))
    records.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_archive
    ).text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, payload length and payload of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        yield headers, int(http.rpartition(b"Content-Length: ")[2]), payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: page_id, uri, record_type, payload_bytes, payload_digest, refers_to, payload.

    Payload length and digest of a response are taken from the stored payload
    itself; those of a revisit, which stores none, from its headers.  Archives
    are read whole, one at a time, and unpacked record by record.
    """
    names = ["page_id", "uri", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix(f"<{RECORD_URN}").removesuffix(">")
        return int(number) if number else None

    def rows(content: bytes) -> Iterator[tuple]:
        with gzip.open(io.BytesIO(content)) as stream:
            for headers, size, payload in parse_archive(stream):
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                yield (
                    page(headers["WARC-Record-ID"]),
                    headers["WARC-Target-URI"],
                    headers["WARC-Type"],
                    size if revisit else len(payload),
                    digest,
                    page(headers.get("WARC-Refers-To")),
                    None if revisit else payload,
                )

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], schema=schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files.column(0):
                found, held = [], 0
                for row in rows(content.as_py()):
                    found.append(row)
                    held += len(row[-1] or b"")
                    if len(found) == 1000 or held > 1 << 24:
                        yield batch(found)
                        found, held = [], 0
                if found:
                    yield batch(found)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        run,
        "page_id long, uri string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary",
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and lists the records as the archives hold them."""
    path = f"{fresh_workspace(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
