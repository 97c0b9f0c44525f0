"""Web pages written to WARC archives and read back, payloads in chunks.

An oversized payload becomes several rows, named by record and chunk number, from
the moment it leaves the page table.  Each row is one WARC record: the first chunk a
``response``, the others its ``continuation`` segments.  Reading streams the records
one after the other and carries each payload's digest along, so no task holds more of
a payload than a chunk.

A payload that several pages share is stored once; the other pages get ``revisit``
records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved, scratch_path

CHUNK = 1 << 20  # characters
LEAST_SHARED = 1000  # bytes of a payload that revisit records are worth their while for
END, VERSION = "\r\n\r\n", "WARC/1.1\r\n"
_FIELD = re.compile(r"^([\w-]+): *(.*)$", re.M)


def _record_id(page_id: Column, chunk: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(":"), chunk.cast("string"), F.lit(">"))


def _fields(**values: Column) -> Column:
    """Header lines, without those whose value is null."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string")) for name, value in values.items()]
    return F.concat_ws("\r\n", *lines)


def chunked_records(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row for each WARC record, as (page_id, chunk_no, record).

    A null html counts as empty.  Of pages with equal payloads of at least
    LEAST_SHARED bytes, the one with the largest page_id holds the payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s+", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(F.encode(payload, "UTF-8")).alias("digest"),
    )
    shared = saved(
        pages.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "shared-payloads",
    )
    revisits = saved(pages.select("page_id", "digest").join(shared, "digest").where("page_id != holder").select("page_id", "holder"), "revisits")
    n_chunks = F.greatest(F.lit(1), F.ceil(F.length("payload") / chunk)).cast("int")
    rows = (
        pages.join(revisits, "page_id", "left")
        .withColumn("n_chunks", F.when(F.col("holder").isNull(), n_chunks).otherwise(1))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
    )
    first, whole = F.col("chunk_no") == 0, F.col("n_chunks") == 1
    body = F.when(F.col("holder").isNull(), F.substring("payload", F.col("chunk_no") * chunk + 1, F.lit(chunk))).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END)
    )
    rows = rows.select("*", F.when(first, F.concat(http, body)).otherwise(body).alias("block"))
    header = _fields(
        WARC_Type=F.when(~first, "continuation").when(F.col("holder").isNull(), "response").otherwise("revisit"),
        WARC_Record_ID=_record_id(F.col("page_id"), F.col("chunk_no")),
        WARC_Date=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.when(first, F.concat(F.lit("sha1:"), "digest")),
        WARC_Refers_To=F.when(F.col("holder").isNotNull(), _record_id(F.col("holder"), F.lit(0))),
        WARC_Profile=F.when(F.col("holder").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Segment_Number=F.when(~whole, F.col("chunk_no") + 1),
        WARC_Segment_Origin_ID=F.when(~first, _record_id(F.col("page_id"), F.lit(0))),
        Content_Type=F.when(first, "application/http; msgtype=response"),
        Content_Length=F.octet_length("block"),
    )
    return rows.select("page_id", "chunk_no", F.concat(F.lit(VERSION), header, F.lit(END), "block").alias("record"))


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK) -> None:
    """Compressed WARC files in the new folder ``path``, one for each partition."""
    chunked_records(pages, chunk).select("record").write.option("lineSep", END).option("compression", "gzip").text(path)


def _records(texts: Iterable[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from text cut wherever a record could start.

    Payloads may hold such places too, so lengths alone decide where a record ends.
    """
    unread = bytearray()
    for text in texts:
        unread += (END + VERSION + text if unread else VERSION + text.removeprefix(VERSION)).encode()
        while (header_end := unread.find(END.encode())) >= 0:
            fields = {name: value.strip() for name, value in _FIELD.findall(unread[:header_end].decode())}
            start = header_end + len(END)
            end = start + int(fields["Content-Length"])
            if len(unread) < end:
                break
            block = bytes(unread[start:end])
            unread = unread[end:].removeprefix(END.encode())
            yield fields, block


def _page_of(record_id: str) -> int:
    return int(record_id.split(":")[2])


def _read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with the size and digest of their payloads; segments follow their first record."""
    page: list = []
    digest = hashlib.sha1()

    def closed() -> list[tuple]:
        return [(*page[:2], page[4] or digest.hexdigest(), *page[2:4])] if page else []

    def rows() -> Iterator[list[tuple]]:
        nonlocal page, digest
        for fields, block in _records(text for batch in batches for text in batch["value"]):
            done = []
            if fields["WARC-Type"] == "continuation":
                page[1] += len(block)
            else:
                done = closed()
                head, _, block = block.partition(END.encode())
                revisit = fields["WARC-Type"] == "revisit"
                size = int(dict(_FIELD.findall(head.decode()))["Content-Length"]) if revisit else len(block)
                page = [
                    _page_of(fields["WARC-Record-ID"]), size, fields["WARC-Type"],
                    _page_of(fields["WARC-Refers-To"]) if revisit else None,
                    fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else None,
                ]
                digest = hashlib.sha1()
            digest.update(block)
            yield done
        yield closed()

    found: list[tuple] = []
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for row in rows():
        found += row
        if len(found) >= 5000:
            yield pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})
            found = []
    yield pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Each page of the archives that ``write_archives`` left in ``path``.

    Returns page_id, payload_bytes, payload_digest (SHA-1 of the payload as read, or
    for a revisit that of the record it refers to), record_type and refers_to.
    """
    texts = spark.read.schema("value string").option("lineSep", END + VERSION).text(path)
    return texts.mapInPandas(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages, written to archives in the session's shared folder and read back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path)
