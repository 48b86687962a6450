"""Web archives (WARC) with a two-level index of their captures.

Records are written as gzip members, so each can be read alone.  The index holds one line per capture, sorted by a
key that starts with the reversed host; lines lie in compressed blocks, with a small directory of each index file's
blocks.  A lookup finds its index files, then its blocks, by binary search, and reads byte ranges only.

Files go through ``pyarrow.fs``, so the folder can be in any store that it opens and that all executors share.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import prepare

#: Captures in a block of the index.
BLOCK_LINES = 1000
#: Shorter payloads are stored each time.
LEAST_SHARED = 100
#: Upper half of the record ids; the lower half is the page's id.
ID_SPACE = 0x6C65646765726C69 << 64
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def capture_key(url: Column) -> Column:
    """The URL with its host reversed, as in ``com,example,blog)/path``; null and host-less URLs keep their text."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.when(host == "", url).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's payload and record type: the smallest id of equal payloads is the response that others revisit.

    Payloads under ``LEAST_SHARED`` bytes are all responses.  A null payload is empty.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    shared = (
        rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    return rows.join(shared, "payload_digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).select(
        capture_key(F.col("url")).alias("key"), "page_id", "url", "payload", "payload_digest", "refers_to"
    )


def record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=ID_SPACE | page % (1 << 64))}>"


def page_of(record: str) -> int:
    low = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int % (1 << 64)
    return low - (1 << 64) * (low >> 63)


def record_bytes(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the length of the payload that it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from a record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%(\d[0-9A-F])", lambda m: chr(int(m[1], 16)) if int(m[1], 16) <= 0x20 or m[1] == "25" else m[0], url)
    refers = fields.get("WARC-Refers-To")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page_of(fields["WARC-Record-ID"]), url, fields["WARC-Type"], refers and page_of(refers), fields["WARC-Payload-Digest"].removeprefix("sha256:"), size, payload


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archive(pages: DataFrame, folder: str, **columns: str) -> None:
    """Write a record per row of ``pages`` below ``folder``, a new folder in a shared store, and index them.

    A task that is run again writes files of its own; the index names those of the successful run only.
    """
    spark = prepare(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = open_store(folder)
    for part in ("records", "index"):
        store.create_dir(f"{path}/{part}")

    def write_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, at = f"records/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for r in batch.itertuples(index=False):
                    data = gzip.compress(record_bytes(r.page_id, r.url, r.payload, r.payload_digest, None if pd.isna(r.refers_to) else int(r.refers_to), date), 2, mtime=0)
                    out.write(data)
                    places.append((r.key, r.page_id, name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(places, columns=["key", "page_id", "file", "offset", "length"])

    plan_records(pages, **columns).mapInPandas(write_records, CAPTURE).write.parquet(f"{folder}/captures")

    def write_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, at, lines, blocks = f"index/{uuid.uuid4().hex}", 0, [], []

        def flush(count: int) -> None:
            nonlocal at, lines
            block, lines = lines[:count], lines[count:]
            data = zlib.compress("\n".join(json.dumps(x) for x in block).encode(), 6)
            out.write(data)
            blocks.append((block[0][0], block[-1][0], at, len(data)))
            at += len(data)

        with store.open_output_stream(f"{path}/{name}.blocks", compression=None) as out:
            for batch in batches:
                lines += batch.values.tolist()
                while len(lines) >= BLOCK_LINES:
                    flush(BLOCK_LINES)
            if lines:
                flush(len(lines))
        if blocks:
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps(blocks).encode())
            yield pd.DataFrame([(blocks[0][0], blocks[-1][1], name)], columns=["first", "last", "file"])

    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    captures.mapInPandas(write_index, "first string, last string, file string").write.parquet(f"{folder}/index_files")


def find_captures(spark: SparkSession, folder: str, keys: DataFrame, key: str = "key") -> DataFrame:
    """The captures (``CAPTURE``) of each distinct key in a column of ``keys``; unknown keys give no row.

    Reads one row per index file to the driver; the directories of blocks stay with the tasks that search them.
    """
    files = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/index_files").select("first", "last", "file").collect())
    firsts, lasts, names = [[f[i] for f in files] for i in range(3)]

    @F.pandas_udf("array<string>")
    def holding(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: names[bisect_left(lasts, k) : bisect_right(firsts, k)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name = directory = source = held = None
        for batch in batches:
            found = []
            for file, wanted in batch.itertuples(index=False):
                if file != name:
                    name, held = file, (None, [])
                    with store.open_input_stream(f"{path}/{name}.directory", compression=None) as f:
                        directory = json.loads(f.read())
                    begins, ends = [b[0] for b in directory], [b[1] for b in directory]
                    source = store.open_input_file(f"{path}/{name}.blocks")
                for b in range(bisect_left(ends, wanted), bisect_right(begins, wanted)):
                    if held[0] != b:
                        data = source.read_at(directory[b][3], directory[b][2])
                        held = b, [json.loads(x) for x in zlib.decompress(data).decode().split("\n")]
                    lines = held[1]
                    found += lines[bisect_left(lines, wanted, key=lambda x: x[0]) : bisect_right(lines, wanted, key=lambda x: x[0])]
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"])

    wanted = keys.select(F.col(key).alias("key")).filter("key is not null").distinct().select(F.explode(holding("key")).alias("file"), "key")
    return wanted.repartition("file").sortWithinPartitions("file", "key").mapInPandas(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records (``RECORD``) of captures by byte range, each archive file in order."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name = source = None
        for batch in batches:
            for part in np.array_split(batch, max(1, int(batch["length"].sum() >> 23))):
                out = []
                for file, offset, length in part.itertuples(index=False):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    out.append(parse_record(gzip.decompress(source.read_at(length, offset))))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORD.split(", ")]).astype({"refers_to": "Int64"})

    return captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)
