"""WARC archives: a range-sorted, sharded writer with verified read-back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens import config

LEAST_REVISIT = 100
ROLL_BYTES = 64_000_000
DATE = "1970-01-01T00:00:00Z"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
MANIFEST = "file string, records long, bytes long, sha256 string"


def _record(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding one record; equal input gives equal bytes."""
    revisit = refers_to is not None
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    name = lambda k: f"<urn:uuid:{uuid.UUID(hashlib.sha256(f'{k}:{digest}'.encode()).hexdigest()[:32])}>"
    target = " ".join((url or "about:blank").split())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(key)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Record-Key: {key}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {name(refers_to)}", f"Refers-To-Key: {refers_to}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Writes one record per row of `page_id`, `url`, `html` and returns the manifest.

    Rows are sorted by page_id; a file ends once its compressed size reaches `roll_bytes`.
    Of equal payloads of 100 bytes or more, the smallest page_id is the response and the
    others revisit it (of equal rows, all but one). A null html is an empty payload. Each
    file is written under a temporary name, then renamed; only files in the manifest count,
    so those of lost tasks are ignored. `folder` must be one that all executors share.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    light = rows.where(F.length("payload") >= LEAST_REVISIT).select("page_id", "digest")
    first = light.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marks = light.distinct().join(first, "digest").select("page_id", F.lit(None).cast("string").alias("url"),
                                               F.lit(None).cast("binary").alias("payload"), "digest", "first")
    both = rows.withColumn("first", F.lit(None).cast("long")).unionByName(marks)
    # Marks are small and sort before the pages they belong to, so pages are shuffled once.
    ordered = both.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("first").isNull(), "digest", "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, state = [], {}
        at, marked, done = None, {}, set()

        def close() -> None:
            state["stream"].close()
            name = f"{root}/{state['first']:020d}-{state['sum'].hexdigest()[:16]}.warc.gz"
            store.move(state["temporary"], name)
            out.append((name, state["records"], state["bytes"], state["sum"].hexdigest()))
            state.clear()

        for b in batches:
            for key, url, payload, digest, first in zip(*(b[c] for c in b.columns), strict=True):
                if key != at:
                    at, marked, done = key, {}, set()
                if payload is None:
                    marked[digest] = int(first)
                    continue
                refers_to = marked.get(digest)
                if refers_to == key and digest not in done:
                    refers_to = None
                done.add(digest)
                if not state:
                    temporary = f"{root}/tmp-{uuid.uuid4().hex}"
                    state.update(temporary=temporary, stream=store.open_output_stream(temporary, compression=None), first=key, records=0,
                                 bytes=0, sum=hashlib.sha256())
                record = _record(int(key), url, bytes(payload), digest, refers_to, date)
                state["stream"].write(record)
                state["sum"].update(record)
                state["records"] += 1
                state["bytes"] += len(record)
                if state["bytes"] >= roll_bytes:
                    close()
        if state:
            close()
        yield pd.DataFrame(out, columns=["file", "records", "bytes", "sha256"])

    manifest = f"{folder}/manifest"
    ordered.mapInPandas(run, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files. Response digests are recomputed and must match."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = arrow_fs.FileSystem.from_uri(folder)
        for b in batches:
            for path in b["file"]:
                rows = []
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while stream.readline():
                        head = dict(iter(lambda: tuple(stream.readline().decode().rstrip("\r\n").split(": ", 1)), ("",)))
                        block = stream.read(int(head["Content-Length"]))
                        stream.read(4)
                        http, payload = block.split(b"\r\n\r\n", 1)
                        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        kind = head["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: payload of record {head['Record-Key']} is damaged")
                        size = int(http.rsplit(b": ", 1)[1])
                        to = head.get("Refers-To-Key")
                        rows.append((int(head["Record-Key"]), size, digest, kind, None if to is None else int(to)))
                found = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield found.astype({"refers_to": "Int64"})

    return manifest.select("file").repartition("file") \
        .mapInPandas(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark, data_dir: str) -> DataFrame:
    """Archives every page in a new folder, then reads the archives back."""
    folder = f"{config.checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read(write(pages, folder), folder)
