"""Writes tables of web pages as WARC archives, sorted, sharded and deduplicated, and reads them back.

The same rows always give the same files, however Spark schedules the work. Shards are ranges of keys, cut where the
payloads before them add up to a given size; in a shard, records are sorted by key, and a new file starts when the
compressed size reaches its limit. All headers and digests are made from the rows.

Each task writes under temporary names of its own, so attempts that fail or run twice cannot disturb each other. The
names that count are those of the manifest, which Spark commits as a whole; then the files get their final names. Files
are opened with `pyarrow.fs`, which reaches local disks, HDFS and object stores by their addresses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 128 << 20
FILE_BYTES = 64 << 20
KEY_RANGES = 4096  # the keys between the smallest and the largest are counted in so many ranges of equal width

_MANIFEST = "shard int, number int, temporary string, name string, records long, bytes long"
_RECORDS = (
    "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file string"
)


def _address(folder: str) -> str:
    """`folder` with a scheme, as `pyarrow.fs` asks for it."""
    return f"file://{folder}" if folder.startswith("/") else folder


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None).encode()


def _record(key: int | None, url: str | None, payload: str | None, refers_to: int | None, date: str) -> bytes:
    """One record, compressed as a gzip member of its own, so that readers can start at any record."""
    data = (payload or "").encode()
    http = b"HTTP/1.1 200 OK\r\n" + _header(("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", len(data)))
    block = http + b"\r\n" + (data if refers_to is None else b"")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = b"WARC/1.1\r\n" + _header(
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:x-page:{'' if key is None else key}>"),
        ("WARC-Target-URI", None if url is None else "".join(url.split())),
        ("WARC-Date", date),
        ("WARC-Profile", None if refers_to is None else profile),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:x-page:{refers_to}>"),
        ("WARC-Payload-Digest", f"sha1:{_digest(data)}"),
        ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    )
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip stream whose header holds no time
    return packer.compress(header + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For all but the largest key of each group of equal payloads: key, sha1, and that largest key as refers_to."""
    slim = pages.select("key", "sha1", F.octet_length("payload").alias("size"))
    groups = slim.groupBy("sha1", "size").agg(F.max("key").alias("refers_to"), F.min("key").alias("least"))
    groups = groups.where((F.col("least") < F.col("refers_to")) & (F.col("size") >= min_revisit_bytes))
    revisits = slim.join(groups, ["sha1", "size"]).where(F.col("key") < F.col("refers_to"))
    return revisits.select("key", "sha1", "refers_to").distinct()


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """The shard of a key, so that shards are ranges of keys with about `shard_bytes` of payload; how many there are."""
    size = F.octet_length("payload") + 500
    least, most = pages.agg(F.min("key"), F.max("key")).first()
    if least is None:
        return F.lit(0), 1
    width = (most - least) // KEY_RANGES + 1
    place = F.coalesce(F.floor((F.col("key") - least) / width).cast("int"), F.lit(0))
    sizes = dict(pages.groupBy(place.alias("range")).agg(F.sum(size)).collect())
    shards, done = [], 0
    for i in range(max(sizes) + 1):
        shards.append(done // shard_bytes)
        done += sizes.get(i, 0)
    numbers = {shard: i for i, shard in enumerate(dict.fromkeys(shards))}
    shard_of = F.array(*[F.lit(numbers[shard]) for shard in shards])
    return F.element_at(shard_of, place + 1), len(numbers)


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row of `pages` under `folder`, which must be new or empty, and return the manifest.

    Of rows with equal payloads of at least `min_revisit_bytes`, the one with the largest key becomes a response and the
    others revisits, which hold headers only and name it. Keys are whole numbers; rows with equal keys are all written,
    and a null key comes first. A null payload counts as empty, and a null url is left out. Other columns are not read.
    """
    spark = pages.sparkSession
    target = _address(folder).rstrip("/")
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")
    )
    rows = rows.withColumn("sha1", F.sha1("payload"))
    shard, shards = _shards(rows, shard_bytes)
    # A revisit's original travels as a row of its own that sorts before the page, so that pages are shuffled only once.
    rows = rows.unionByName(_revisits(rows, min_revisit_bytes), allowMissingColumns=True).withColumn("shard", shard)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(target)
        attempt, out, done, current = uuid.uuid4().hex, None, [], None
        revisited = None, None, None
        store.create_dir(f"{root}/temporary")
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.refers_to is not None:
                    revisited = row.key, row.sha1, int(row.refers_to)
                    continue
                refers_to = revisited[2] if revisited[:2] == (row.key, row.sha1) else None
                if out is None or row.shard != current["shard"] or current["bytes"] >= file_bytes:
                    number = current["number"] + 1 if current and row.shard == current["shard"] else 0
                    name = f"{row.shard:06d}-{number:04d}.warc.gz"
                    if out:
                        out.close()
                    current = {"shard": row.shard, "number": number, "temporary": f"temporary/{attempt}-{name}"}
                    current |= {"name": f"archives/{name}", "records": 0, "bytes": 0}
                    done.append(current)
                    out = store.open_output_stream(f"{root}/{current['temporary']}", compression=None)
                record = _record(None if row.key is None else int(row.key), row.url, row.payload, refers_to, date)
                out.write(record)
                current["records"] += 1
                current["bytes"] += len(record)
        if out:
            out.close()
        yield pd.DataFrame(done, columns=["shard", "number", "temporary", "name", "records", "bytes"])

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(f"{root}/archives")
        for batch in batches:
            for row in batch.itertuples():
                if store.get_file_info(f"{root}/{row.temporary}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row.temporary}", f"{root}/{row.name}")  # else an earlier attempt moved it
            yield batch

    order = ["shard", "key", "sha1", F.col("refers_to").desc_nulls_last(), "url"]
    sorted_rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions(*order)
    whole = [F.col(name).cast("string").alias(name) for name in ("key", "refers_to")]  # pandas has no null integers
    columns = sorted_rows.select("shard", "url", "payload", "sha1", *whole)
    columns.mapInPandas(write, _MANIFEST).write.parquet(f"{target}/written")
    written = spark.read.schema(_MANIFEST).parquet(f"{target}/written")
    written.mapInPandas(rename, _MANIFEST).write.parquet(f"{target}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{target}/manifest")


def _records(stream) -> Iterator[dict]:
    """The records of one archive. A record whose digests do not fit its content raises an error."""
    archive = gzip.GzipFile(fileobj=stream)
    while line := archive.readline():
        if line == b"\r\n":
            continue
        fields = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = archive.read(int(fields["Content-Length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        whole = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:x-page:") : -1]) else None
        is_response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http.rpartition(b"Content-Length:")[2])
        if f"sha1:{_digest(block)}" != fields["WARC-Block-Digest"] or is_response and (_digest(payload), len(payload)) != (digest, size):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield {
            "key": whole("WARC-Record-ID"),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": whole("WARC-Refers-To"),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that `write_archives` committed to `folder`.

    Columns: key, url, record_type, refers_to (a key), payload_bytes and payload_digest of the whole payload, payload
    (null for revisits) and file. Each file is read by one task, in parts.
    """
    target = _address(folder).rstrip("/")
    names = [name.split(":")[0] for name in _RECORDS.split(", ")]
    columns = [name.split()[0] for name in names]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name in batch["name"]:
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _records(stream):
                        rows.append(record | {"file": name})
                        size += len(record["payload"] or b"")
                        if size > 4 << 20 or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"key": "Int64", "refers_to": "Int64"})
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"key": "Int64", "refers_to": "Int64"})

    manifest = spark.read.schema(_MANIFEST).parquet(f"{target}/manifest").select("name")
    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, _RECORDS)
