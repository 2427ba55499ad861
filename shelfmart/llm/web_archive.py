"""Web pages as WARC records in ZIP archives, read back by byte ranges.

An archive holds the records, each compressed on its own, as a stored member
``archive/pages.warc.gz`` and their places as ``indexes/index.json``, one line a
record. A reader finds the members through the archive's central directory and
then reads single records without unpacking anything else.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.files import list_files, open_file, write_files

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.json"
ARCHIVE_BYTES = 16 << 20
REVISIT_BYTES = 1000
_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A response record, or a revisit of the record of page ``original`` without the payload."""
    revisit = original is not None
    body = b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
        "Content-Type": "text/html", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _archive(records: bytes, index: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, records)
        archive.writestr(INDEX, "".join(line + "\n" for line in index))
        archive.comment = b"\n"
    return out.getvalue()


def _pack(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, index = bytearray(), []
        for batch in batches:
            for page_id, url, payload, digest, original in batch.itertuples(index=False):
                known = None if pd.isna(original) else int(original)
                packed = gzip.compress(warc_record(page_id, url, payload.encode(), digest, known), 4, mtime=0)
                index.append(json.dumps({"page_id": page_id, "url": url, "offset": len(records), "length": len(packed)}))
                records += packed
                if len(records) >= size:
                    yield pd.DataFrame({"content": [_archive(bytes(records), index)]})
                    records, index = bytearray(), []
        if index:
            yield pd.DataFrame({"content": [_archive(bytes(records), index)]})

    return pack


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``(page_id, url, html)``; a null page is an empty one.

    Of equal payloads of at least 1000 bytes, the page with the largest id is
    stored and the others refer to it. Smaller payloads are always stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    known = rows.join(repeated, "digest", "left").withColumn(
        "original", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).cast("string"))  # a number beside nulls would be rounded
    packed = known.select("page_id", "url", "payload", "digest", "original").mapInPandas(_pack(archive_bytes), "content binary")
    write_files(packed, folder)


def _read(file: NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def zip_members(file: NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins, and its length.

    Reads the end of the archive, the central directory and the local headers
    only; sizes and places beyond 4 GB come from the ZIP64 fields.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no central directory: not a ZIP archive, or cut short")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == _LOCATOR64:
        record = _read(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != _END64:
            raise ValueError("broken ZIP64 directory")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = _read(file, start, length), 0, {}
    while at < len(directory):
        method, packed, full, n_name, n_extra, n_comment, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + n:]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", _read(file, place + 26, 4))
            members[name] = (place + 30 + local_name + local_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, page_id, url, offset, length)`` of every record in a folder of archives."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as file:
                    members = zip_members(file)
                    lines = _read(file, *members[INDEX]).decode().splitlines()
                rows = pd.DataFrame([json.loads(line) for line in lines], columns=["page_id", "url", "offset", "length"])
                rows["offset"] += members[RECORDS][0]
                rows.insert(0, "path", path)
                yield rows

    return list_files(spark, folder).mapInPandas(read, "path string, page_id long, url string, offset long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that rows of ``record_index`` point to, and nothing else.

    Gives ``page_id``, ``url``, ``payload`` (null for a revisit), the full
    payload's bytes and digest, the record type and the page referred to.
    """
    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if r.path != path:
                    path, file = r.path, open_file(r.path)
                fields, payload = parse_record(gzip.decompress(_read(file, r.offset, r.length)))
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of page {r.page_id} in {path} does not match its digest")
                rows.append((number(fields["WARC-Record-ID"]), r.url, None if revisit else payload,
                             int(fields["WARC-Payload-Length"]), digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
            out = pd.DataFrame([r[:-1] for r in rows], columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type"])
            yield out.assign(refers_to=pd.array([r[-1] for r in rows], dtype="Int64"))

    return index.mapInPandas(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")
