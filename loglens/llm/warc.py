"""Web archives (WARC): writing pages as records, and reading damaged archives.

An archive is a run of gzip members, one a record, or of plain records.  The
reader checks every record.  Where a check fails it looks for the next member or
version line that holds a valid record, goes on from there, and reports the bytes
in between as a gap.  Within a member the same holds for each of its records.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import job_dir
from loglens.tables import read_table

VERSION = b"WARC/1.1\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: An empty gzip member stands between two records in a file, as the text writer
#: wants a separator; readers pass over it.
_BETWEEN = gzip.compress(b"", mtime=0)
#: Records a file at most: a file is read in one task.
RECORDS_A_FILE = 5000


def record(kind: str, page: int | str, url: str | None, payload: bytes, digest: str, size: int,
           refers: int | str | None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzip member with a record; a revisit leaves its payload out."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else None),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", size),
              ("WARC-Refers-To", None if refers is None else f"<urn:page:{refers}>"),
              ("Content-Type", "text/html"), ("Content-Length", len(payload))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None).encode()
    return gzip.compress(VERSION + head + b"\r\n" + payload + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``page_id, url, html`` as archives of gzip members in folder ``path``.

    Of pages with equal html (null: empty) the one with the largest id is written
    in full, the others as revisits that refer to it.  Only hashes are compared
    across pages, so a payload that many pages share doesn't crowd one task.
    Repeated rows get a record each.  A page without an id is written in full, under
    an empty one.  ``date`` is when the pages were fetched, by default now.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).withColumn(
        "sha1", F.sha1("html"))
    hashed = pages.select("page_id", "sha1")
    shared = hashed.groupBy("sha1").agg(F.max("page_id").alias("refers"), F.count("*").alias("n")).where("n > 1")
    revisits = hashed.join(shared.drop("n"), "sha1").where("page_id < refers").distinct()

    def members(batches):
        for pdf in batches:
            out = []
            for page, url, html, sha1, refers in zip(*(pdf[c] for c in ("page_id", "url", "html", "sha1", "refers"))):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                out.append(record("response", page, url, html, digest, len(html), None, stamp) if refers is None
                           else record("revisit", page, url, b"", digest, len(html), refers, stamp))
            yield pd.DataFrame({"member": out})

    # ids as text: a column of numbers with nulls would lose digits in pandas
    (pages.join(revisits, ["page_id", "sha1"], "left")
     .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", "sha1",
             F.col("refers").cast("string").alias("refers"))
     .mapInPandas(members, "member binary")
     .select(F.col("member").cast("string")).write.option("maxRecordsPerFile", RECORDS_A_FILE)
     .option("encoding", "ISO-8859-1").option("lineSep", _BETWEEN.decode("latin-1")).text(path))


def _member(data: memoryview, at: int, step: int = 1 << 16) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``at``.  If it is damaged, the content up
    to there and None."""
    d, out = zlib.decompressobj(31), []
    while not d.eof and at < len(data):
        before = d.copy()
        try:
            out.append(d.decompress(data[at:at + step]))
        except zlib.error:
            if step == 1:
                return b"".join(out), None
            d, step = before, max(1, step >> 4)
            continue
        at += step
    return b"".join(out), min(at, len(data)) - len(d.unused_data) if d.eof else None


def _digest_fits(digest: str, data: bytes) -> bool | None:
    """Whether ``data`` has the digest (``sha1:...``, in base 32 or 16); None if that
    can't be told."""
    name, _, value = digest.partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return None
    own = hashlib.new(name.lower(), data).digest()
    return value.rstrip("=").upper() in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def _unchunked(body: bytes) -> bytes | None:
    """The content of a body that was sent in chunks; None if it isn't one."""
    out, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(out)
        out.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
    return None


def _record(data: bytes, at: int, sure: bool = False) -> tuple[dict[str, str], bytes, int] | None:
    """Fields, payload and end of the record at ``at``; None if a check fails.

    The payload of an HTTP response is its body, without headers and chunk sizes.  The
    digest may be that of the body as it was sent.  With ``sure``, a record that has no
    digest to check fails as well."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]):
        return None
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        return None
    end = head + 4 + int(size)
    block = payload = data[head + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    forms = [block]
    if fields.get("content-type", "").lower().startswith("application/http"):
        headers, _, payload = block.partition(b"\r\n\r\n")
        forms = [payload]
        if re.search(rb"(?im)^transfer-encoding:.*chunked", headers) and (plain := _unchunked(payload)) is not None:
            payload = plain
            forms.append(plain)
    checks = [_digest_fits(fields["warc-block-digest"], block)] if "warc-block-digest" in fields else []
    if "warc-payload-digest" in fields and fields.get("warc-type") != "revisit":
        fits = [_digest_fits(fields["warc-payload-digest"], x) for x in forms]
        checks.append(True if True in fits else fits[0])
    if False in checks or sure and True not in checks:
        return None
    return fields, payload, end + 4


def _records(data: bytes, sure: bool = False) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """As ``salvage``, for records that are not compressed."""
    at, gap = 0, None
    while at < len(data):
        one = _record(data, at, sure)
        if one is None:
            gap = at if gap is None else gap
            after = _VERSION.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if gap is not None:
            yield gap, at, None, b""
            gap = None
        yield at, one[2], one[0], one[1]
        at = one[2]
    if gap is not None:
        yield gap, at, None, b""


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """``start, end, fields, payload`` of every valid record of an archive, and of
    every gap between them, which has no fields.

    Records in a gzip member have the bounds of the member, and so have gaps between
    them.  A member that can't be read to its end still gives the records before the
    damage if their digests fit, but for one that nothing follows, as the member's own
    check was for that one; the gap then begins with that member."""
    at, gap, view = 0, None, memoryview(data)
    while at < len(data):
        found, end = [], None
        if data[at:at + 3] == b"\x1f\x8b\x08":
            content, end = _member(view, at)
            found = [(fields, payload) for _, stop, fields, payload in _records(content, sure=end is None)
                     if end is not None or stop < len(content)]
            if not any(fields for fields, _ in found) and content:
                end = None
        elif one := _record(data, at):
            found, end = [one[:2]], one[2]
        if end is None:
            gap = at if gap is None else gap
            after = _START.search(data, at + 1)
            after = after.start() if after else len(data)
            yield from ((at, after, *one) for one in found if one[0])
            at = after
            continue
        if gap is not None:
            yield gap, at, None, b""
            gap = None
        yield from ((at, end, *one) for one in found)
        at = end
    if gap is not None:
        yield gap, at, None, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every valid record of the archives in a folder, and every gap.

    Returns ``archive, start, end, fields, payload``.  ``fields`` maps the names in
    lower case to values; it is null for a gap, whose bytes no valid record holds.
    Without ``payloads`` that column is null.  Each file is held whole by one task.
    An empty file gives no rows.
    """

    def read(batches):
        for pdf in batches:
            for name, data in zip(pdf["path"], pdf["content"]):
                rows, held = [], 0
                for start, end, fields, payload in salvage(bytes(data)):
                    rows.append((name, start, end, fields, payload if payloads and fields is not None else None))
                    held += len(payload) * payloads + 500
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=["archive", "start", "end", "fields", "payload"])
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["archive", "start", "end", "fields", "payload"])

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInPandas(read, "archive string, start long, end long, fields map<string,string>, payload binary"))


def archived_pages(archives: DataFrame) -> DataFrame:
    """The pages in what ``read_archives`` returned: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.  Gaps are left out."""
    field = lambda name: F.col("fields")[name]
    page = lambda name: F.regexp_extract(field(name), "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return archives.where("fields is not null").select(
        page("warc-record-id").alias("page_id"), field("warc-payload-length").cast("long").alias("payload_bytes"),
        F.substring_index(field("warc-payload-digest"), ":", -1).alias("payload_digest"),
        field("warc-type").alias("record_type"), page("warc-refers-to").alias("refers_to"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages table in the shared work folder and list what the archives hold."""
    path = job_dir(spark, "page_archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return archived_pages(read_archives(spark, path, payloads=False))
