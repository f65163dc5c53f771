"""Web archives: write pages as WARC records and read archives back safely."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EOL = "\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_LINK = re.compile(rb"<urn:page:(-?\d+)>")

RECORD_COLUMNS = (
    "page_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, payload_digest string, intact boolean"
)
_CANDIDATE_COLUMNS = f"path string, position bigint, successor bigint, {RECORD_COLUMNS}"


def base32_sha1(value: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary or UTF-8 text column."""
    digest = F.sha1(value)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines and the blank line after them; a null value leaves its line out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(_EOL)) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines], F.lit(_EOL))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` (page_id, url, html) to new gzip files in ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the smallest page_id is a ``response``; the others are ``revisit`` records that name it
    and carry no payload.  Null html is an empty payload, and a null url leaves its header
    line out.  Rows that repeat a page_id and its payload are treated alike.  Other columns
    are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    first = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(first, "digest", "left")
    again = (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") > F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes"))))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    page_link = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", page_link("page_id")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        ("WARC-Date", captured_at),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, page_link("first_id"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block)),
    )
    record = F.concat(F.lit(f"WARC/1.1{_EOL}"), header, block)
    # Two line ends close a record.
    rows.select(record).write.option("lineSep", 2 * _EOL).option("compression", "gzip").option("maxRecordsPerFile", 20000).text(path)


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in header.split(b"\r\n")[1:])}


def _number(value: bytes | None) -> int | None:
    return int(value) if value and value.isdigit() else None


def _linked(value: bytes | None) -> int | None:
    found = _LINK.fullmatch(value or b"")
    return int(found[1]) if found else None


def _candidates(path: str, data: bytes) -> Iterator[tuple]:
    """A row for each place that looks like a record, with the place where the next must begin."""
    for magic in _MAGIC.finditer(data):
        end = data.find(b"\r\n\r\n", magic.start())
        fields = _fields(data[magic.start() : end]) if end >= 0 else {}
        length = _number(fields.get(b"content-length"))
        if length is None:
            continue
        block = data[end + 4 : end + 4 + length]
        head, _, payload = block.partition(b"\r\n\r\n")
        kind = fields.get(b"warc-type", b"").decode(errors="replace")
        size = _number(_fields(head).get(b"content-length"))
        named = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode(errors="replace")
        held = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else named
        yield (
            path,
            magic.start(),
            end + 4 + length + 4,
            _linked(fields.get(b"warc-record-id")),
            kind,
            _linked(fields.get(b"warc-refers-to")),
            fields[b"warc-target-uri"].decode(errors="replace") if b"warc-target-uri" in fields else None,
            len(payload) if kind == "response" else size,
            held,
            held == named and len(block) == length and (kind != "response" or size in (None, len(payload))),
        )


def reachable(position: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which records lie on the chain that starts at byte 0, by pointer jumping.

    Each round doubles the length of all jumps, so a chain of n records takes log2(n)
    rounds.  ``position`` ascends; a successor that is no candidate ends the chain.
    """
    n = len(position)
    jump = np.append(np.searchsorted(position, successor), n)
    jump[:-1][np.append(position, -1)[jump[:-1]] != successor] = n
    found = np.zeros(n + 1, dtype=bool)
    found[0] = n > 0 and position[0] == 0
    while True:
        more = found.copy()
        more[jump[np.flatnonzero(found)]] = True
        more[n] = False
        if (more == found).all():
            return found[:n]
        found, jump = more, jump[jump]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip or plain WARC files in ``path``, one row each.

    Payloads may hold text that looks like a record.  So tasks list every candidate with
    the byte where its successor must begin, and a record counts only if the chain from the
    start of its file reaches it.  ``payload_bytes`` and ``payload_digest`` describe the full
    payload, for revisits as their headers state it; ``intact`` is false where length or
    digest differ from the header.  Each file is decompressed in one task, so archives
    should be rolled at some hundred MB.  Empty files give no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CANDIDATE_COLUMNS.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    parts = []
                    while data:
                        member = zlib.decompressobj(31)
                        parts.append(member.decompress(data))
                        data = member.unused_data
                    data = b"".join(parts)
                if rows := list(_candidates(file.as_py(), data)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), _TYPES)], names=names)

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        kept = reachable(table["position"].to_numpy(), table["successor"].to_numpy())
        return table.filter(pa.array(kept)).drop_columns(["path", "position", "successor"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(find, _CANDIDATE_COLUMNS).groupBy("path").applyInArrow(chain, RECORD_COLUMNS)


_TYPES = [{"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]] for c in _CANDIDATE_COLUMNS.split(", ")]
