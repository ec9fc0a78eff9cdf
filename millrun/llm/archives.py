"""Text derivatives of web archives: metadata and plain-text records linked to their responses.

A response record (WARC 1.0 or 1.1, as bytes) yields two records that name it in
``WARC-Refers-To``: ``metadata`` with the source's headers and what was found in
the page, and ``conversion`` with the page's text.  Target, date and payload
digest are carried over, and every derived block has a digest of its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from millrun.llm.batches import columns, slices, stored
from millrun.llm.markup import blocks

VERSION = b"WARC/1.0"
START = b"WARC/1."  # of every version line read
RANGE_BITS = 26  # pieces and the records they belong to meet by ranges of 64 MB
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
DERIVED = columns(record_id=T.StringType(), record_type=T.StringType(), refers_to=T.StringType(),
                  target_uri=T.StringType(), date=T.StringType(), source_digest=T.StringType(),
                  block_digest=T.StringType(), content=T.StringType(), record=T.BinaryType())
PIECES = columns(file=T.StringType(), block=T.LongType(), at=T.LongType(), length=T.LongType(), full=T.LongType(),
                 record=T.BinaryType())


def digest(data: bytes) -> str:
    """The form archives use: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parts(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case, of repeated ones the first) and block of a record or HTTP message."""
    end = re.search(rb"\r?\n\r?\n", record)
    head, rest = (record[:end.start()], record[end.end():]) if end else (record, b"")
    fields: dict[str, str] = {}
    name = ""
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields.setdefault(name, value.strip())
    return fields, rest


def built(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A complete record from header fields and a block."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))] if v)
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


#: The size line before each chunk.
CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


def _unchunked(body: bytes) -> bytes:
    """The content of a chunked body, up to where it is cut off; a body stored without chunks stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        if not length:
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes, kind: str) -> bytes | None:
    """A compressed body, up to where it is cut off or damaged; None if nothing of it can be read.

    Servers mean either of two formats by ``deflate``.
    """
    for bits in (47,) if "gzip" in kind else (15, -15):
        reader, found = zlib.decompressobj(bits), []
        try:
            for at in range(0, len(body), 1 << 16):
                found.append(reader.decompress(body[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(found):
            return b"".join(found)
    return None


def payload(http: dict[str, str], body: bytes) -> bytes:
    """A response's content without its transfer and content encodings; empty if one is not known.

    Archives may keep the headers of encodings that they have removed.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for kind in reversed(http.get("content-encoding", "").lower().replace(",", " ").split()):
        if kind in ("gzip", "x-gzip", "deflate"):
            found = _inflated(body, kind)
            body = found if found is not None else b"" if body[:2] == b"\x1f\x8b" else body
        elif kind != "identity" and not body[:256].lstrip()[:1] == b"<":
            return b""
    return body


def payload_text(http: dict[str, str], body: bytes) -> str:
    """The text of a response body: HTML as its text blocks, other text as it is, everything else as nothing."""
    kind = http.get("content-type", "text/html")
    body = payload(http, body)
    named = CHARSET.search(kind.encode()) or CHARSET.search(body[:1024])
    try:
        text = body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" in kind or "xml" in kind:
        return "\n".join(b.text for b in blocks(text))
    return text if kind.startswith("text/") else ""


def derived(record: bytes) -> list[tuple]:
    """The metadata and conversion rows of a response; none for records of another type."""
    fields, block = parts(record)
    if fields.get("warc-type", "").lower() != "response":
        return []
    size = fields.get("content-length", "")
    block = block[:int(size)] if size.isdigit() else block
    http, body = parts(block)
    source = fields.get("warc-record-id", "")
    payload = fields.get("warc-payload-digest") or digest(body)
    text = payload_text(http, body)
    notes = [*((f"source-{k}", v) for k, v in fields.items()), *((f"http-{k}", v) for k, v in http.items()),
             ("text-characters", str(len(text)))]
    rows = []
    for kind, mime, content in (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes)),
                                ("conversion", "text/plain", text)):
        data = content.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {payload}')}>"
        target, date = fields.get("warc-target-uri", ""), fields.get("warc-date", "")
        own = digest(data)
        whole = built([("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", source),
                       ("WARC-Target-URI", target), ("WARC-Date", date), ("WARC-Payload-Digest", payload),
                       ("WARC-Block-Digest", own), ("Content-Type", mime)], data)
        rows.append((name, kind, source, target, date, payload, own, content, whole))
    return rows


def derivatives(records: DataFrame, keep=()) -> DataFrame:
    """Derived records of every response in ``records`` (column ``record``, one whole record each).

    Returns two rows per response with the ``keep`` columns, identifiers,
    digests, ``content`` (the block as text) and ``record`` (the whole record,
    ready to be written).  ``keep`` columns with one of these names are replaced.  Null or
    malformed records and those of other types give no row; missing header
    fields are empty.  Record ids follow from the source, so reruns agree.
    """
    carried = [c for c in dict.fromkeys(keep) if c not in DERIVED.names]
    frame = records.select(*carried, "record")
    schema = T.StructType([*(f for f in frame.schema if f.name in carried), *DERIVED])
    kinds = to_arrow_schema(DERIVED)

    def run(batches):
        for batch in slices(batches, "record"):
            found = [(k, row) for k, x in enumerate(batch.column("record")) if x.is_valid for row in derived(x.as_py())]
            at = pa.array([k for k, _ in found], pa.int64())
            values = list(zip(*(row for _, row in found))) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in carried), *(pa.array(v, k.type) for v, k in zip(values, kinds))],
                [*carried, *kinds.names])

    return frame.mapInArrow(run, schema)


def _cut(batches):
    """Pieces of files cut before version lines: place, length and the length that the piece's header gives its record."""
    here, at = None, 0
    for batch in slices(batches, "line"):
        rows = []
        for file, block, line in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "line"))):
            if (file, block) != here:
                here, at = (file, block), 0
            piece = line if at == block == 0 else START + line  # a file's first line has no cut before it
            fields, rest = parts(piece)
            size = fields.get("content-length", "")
            full = len(piece) - len(rest) + int(size) + 4 if size.isdecimal() and len(size) < 16 else 0
            rows.append((file, block, at, len(piece) + 2, full, piece))
            at += len(piece) + 2
        yield pa.RecordBatch.from_arrays([pa.array(v, k.type) for v, k in zip(zip(*rows), to_arrow_schema(PIECES))],
                                         PIECES.names)


def _outermost(spans: pa.Table) -> pa.Table:
    """Of one file's spans those that do not begin inside an earlier one: the others are quoted in a block."""
    spans = spans.sort_by("head")
    kept, end = [], 0
    for k, (head, full) in enumerate(zip(spans["head"].to_pylist(), spans["full"].to_pylist())):
        if head >= end:
            kept.append(k)
            end = head + full - 4
    return spans.take(pa.array(kept, pa.int64()))


def _quoting(pieces: DataFrame) -> DataFrame:
    """Pieces (``file``, ``block``, ``at``) of records cut inside their block, with the record's ``head`` and ``full`` length.

    A record is put together if its length leads to another record or to the
    end of the file.  Otherwise the length is wrong, and the cut stays.
    """
    file = Window.partitionBy("file")
    splits = pieces.groupBy("file", "block").agg(F.sum("length").alias("_sum")).select(
        "file", "block", (F.sum("_sum").over(file.orderBy("block")) - F.col("_sum")).alias("_base"),
        F.sum("_sum").over(file).alias("_end"))
    starts = pieces.drop("record").join(splits, ["file", "block"]).withColumn("start", F.col("_base") + F.col("at"))
    ends = starts.select("file", F.col("start").alias("_next")).union(splits.select("file", F.col("_end") - 2))
    after = F.col("start") + F.col("full")
    spans = (
        starts.where("length + 2 < full")
        .select("file", F.col("start").alias("head"), "full", F.explode(F.array(after - 4, after - 2, after)).alias("_next"))
        .join(ends, ["file", "_next"], "left_semi").select("file", "head", "full")
        .groupBy("file").applyInArrow(_outermost, "file string, head long, full long")
    )
    near = spans.withColumn("_range", F.explode(F.sequence(
        F.shiftright("head", RANGE_BITS), F.shiftright(F.col("head") + F.col("full"), RANGE_BITS))))
    return (
        starts.withColumn("_range", F.shiftright("start", RANGE_BITS)).drop("full").join(near, ["file", "_range"])
        .where((F.col("start") >= F.col("head")) & (F.col("start") < F.col("head") + F.col("full") - 4))
        .select("file", "block", "at", "start", "head", "full")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files (1.0 and 1.1) as rows with ``record``; gzip is read as it is.

    Uncompressed files are split across tasks.  Files are cut before every
    version line and the pieces stored; a block that contains such lines is then
    put together again from its pieces, up to its ``Content-Length``.
    """
    lines = spark.read.option("lineSep", "\r\n" + START.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"))
    pieces = stored(lines.mapInArrow(_cut, PIECES), "archive-pieces")
    quoting = stored(_quoting(pieces), "archive-quoting")
    place = ["file", "block", "at"]
    joined = (
        pieces.drop("full").join(quoting, place).groupBy("file", "head", "full")
        .agg(F.array_sort(F.collect_list(F.struct("start", F.col("record").cast("string").alias("piece")))).alias("_all"))
        .select("full", F.array_join("_all.piece", "\r\n").cast("binary").alias("record"))
    )
    every = pieces.join(quoting, place, "left_anti").select("full", "record").union(joined)
    # The cut took the line end before the next version line.
    ended = F.when(F.octet_length("record") + 2 == F.col("full"), F.concat("record", F.lit(b"\r\n"))).otherwise(F.col("record"))
    return every.where(F.startswith("record", F.lit(START))).select(ended.alias("record"))


def response_record(url: Column, html: Column, date: str) -> Column:
    """A response record, as text, for a page fetched at ``date`` (ISO 8601)."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.coalesce(html, F.lit("")))
    name = F.md5(F.concat_ws("\n", url, html))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"),
        F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")), F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: application/http; msgtype=response"
                                          "\r\nContent-Length: "),
        F.octet_length(http).cast("string"), F.lit("\r\n\r\n"), http, F.lit("\r\n\r\n"))
