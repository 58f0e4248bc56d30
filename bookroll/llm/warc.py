"""Web archives: writes captures as WARC records and reads transactions back.

A capture is written as three records: the request, the response (or a revisit
record that points to an equal earlier payload) and a metadata record. Request
and metadata name the response they belong to in ``WARC-Concurrent-To``; reading
joins them through it into one nested row per capture.

Archives are gzip files that Spark writes and commits. Reading streams them:
records are split at the marks between them and put together again where a
payload holds such a mark itself, by the length in the record's header.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.session import checkpoint_root, fresh_folder, remove_folder

#: Smaller payloads are always written out, also if they repeat.
REVISIT_BYTES = 100
BREAK = "\r\n"
BETWEEN = "\r\n\r\nWARC/"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ["response", "revisit", "resource"]
RECORD = (
    "record_id string, record_type string, target_uri string, content_type string, concurrent_to array<string>, "
    "head string, payload binary, payload_bytes long, payload_digest string"
)


def _record(kind: str, record_id: Column, url: Column, content_type: str, block: Column, *more: tuple[str, Column]) -> Column:
    fields = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("WARC-Date", F.col("date")), ("WARC-Target-URI", url)]
    fields += [*more, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.coalesce(F.concat(F.lit(f"{BREAK}{name}: "), value), F.lit("")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1"), *lines, F.lit(BREAK * 2), block)


def write_captures(captures: DataFrame, path: str, date: str | None = None) -> None:
    """Writes archives of ``capture_id``, ``url`` and ``payload`` to a new folder.

    Payloads are text (written in UTF-8) or binary; null is an empty payload.
    Of equal payloads of at least 100 bytes the one with the smallest
    ``capture_id`` becomes the response and the others revisit it. ``date`` (ISO
    8601) is the time of capture, now if not given. A null URL leaves the field
    out; line breaks in URLs are percent-encoded. Rows that repeat an id are
    captures of their own.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = captures.select("capture_id", url.alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    repeated = (
        rows.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("capture_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    rows = rows.join(repeated, "digest", "left").select(
        "*",
        (F.col("first") != F.col("capture_id")).alias("again"),
        F.coalesce(F.lit(date), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("date"),
        *(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias(name) for name in ("response_id", "request_id", "metadata_id")),
    )
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))
    belongs = ("WARC-Concurrent-To", F.col("response_id"))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), "bytes", F.lit(BREAK * 2)
    )
    host, place = (F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)([^#]*)", i), F.lit("")) for i in (1, 2))
    asked = F.concat(
        F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)),
        F.lit(f" HTTP/1.1{BREAK}Host: "), host, F.lit(BREAK * 2),
    )
    origin = F.coalesce(F.concat(F.lit("refers-to: "), F.when(F.col("again"), F.col("first")).cast("string"), F.lit(BREAK)), F.lit(""))
    about = F.concat(F.lit("capture-id: "), F.coalesce(F.col("capture_id").cast("string"), F.lit("")), F.lit(BREAK), origin)
    http = "application/http; msgtype="
    response = F.when(
        F.col("again"),
        _record("revisit", F.col("response_id"), F.col("url"), http + "response", head, digest, ("WARC-Profile", F.lit(REVISIT_PROFILE))),
    ).otherwise(
        _record("response", F.col("response_id"), F.col("url"), http + "response", F.concat(head, F.col("payload").cast("string")), digest)
    )
    request = _record("request", F.col("request_id"), F.col("url"), http + "request", asked, belongs)
    metadata = _record("metadata", F.col("metadata_id"), F.col("url"), "application/warc-fields", about, belongs)
    records = rows.select(F.explode(F.array(request, response, metadata)))
    records.write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def _parsed(record: bytes) -> tuple[dict[str, list[str]], bytes, int]:
    """Header fields by lower-case name, the block, and how many of its bytes are missing."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields: dict[str, list[str]] = {}
    for line in head.decode(errors="replace").split(BREAK)[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    length = int(fields["content-length"][0]) if fields.get("content-length", [""])[0].isdigit() else 0
    return fields, block[:length], length - len(block)


def _row(fields: dict[str, list[str]], block: bytes) -> list:
    """The columns of ``RECORD``; a revisit has size and digest of the payload it stands for."""
    first = {name: values[0] for name, values in fields.items()}
    head, payload = b"", block
    if first.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if first.get("warc-type") == "revisit":
        told = re.search(rb"(?i)\ncontent-length: *(\d+)", head)
        size = int(told[1]) if told else None
        digest = first.get("warc-payload-digest", "").rpartition(":")[2] or None
    names = ("warc-record-id", "warc-type", "warc-target-uri", "content-type")
    concurrent = fields.get("warc-concurrent-to", [])
    return [*map(first.get, names), concurrent, head.decode(errors="replace"), payload, size, digest]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives under ``path``.

    ``payload`` is the block without its HTTP head, which is in ``head``. A
    record that the end of its file cuts short is returned as far as it goes.
    """
    parts = spark.read.option("lineSep", BETWEEN).text(path)
    parts = parts.select(F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"))
    kinds = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.binary(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_file = b"", None
        for batch in batches:
            rows = []
            for part, file in zip(batch["part"], batch["file"].to_pylist()):
                part = part.as_py()
                if held and file == held_file:
                    part = held + BETWEEN.encode() + part
                elif held:
                    rows.append(_row(*_parsed(held)[:2]))
                held, held_file = b"", file
                while part:
                    fields, block, missing = _parsed(part)
                    if missing > 0:
                        held = part
                    elif fields:
                        rows.append(_row(fields, block))
                    # Spark can overlook a mark that follows line breaks; the next record is then still here.
                    rest = part[len(part) + missing :] if missing < 0 else b""
                    part = rest[len(BETWEEN) :] if rest.startswith(BETWEEN.encode()) else b""
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(names), kinds)], names)
        if held:
            last = _row(*_parsed(held)[:2])
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(last, kinds)], names)

    return parts.mapInArrow(join, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture, with the requests and metadata recorded along with it.

    Captures are responses, revisits and resources. Other records belong to the
    captures that they name as concurrent or that name them; both directions
    occur in the wild. ``requests`` and ``metadata`` are arrays, empty if there
    is none; records that belong to no capture are not returned.
    """
    is_capture = F.col("record_type").isin(CAPTURES)
    others = records.where(~is_capture).select("record_id", "record_type", "head", "payload", "concurrent_to")
    companion = F.struct("record_id", "record_type", "head", "payload").alias("companion")
    named = others.select(F.explode("concurrent_to").alias("capture"), companion)
    naming = records.where(is_capture).select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id"))
    along = named.unionByName(others.join(naming, "record_id").select("capture", companion))
    along = along.groupBy(F.col("capture").alias("record_id")).agg(F.collect_set("companion").alias("along"))

    def of_kind(kind: str) -> Column:
        chosen = F.filter(F.coalesce("along", F.array()), lambda c: c["record_type"] == kind)
        return F.transform(chosen, lambda c: F.struct(c["record_id"].alias("record_id"), c["head"].alias("head"), c["payload"].cast("string").alias("fields")))

    joined = records.where(is_capture).join(along, "record_id", "left")
    return joined.select(
        "record_id", "record_type", "target_uri", "head", "payload", "payload_bytes", "payload_digest",
        of_kind("request").alias("requests"), of_kind("metadata").alias("metadata"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the table ``pages``, reads the archives back and returns what they hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = fresh_folder(spark, "archives")
    write_captures(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    about = F.element_at("metadata", 1)["fields"]

    def told(name: str) -> Column:
        return F.nullif(F.regexp_extract(about, rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("long")

    checkpoint_root(spark)
    records = read_records(spark, path)
    small = F.when(~F.col("record_type").isin(CAPTURES), F.col("payload"))
    captures = assemble(records.withColumn("payload", small).checkpoint()).select(
        told("capture-id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", told("refers-to").alias("refers_to")
    )
    remove_folder(spark, path)
    return captures
