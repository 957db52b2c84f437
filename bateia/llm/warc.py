"""A content-addressed web archive that restores the original WARC records byte for byte.

    payloads/   Parquet: deduplicated payloads, keyed by their SHA-256 `address`
    headers/    Parquet: each record's exact WARC and HTTP headers, and its payload's address

The headers are written last, so their presence marks the archive as complete. SHA-1 appears in WARC
headers, but has known collisions and is never used for deduplication.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.llm.batches import text_or_empty
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project
from bateia.storage import files
from bateia.storage.scratch import materialize

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The digits of `conv` in base 32, and the base32 alphabet of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Archive one record per row of `page_id`, `url` and `html` to a new folder, with `date` as the capture time.

    Among identical payloads of at least `min_revisit_bytes`, the smallest id (nulls last) gets a response record
    and the rest, including duplicate rows, get revisit records. Null html becomes an empty payload, a null url
    becomes `about:blank`, and line breaks in a url are percent-encoded. Other columns are ignored.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    pages = project(
        pages, "page_id", uri=uri, payload=text_or_empty("html").cast("binary")
    )
    digests = {
        "address": _content_address("payload"),
        "sha1": F.sha1("payload"),
        "size": F.length("payload"),
    }
    with_row_ids = project(
        pages, "page_id", "uri", **digests, number=F.monotonically_increasing_id()
    )
    captures = materialize(with_row_ids).withColumn(
        "record_id", F.md5(F.to_json(F.struct("*", F.lit(date))))
    )

    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "uri", "record_id")
    originals = aggregate(
        captures.filter(F.col("size") >= min_revisit_bytes),
        ["address"],
        first=F.min(sort_key),
    )
    is_revisit = F.coalesce(
        F.col("first.record_id") != F.col("record_id"), F.lit(False)
    )
    records = attach_lookup(captures, originals, "address")
    address = F.when(~is_revisit, F.col("address"))
    _write(
        project(records, head=_build_record_header(is_revisit, date), address=address),
        pages,
        folder,
    )


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive complete WARC records of any type from the binary column `record` to a new folder.

    Duplicate records are preserved. A null or non-WARC value fails the job.
    """
    parts = split_records(records)
    has_payload = F.length("payload") > 0
    _write(
        project(
            parts, "head", address=F.when(has_payload, _content_address("payload"))
        ),
        parts.filter(has_payload),
        folder,
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every archived `record`. A payload that is missing or does not match its address fails the job."""
    headers, payloads = (
        spark.read.schema(f"{column} binary, address binary").parquet(
            files.escape_glob(f"{folder}/{table}")
        )
        for table, column in (("headers", "head"), ("payloads", "payload"))
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    payload = F.when(
        _content_address("payload") == F.col("address"), F.col("payload")
    ).otherwise(integrity_error)
    terminator = F.lit(_BLANK_LINE.encode())
    with_payload = attach_lookup(
        headers.filter("address IS NOT NULL"), payloads, "address"
    )
    header_only = project(
        headers.filter("address IS NULL"), record=F.concat("head", terminator)
    )
    return project(
        with_payload, record=F.concat("head", payload, terminator)
    ).unionByName(header_only)


def split_records(records: DataFrame) -> DataFrame:
    """Split each `record` into `head` (all bytes before the payload), `payload`, and its WARC `fields` as text."""
    is_record = F.startswith("record", F.lit(b"WARC/")) & F.endswith(
        "record", F.lit(_BLANK_LINE.encode())
    )
    record = F.when(is_record, F.col("record")).otherwise(
        F.raise_error("not a WARC record")
    )
    # Latin-1 maps each byte to one character, so character offsets equal byte offsets.
    decoded = project(records, "record", text=F.decode(record, "ISO-8859-1"))
    with_fields = decoded.withColumn(
        "fields", F.substring_index("text", _BLANK_LINE, 1)
    )
    block_start = F.length("fields") + len(_BLANK_LINE)
    block_end = F.length("record") - len(_BLANK_LINE)
    http_end = (
        F.position(F.lit(_BLANK_LINE), F.col("text"), block_start + 1)
        + len(_BLANK_LINE)
        - 1
    )
    has_http = header_field("Content-Type").startswith(
        "application/http"
    ) & http_end.between(block_start, block_end)
    with_size = with_fields.withColumn(
        "size", F.when(has_http, http_end).otherwise(F.least(block_start, block_end))
    )
    payload = F.substring("record", F.col("size") + 1, block_end - F.col("size"))
    return project(
        with_size,
        "fields",
        head=F.substring("record", 1, F.col("size")),
        payload=payload,
    )


def header_field(name: str) -> Column:
    """Extract a WARC header value from the `fields` column by case-insensitive name, or null if it is absent."""
    return F.nullif(
        F.regexp_extract("fields", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    Size and base32 SHA-1 are computed from the payload itself. Revisits take them from the referenced
    record, whose page id is `refers_to`. They are null if that record is missing.
    """
    metadata = project(
        split_records(records),
        page_id=header_field("Page-ID").try_cast("long"),
        record_type=header_field("WARC-Type"),
        source=F.coalesce(
            header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
        ),
        size=F.length("payload").cast("long"),
        sha1=F.sha1("payload"),
    )
    metadata = materialize(metadata)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = metadata.filter(~is_revisit)
    targets = project(
        originals, "source", "size", "sha1", refers_to="page_id"
    ).dropDuplicates(["source"])
    revisits = attach_lookup(
        metadata.filter(is_revisit).drop("size", "sha1"), targets, "source"
    )
    return originals.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        _hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _write(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write deduplicated payloads, then headers. Payloads that share an address are compared to detect collisions."""
    collision_error = F.raise_error(
        F.concat(F.lit("different payloads share the digest "), F.hex("address"))
    )
    payload = F.when(F.min("payload") == F.max("payload"), F.min("payload")).otherwise(
        collision_error
    )
    deduped = aggregate(
        project(payloads, "payload", address=_content_address("payload")),
        ["address"],
        payload=payload,
    )
    deduped.write.parquet(f"{folder}/payloads", compression="zstd")
    headers.write.parquet(f"{folder}/headers", compression="zstd")


def _content_address(payload: str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _hex_to_base32(sha1: str) -> Column:
    """Convert a hex SHA-1 digest to base32. Every ten hex digits map to eight base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _to_uuid_urn(md5: str) -> Column:
    """Format an MD5 digest as a name-based UUID URN, in the angle brackets WARC requires for record ids."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record_header(is_revisit: Column, date: str) -> Column:
    http_header = F.format_string(_HTTP_HEAD, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _to_uuid_urn("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _to_uuid_urn("first.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE), http_header
    ).cast("binary")
