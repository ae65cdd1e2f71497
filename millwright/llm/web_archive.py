"""Archive web pages to WARC and restore them. Payloads are deduplicated using revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    lit,
    lpad,
    map_from_arrays,
    md5,
    min_by,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    translate,
    when,
)

from millwright.functions.arrays import let
from millwright.llm.documents import text_or_empty
from millwright.llm.warc_source import read_warc, write_warc
from millwright.operators.joins import lookup_join
from millwright.sources.scratch import materialize, scratch_scope

PAGE_ID_FIELD = "Page-ID"
# Standard WARC profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`), with the UTF-8 encoded HTML as its payload.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the lowest ID becomes the response
    record and the rest become revisit records. Null IDs sort last, and ties are broken by URL. Duplicate rows produce
    duplicate records. Null HTML is treated as empty, null URLs are omitted, and long pages are not truncated. Other
    columns are ignored. Empty input produces a directory without archives.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    ).withColumn("record_id", _uuid_urn(to_json(struct("page_id", "url", "sha1"))))
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    http_header = format_string(HTTP_HEADER_TEMPLATE, octet_length("payload")).cast(
        "binary"
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    extra_fields = {
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }

    with scratch_scope():
        sort_key = struct(col("page_id").isNull(), "page_id", "url")
        originals = materialize(
            hashed_pages.filter(octet_length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(
                min_by("record_id", sort_key).alias("original"),
                count("*").alias("pages"),
            )
            .filter("pages > 1")
        )
        records = lookup_join(
            hashed_pages, originals, "sha1", "record_id", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
            col("url").alias("target_uri"),
            lit("application/http; msgtype=response").alias("content_type"),
            concat(lit("sha1:"), _base32(col("sha1"))).alias("payload_digest"),
            when(is_revisit, col("original")).alias("refers_to"),
            map_from_arrays(
                lit(list(extra_fields)), array(*extra_fields.values())
            ).alias("headers"),
            when(is_revisit, http_header)
            .otherwise(concat(http_header, "payload"))
            .alias("block"),
        )
        write_warc(records, path)


def restore_pages(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """Return one row per archived page with `page_id`, `url`, `record_type` and `refers_to`.

    `payload_bytes`, `payload_digest` (Base32 SHA-1) and `html` are derived from the stored payload. For a revisit, they
    come from the referenced response, and `refers_to` is that response's page ID. They are null if the response is not
    found under `path`.
    """
    page_id = col("headers")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id")
    page_cols = page_id, col("target_uri").alias("url"), "record_type"

    def read_records(record_type: str, *columns: str) -> DataFrame:
        matches_type = col("record_type") == record_type
        return read_warc(
            spark,
            path,
            "record_type",
            "target_uri",
            "headers",
            *columns,
            where=matches_type
        )

    content = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": _base32(sha1("payload")),
    }
    if with_html:
        content["html"] = col("payload").cast("string")
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(content)
        .select(*page_cols, *content, "record_id")
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_cols, col("refers_to").alias("record_id")
        )
    )
    originals = responses.select(
        "record_id", *content, col("page_id").alias("refers_to")
    )
    resolved_revisits = lookup_join(
        revisits,
        originals.dropDuplicates(["record_id"]),
        "record_id",
        "page_id",
        "left",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def _uuid_urn(name: Column) -> Column:
    """Build a deterministic, name-based UUID URN so that task retries write the same IDs."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32. Each group of 10 hex digits becomes 8 Base32 digits."""

    def to_base32hex(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    return translate(
        let(sha1_hex, to_base32hex),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
