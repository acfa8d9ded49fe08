"""Archive web pages as WARC, deduplicating payloads shared by multiple pages."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha1

from covermart.llm.documents import read_table
from covermart.llm.passes import checkpoint
from covermart.llm.warc_source import read_warc, write_warc
from covermart.operators.joins import lookup_join
from covermart.storage.scratch import new_scratch_path

# WARC 1.1 profile for a revisit record whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID = "bigint(headers['page-id'])"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_dedup_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Records are dated ``captured_at``, which defaults to now. Identical payloads of at least
    ``min_dedup_bytes`` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records that reference it. Rows tied for the largest id are all
    responses, and a null id sorts lowest. Duplicate rows produce duplicate records.

    A null html is treated as empty, a null url becomes ``about:blank``, and whitespace in a url is
    percent-encoded. Payloads are never truncated. Empty input produces an empty directory.
    """
    uri_sql = "nvl(url, 'about:blank')"
    for char in " \t\r\n":
        uri_sql = f"replace({uri_sql}, char({ord(char)}), '%{ord(char):02X}')"
    captures = pages.selectExpr(
        "page_id", f"{uri_sql} AS target_uri", "binary(nvl(html, '')) AS payload"
    ).withColumn("digest", sha1("payload"))
    digests = checkpoint(
        captures.filter(f"length(payload) >= {min_dedup_bytes}").drop("payload")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            expr("max(struct(page_id, target_uri)) AS original"),
            expr("count(*) AS pages"),
        )
        .filter("pages > 1")
    )
    date_sql = f"'{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}'"
    records = (
        lookup_join(captures, checkpoint(originals), ["digest"], like=digests)
        .withColumn(
            "again", expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
        )
        .selectExpr(
            "if(again, 'revisit', 'response') AS record_type",
            f"{_record_id_sql('')} AS record_id",
            f"{date_sql} AS date",
            "target_uri",
            "'sha1:' || digest AS payload_digest",
            f"if(again, {_record_id_sql('original.')}, NULL) AS refers_to",
            "'application/http; msgtype=response' AS content_type",
            f"map('Page-ID', string(page_id), 'WARC-Profile', if(again, '{_IDENTICAL_PAYLOAD_PROFILE}', NULL),"
            " 'WARC-Refers-To-Target-URI', if(again, original.target_uri, NULL),"
            f" 'WARC-Refers-To-Date', if(again, {date_sql}, NULL)) AS headers",
            f"format_string('{_HTTP_HEADERS}', length(payload)) AS http_headers",
            "if(again, NULL, payload) AS payload",
        )
    )
    write_warc(records, output_dir)


def restore_pages(
    spark: SparkSession, archive_dir: str, **content_exprs: str
) -> DataFrame:
    """Read archived pages, resolving each revisit record to the response it references.

    Returns ``page_id``, ``url``, the columns that ``content_exprs`` derives from the full
    ``payload`` (``html`` by default), ``record_type`` and, for revisits, the response's page id in
    ``refers_to``. Content columns are null if the referenced response is missing.
    """
    content_exprs = content_exprs or {"html": "string(payload)"}
    page_cols = [f"{_PAGE_ID} AS page_id", "target_uri AS url", "record_type"]
    responses = checkpoint(
        read_warc(spark, archive_dir)
        .filter("record_type = 'response'")
        .selectExpr(
            "record_id",
            *page_cols,
            *[f"{sql} AS {name}" for name, sql in content_exprs.items()],
        )
    )
    revisits = checkpoint(
        read_warc(spark, archive_dir, payloads=False)
        .filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id", *page_cols)
    )
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", *content_exprs
    )
    return (
        lookup_join(revisits, originals.dropDuplicates(["record_id"]), ["record_id"])
        .unionByName(responses, allowMissingColumns=True)
        .select("page_id", *content_exprs, "record_type", "refers_to", "url")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read back the size and digest of each payload."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return restore_pages(
        spark,
        archive_dir,
        payload_bytes="bigint(length(payload))",
        payload_digest="sha1(payload)",
    )


def _record_id_sql(col_prefix: str) -> str:
    """Build SQL for a name-based UUID, so task retries and referencing records get the same id."""
    hash_sql = f"md5(concat_ws(' ', nvl(string({col_prefix}page_id), ''), {col_prefix}target_uri, digest))"
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return (
        f"regexp_replace({hash_sql}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )
