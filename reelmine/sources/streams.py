"""File and socket stream readers. Jobs accept any streaming DataFrame with a matching schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.ordering import running_totals
from reelmine.plans.staging import stage
from reelmine.sources import schemas
from reelmine.sources.filesystem import is_file

# Cap each batch's input per core, so little work is lost if a job stops during a large backlog.
BATCH_BYTES_PER_CORE = 256 << 20
# Formats that produce raw text lines in a column named ``value``.
_LINE_FORMATS = ("text", "socket")


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """The option that keeps the batches of a file source to `BATCH_BYTES_PER_CORE`."""
    return {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


def read_stream(
    spark: SparkSession,
    source: str,
    schema: str | None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a stream from a directory, file, glob pattern or ``host:port`` socket address."""
    reader = spark.readStream.format(format).options(**options)
    if format == "socket":
        host, _, port = source.rpartition(":")
        return reader.options(host=host, port=port, numPartitions=1).load()
    if is_file(spark, source):
        # The file source requires a directory or glob, so wrap the file name in a glob pattern.
        parent_dir, separator, file_name = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{file_name}}}"
    return (reader.schema(schema) if schema else reader).load(source)


def _read_raw_lines(
    spark: SparkSession, source: str, format: str, **options: str
) -> DataFrame:
    """Read ``arrival, raw_line``, where ``arrival`` is the sort key of the line's input split."""
    lines = read_stream(spark, source, None, format, **options)
    sort_fields = ("file_modification_time", "file_path", "file_block_start")
    arrival = (
        "0"
        if format == "socket"
        else ", ".join(f"_metadata.{name}" for name in sort_fields)
    )
    return lines.selectExpr(f"struct({arrival}) AS arrival", "value AS raw_line")


def add_line_numbers(batch: DataFrame) -> DataFrame:
    """Replace ``arrival`` with a 1-based ``line_no`` in a batch of raw text lines."""
    sort_key = F.expr("struct(arrival, monotonically_increasing_id())")
    staged_df = stage(batch.withColumn("arrival", sort_key))
    return running_totals(staged_df, None, "arrival", line_no="1").drop(
        "arrival", "line_no_total"
    )


def read_bit_stream(
    spark: SparkSession, source: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a stream of ``feed_id, line_no, raw_line``.

    A text or socket source is treated as a single feed with ID 0 and has ``arrival`` instead of
    ``line_no``. A socket cannot replay lines after a restart.
    """
    if format not in _LINE_FORMATS:
        return read_stream(spark, source, schemas.BIT_LINES, format, **options)
    return _read_raw_lines(spark, source, format, **options).selectExpr(
        "0L AS feed_id", "*"
    )


def read_post_lines(
    spark: SparkSession, source: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read ``line_id, raw_line``. JSON and text feeds have ``arrival`` instead of ``line_id``."""
    format = "text" if format == "json" else format
    if format not in _LINE_FORMATS:
        return read_stream(spark, source, schemas.POST_LINES, format, **options)
    return _read_raw_lines(spark, source, format, **options)


def read_post_stream(
    spark: SparkSession, source: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a stream of nested posts, skipping non-post JSON lines such as limit notices."""
    if format not in ("json", *_LINE_FORMATS):
        return read_stream(spark, source, schemas.POSTS, format, **options)
    parsed_df = parse_posts(read_post_lines(spark, source, format, **options))
    return parsed_df.filter("post IS NOT NULL").select("post.*")


def read_timed_post_stream(
    spark: SparkSession, source: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read posts like `read_post_stream`, adding ``created_at`` (from ``timestamp_ms`` in JSON)."""
    if format not in ("json", *_LINE_FORMATS):
        return read_stream(spark, source, schemas.TIMED_POSTS, format, **options)
    lines = read_post_lines(spark, source, format, **options)
    parsed_df = parse_posts(lines, f"{schemas.POSTS}, timestamp_ms STRING").filter(
        "post IS NOT NULL"
    )
    millis = "if(timestamp_ms RLIKE '^-?[0-9]{1,14}$', try_cast(timestamp_ms AS BIGINT), NULL)"
    posts_df = parsed_df.select("post.*").withColumn(
        "created_at", F.timestamp_millis(F.expr(millis))
    )
    return posts_df.drop("timestamp_ms")


def parse_posts(lines: DataFrame, post_schema: str = schemas.POSTS) -> DataFrame:
    """Add ``post``, which is null unless ``raw_line`` is one complete JSON object with an ID.

    ``from_json`` returns partial results for truncated lines and ignores text after an object.
    Each line is therefore parsed as the middle element of an array, between two sentinels that
    contain its MD5 hash. A line cannot forge them, so it is accepted only if the array is intact.
    """
    sentinel = F.format_string('{"text":"%s"}', F.md5("raw_line"))
    envelope = F.from_json(
        F.concat(
            F.lit('{"posts":['),
            F.concat_ws(",", sentinel, "raw_line", sentinel),
            F.lit("]}"),
        ),
        f"posts ARRAY<STRUCT<{post_schema}>>, damaged STRING",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "damaged",
        },
    )
    sentinels_match = "size(posts) = 3 AND posts[0].text = md5(raw_line) AND posts[2].text = posts[0].text"
    is_post = (
        f"damaged IS NULL AND {sentinels_match} AND get(posts, 1).post_id IS NOT NULL"
    )
    return lines.select("*", F.inline(F.array(envelope))).selectExpr(
        *lines.columns, f"if({is_post}, posts[1], NULL) AS post"
    )
