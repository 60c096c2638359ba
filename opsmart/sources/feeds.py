"""Feed readers, the DNS syslog parser and bronze audit columns.

Feeds arrive as parquet extracts, JSON lines, CSV (optionally with quoted
fields spanning lines) or plain syslog text. Every reader binds the feed to
its declared schema so that a value which does not fit becomes NULL while
the record stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmart.functions.columns import batch_date_of
from opsmart.sources.schemas import feed_schema

# One DNS query line: time, server, client, domain, type, response code and latency.
DNS_LINE_PATTERN = (
    r"(\w+ \d+ \d+:\d+:\d+) (\S+) named\[\d+\]: client (\S+)#\d+: "
    r"query: (\S+) IN (\S+) response: (\S+) \((\S+)ms\)"
)
DNS_FIELDS = ("syslog_timestamp", "dns_server", "client_ip", "query_domain", "query_type", "response_code")
DNS_DATA_SOURCE = "DNS_LOG"


# Feeds whose types are found from the data.
INFERRED_FEEDS = ("flows",)


def _with_file_name(df: DataFrame) -> DataFrame:
    return df if "source_file" in df.columns else df.withColumn("source_file", F.col("_metadata.file_name"))


def read_parquet_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A parquet extract of a feed (records with their source_file), bound to the declared schema."""
    return spark.read.schema(feed_schema(feed)).parquet(path)


def read_jsonl_typed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """JSON-lines files read with the declared schema in permissive mode."""
    df = (
        spark.read.schema(feed_schema(feed, with_source_file=False))
        .option("mode", "PERMISSIVE")
        .json(path)
    )
    return _with_file_name(df)


def read_jsonl_inferred(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """JSON-lines files without a declared schema: types come from all lines of all files.

    Flat field names with dots stay flat, with an underscore for each dot. The known fields of ``feed`` come first;
    those that no line holds are NULL. Folders named ``source_file=<name>`` give the file name, else the files do.
    """
    found = _with_file_name(spark.read.option("samplingRatio", 1.0).json(path))
    flat = found.select(*(F.col(f"`{name}`").alias(name.replace(".", "_")) for name in found.columns))
    known = feed_schema(feed) if feed else []
    first = [F.col(f.name) if f.name in flat.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in known]
    return flat.select(*first, *(c for c in flat.columns if c not in {f.name for f in known}))


def read_csv_typed(spark: SparkSession, path: str, feed: str, multiline: bool = False) -> DataFrame:
    """CSV with a header line; columns are bound to the declared schema by position.

    With ``multiline`` quoted fields may span lines, and a doubled quote inside
    a quoted field reads as one quote.
    """
    reader = (
        spark.read.schema(feed_schema(feed, with_source_file=False))
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
    )
    if multiline:
        reader = reader.option("multiLine", True)
    return _with_file_name(reader.csv(path))


def read_csv_multiline(spark: SparkSession, path: str, feed: str = "tickets") -> DataFrame:
    return read_csv_typed(spark, path, feed, multiline=True)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one record per line, as (line, source_file)."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return _with_file_name(df)


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed in the given format with its declared schema (JSON flow files: with the types found in them)."""
    if fmt == "parquet":
        return read_parquet_feed(spark, path, feed)
    if fmt == "json":
        return read_jsonl_inferred(spark, path, feed) if feed in INFERRED_FEEDS else read_jsonl_typed(spark, path, feed)
    if fmt == "csv":
        return read_csv_typed(spark, path, feed, multiline=(feed == "tickets"))
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown feed format {fmt!r}")


def add_audit_columns(df: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Append _ingested_at, _source_file and _batch_date (yyyyMMdd text from the file name)."""
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    return df.select(
        "*",
        ts.alias("_ingested_at"),
        F.col("source_file").alias("_source_file"),
        batch_date_of("source_file").alias("_batch_date"),
    )


def ingest(df: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze form of a feed: every record as received plus the audit columns."""
    return add_audit_columns(df, ingested_at)


def dns_fields() -> list[Column]:
    """The text fields of a DNS query line; all are empty if the line is none."""
    return [F.regexp_extract("line", DNS_LINE_PATTERN, i + 1).alias(name) for i, name in enumerate(DNS_FIELDS)]


def parse_dns_log(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Parse DNS query lines into seven fields; lines that do not match are dropped.

    The latency becomes a double, NULL when it is not a number (such as ``n/a``).
    """
    line = F.col("line")
    parsed = lines.select(
        *dns_fields(),
        F.regexp_extract(line, DNS_LINE_PATTERN, 7).try_cast("double").alias("response_ms"),
        line.alias("raw_log"),
        F.lit(DNS_DATA_SOURCE).alias("data_source"),
        F.col("source_file"),
    ).filter(F.col("dns_server") != "")
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    return parsed.select(
        *DNS_FIELDS,
        "response_ms",
        "raw_log",
        "data_source",
        ts.alias("_ingested_at"),
        F.col("source_file").alias("_source_file"),
        batch_date_of("source_file").alias("_batch_date"),
    )
