"""File sources and sinks: the award feed, the award file and the staging tables.

Writes replace their target as a whole (or append, where a table is built
in two steps), so rerunning a job after a stop leaves exactly the output of
one clean run. Keyed tables check their key with a distributed aggregate
before writing and fail, naming a duplicate, if the key would repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from milepost.config import LOAD_FILLED_WIDTHS, LOAD_UNFILLED
from milepost.functions.widths import decode_cp1252

FEED_SCHEMA = StructType(
    [
        StructField("student_id", StringType(), True),
        StructField("type", StringType(), True),
        StructField("letter", StringType(), True),
        StructField("term", StringType(), True),
    ]
)

# Header of the award file, in column order.
AWARD_FILE_HEADER = ("STDNT_ID", "CIP_CD", "LCP", "Completion Date")


def read_award_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered award feed: header, comma separated, '"' quoted, code page 1252.

    Every field is text and an empty field is an empty string, never NULL.
    A line that does not parse into four fields fails the job. The file is
    read as ISO-8859-1, which maps every byte to one character, and the 27
    characters where code page 1252 differs are then translated.
    """
    raw = (
        spark.read.schema(FEED_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "iso-8859-1")
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else lines are only checked as far as columns are read
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(
        *[decode_cp1252(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in FEED_SCHEMA.fieldNames()]
    )


def write_awards_csv(awards: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write the award file: STDNT_ID, CIP_CD, LCP, Completion Date, with a header."""
    out = awards.select(
        F.col("student_id").alias(AWARD_FILE_HEADER[0]),
        F.col("cip_code").alias(AWARD_FILE_HEADER[1]),
        F.col("letter").alias(AWARD_FILE_HEADER[2]),
        F.col("completion_date").alias(AWARD_FILE_HEADER[3]),
    )
    out.write.mode("overwrite").option("header", True).option("dateFormat", date_format).csv(path)


def read_awards_csv(spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read an award file back as (student_id, cip_code, letter, completion_date)."""
    schema = StructType([StructField(c, StringType(), True) for c in AWARD_FILE_HEADER])
    raw = spark.read.schema(schema).option("header", True).csv(path)
    return raw.select(
        F.col(AWARD_FILE_HEADER[0]).alias("student_id"),
        F.col(AWARD_FILE_HEADER[1]).alias("cip_code"),
        F.col(AWARD_FILE_HEADER[2]).alias("letter"),
        F.to_date(F.col(AWARD_FILE_HEADER[3]), date_format).alias("completion_date"),
    )


def check_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail, naming one duplicate, if any key occurs twice in df."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        key = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise ValueError(f"duplicate key in {what}: {key} occurs {dup[0]['count']} times")


def write_keyed(
    spark: SparkSession, df: DataFrame, keys: list[str], target: str, mode: str = "overwrite"
) -> None:
    """Replace or append to a Parquet table, rejecting rows that would repeat a key.

    On append the check covers the rows already in the table. The rows are computed once, into the session's
    checkpoint folder; they are checked there and reach the table only if they pass, so a repeated key leaves
    the table as it was.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    combined = df = df.checkpoint()
    if mode == "append":
        combined = df.select(*keys).unionByName(spark.read.parquet(target).select(*keys))
    check_unique(combined, keys, target)
    df.write.mode(mode).parquet(target)


def award_load_schema() -> StructType:
    """The award load table: seven filled text columns, then twelve the load leaves NULL."""
    fields = [StructField(name, StringType(), True) for name, _ in LOAD_FILLED_WIDTHS]
    for name, kind in LOAD_UNFILLED:
        fields.append(StructField(name, StringType() if kind == "string" else IntegerType(), True))
    return StructType(fields)


def empty_award_load(spark: SparkSession, target: str) -> None:
    """Empty the award load table (replace it with no rows, keeping its 19 columns)."""
    spark.createDataFrame([], award_load_schema()).write.mode("overwrite").parquet(target)


def append_award_load(rows: DataFrame, target: str) -> None:
    """Insert rows carrying the seven filled columns; the other twelve are NULL."""
    schema = award_load_schema()
    full = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    full.write.mode("append").parquet(target)


def read_award_load(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(award_load_schema()).parquet(target)


def write_award_load(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Empty the load table, insert rows, and return the table read back."""
    empty_award_load(spark, target)
    append_award_load(rows, target)
    return read_award_load(spark, target)


def write_term_snapshot(rows: DataFrame, target: str) -> None:
    """Replace a snapshot table, partitioned by term.

    Rows are only sorted within their partitions before the write, never
    shuffled by term: one term holds a large share of the rows, and
    gathering it into one task would serialize the write.
    """
    rows.sortWithinPartitions("term").write.mode("overwrite").partitionBy("term").parquet(target)
