"""Award load mapping: feed rows and computed awards to load-table columns.

The load table takes seven text columns of fixed width in code page 1252.
`width_violations` reports offending values; `enforce_widths` makes a
written column fail the write instead, so a bad value stops the job inside
the one pass that writes the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.config import (
    CIP_ABE,
    CIP_AHS,
    CIP_FEED_FALLBACK,
    FEED_WIDTHS,
    LOAD_FILLED_WIDTHS,
    PROGRAM_CODE_ABE,
    PROGRAM_CODE_AHS,
    PROGRAM_CODE_OTHER,
)
from milepost.functions.widths import cp1252_storable, too_wide

LOAD_COLUMNS = tuple(name for name, _ in LOAD_FILLED_WIDTHS)


def normalize_student_ids(feed: DataFrame) -> DataFrame:
    """Student IDs starting with an upper-case D keep their last nine characters."""
    sid = F.col("student_id")
    return feed.select(
        F.when(sid.startswith("D"), F.right(sid, F.lit(9))).otherwise(sid).alias("student_id"),
        "type",
        "letter",
        "term",
    )


def derive_load_columns(feed: DataFrame) -> DataFrame:
    """Map normalized feed rows to the seven filled load columns.

    The type is compared exactly: 'AHS', 'ABE', anything else starting with
    'ABE', and everything else (the empty string included).
    """
    return feed.select(*_load_exprs())


def _load_exprs() -> list[Column]:
    t = F.col("type")
    return [
        F.col("student_id").alias("STDNT_ID"),
        F.when(t == "AHS", "LS").when(t.startswith("ABE"), "LA").otherwise("LE").alias("COMP_POINT_TY"),
        F.when(t == "AHS", CIP_AHS).when(t == "ABE", CIP_ABE).otherwise(CIP_FEED_FALLBACK).alias("CIP_CD"),
        F.col("letter").alias("COMP_POINT_ID"),
        F.col("term").alias("TRM_YR_RPTD"),
        F.lit("Z").alias("APPRENTICE_YN"),
        F.when(t == "AHS", PROGRAM_CODE_AHS)
        .when(t == "ABE", PROGRAM_CODE_ABE)
        .otherwise(PROGRAM_CODE_OTHER)
        .alias("PGM_CD"),
    ]


def award_load_columns(awards: DataFrame, term: int) -> DataFrame:
    """Map computed awards to the seven filled load columns, keeping each award's own code."""
    p = F.col("program")
    return awards.select(
        F.col("student_id").alias("STDNT_ID"),
        F.when(p == "AHS", "LS").when(p.startswith("ABE"), "LA").otherwise("LE").alias("COMP_POINT_TY"),
        F.col("cip_code").alias("CIP_CD"),
        F.col("letter").alias("COMP_POINT_ID"),
        F.lit(str(term)).alias("TRM_YR_RPTD"),
        F.lit("Z").alias("APPRENTICE_YN"),
        F.when(p == "AHS", PROGRAM_CODE_AHS)
        .when(p == "ABE", PROGRAM_CODE_ABE)
        .otherwise(PROGRAM_CODE_OTHER)
        .alias("PGM_CD"),
    )


def _offending(value: Column, width: int) -> Column:
    return too_wide(value, width) | ~cp1252_storable(value)


def width_violations(feed: DataFrame) -> DataFrame:
    """One row per feed or load value too wide or outside code page 1252.

    Input is the normalized feed; each row is checked together with its
    load-column mapping in one narrow pass (no shuffle). Repeated feed rows
    give repeated report rows; an empty result means the feed loads.
    """
    both = feed.select(*[F.col(c).alias(f"feed_{c}") for c, _ in FEED_WIDTHS], *_load_exprs())
    checks = [(name, F.col(f"feed_{name}"), width) for name, width in FEED_WIDTHS] + [
        (name, F.col(name), width) for name, width in LOAD_FILLED_WIDTHS
    ]
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                value.alias("value"),
                _offending(value, width).alias("bad"),
            )
            for name, value, width in checks
        ]
    )
    report = both.select(F.explode(cells).alias("c")).where(F.col("c.bad"))
    return report.select(
        F.col("c.column_name").alias("column_name"),
        F.col("c.value").alias("value"),
        F.length("c.value").cast("int").alias("length"),
    )


def enforce_widths(df: DataFrame, widths: tuple, what: str) -> DataFrame:
    """Make each listed column fail the job on a too-wide or non-1252 value."""
    out = df
    for name, width in widths:
        value = F.col(name)
        message = F.concat(
            F.lit(f"{what}: value of {name} too wide for {width} characters or not in code page 1252: '"),
            value,
            F.lit("'"),
        )
        out = out.withColumn(
            name, F.when(value.isNotNull() & _offending(value, width), F.raise_error(message)).otherwise(value)
        )
    return out
