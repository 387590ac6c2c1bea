"""A checked copy of the growing input tables, from which award runs read.

A refresh stores the good rows of each table, typed, and sets the others aside with the reason. It writes to the
one of two folders that isn't in use, checks what it wrote, and only then names that folder as the current one.
So a refresh that fails leaves the last store in place, and a rerun replaces what an earlier one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.input_checks import FACTS, sorted_out, stored_rows
from milepost.sources.slots import Slots
from milepost.sources.tables import Tables


def refresh(tables: Tables, store: str) -> DataFrame:
    """Check and store all growing tables; return the number of rows by table and outcome."""
    spark = tables.spark
    slots, counts = Slots(spark, store), []
    for name in FACTS:
        rows, good, bad = sorted_out(tables, name), f"{slots.free}/{name}", f"{slots.free}/quarantine/{name}"
        stored = stored_rows(tables, name, rows)
        # Sorted by student, so that a run for some students, and each join by student, reads well.
        stored.sortWithinPartitions("student_id").write.mode("overwrite").parquet(good)
        rows.where("outcome != 'stored'").write.mode("overwrite").parquet(bad)
        outcomes = spark.read.schema(stored.schema).parquet(good).select(F.lit("stored").alias("outcome")).unionByName(
            spark.read.schema(rows.schema).parquet(bad).select("outcome")
        )
        counts.append(outcomes.groupBy("outcome").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "*"))
    result = reduce(DataFrame.unionByName, counts)
    found = {r["table_name"]: r["n"] for r in result.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    for name in FACTS:
        given = tables.raw(name).count()
        if found.get(name, 0) != given:
            raise ValueError(f"{name} has {given} rows, but {found.get(name, 0)} were stored or set aside; the last store stays in use")
    slots.publish(slots.version + 1)
    return result


def _current(tables: Tables, store: str) -> str:
    folder = Slots(tables.spark, store).current
    if not folder:
        raise ValueError(f"{store} holds no complete refresh")
    return folder


def stored_tables(tables: Tables, store: str) -> Tables:
    """The tables with the growing ones read from the store, which need no parsing or checks."""
    folder = _current(tables, store)
    return tables.with_typed(**{name: tables.spark.read.parquet(f"{folder}/{name}") for name in FACTS})


def quarantine(tables: Tables, store: str, name: str) -> DataFrame:
    """The rows of a table that the last refresh set aside, as they came, each with its outcome."""
    return tables.spark.read.parquet(f"{_current(tables, store)}/quarantine/{name}")
