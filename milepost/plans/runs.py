"""End-to-end jobs that write outputs: the calculator run, the loads and the snapshot.

Every job writes under a target folder given by the caller. Each output is
replaced as a whole, so rerunning after a stop at any point leaves exactly
the outputs of one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import config
from milepost.operators import calendar, load
from milepost.operators.input_checks import input_errors
from milepost.operators.lookups import bounded_broadcast
from milepost.plans.awards import TermRun
from milepost.sources import files
from milepost.sources.tables import Tables


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: a sub-folder of the session's checkpoint folder.

    Reads spark.checkpoint.dir from the session; it must name storage every
    executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/milepost"


def award_calculation_run(tables: Tables, target: str, term: int = config.DEFAULT_TERM) -> DataFrame:
    """Run the calculator for T: spells and designations staging tables, then the award file.

    Returns the award file read back (student_id, cip_code, letter, completion_date).
    """
    spark = tables.spark
    run = TermRun(tables, term)
    run.params  # fail before writing anything if T or its successor is missing
    spells_path = f"{target}/spells"
    esol = run.esol_spells.select("student_id", F.lit("ESOL").alias("program"), "start_term")
    abe = run.abe_spells.select("student_id", F.lit("ABE").alias("program"), "start_term")
    files.write_keyed(spark, esol, ["student_id", "program"], spells_path, "overwrite")
    files.write_keyed(spark, abe, ["student_id", "program"], spells_path, "append")
    # The designations start from the spells just written, rather than from the enrollments again.
    run.esol_spells = spark.read.parquet(spells_path).where("program = 'ESOL'").select("student_id", "start_term")
    files.write_keyed(spark, run.designations, ["student_id"], f"{target}/designations", "overwrite")
    award_file = f"{target}/awards"
    files.write_awards_csv(run.awards(), award_file)
    return files.read_awards_csv(spark, award_file)


def write_spells(tables: Tables, target: str, term: int = config.DEFAULT_TERM) -> DataFrame:
    """Write the spells table (ESOL replaces, ABE appends) and read it back."""
    spark = tables.spark
    run = TermRun(tables, term)
    esol = run.esol_spells.select("student_id", F.lit("ESOL").alias("program"), "start_term")
    abe = run.abe_spells.select("student_id", F.lit("ABE").alias("program"), "start_term")
    files.write_keyed(spark, esol, ["student_id", "program"], target, "overwrite")
    files.write_keyed(spark, abe, ["student_id", "program"], target, "append")
    return spark.read.parquet(target)


def write_designations(tables: Tables, target: str, term: int = config.DEFAULT_TERM) -> DataFrame:
    """Replace the designations table and read it back."""
    spark = tables.spark
    run = TermRun(tables, term)
    files.write_keyed(spark, run.designations, ["student_id"], target, "overwrite")
    return spark.read.parquet(target)


def partial_build_load(tables: Tables, target: str, term: int = config.DEFAULT_TERM) -> DataFrame:
    """Empty the load table, compute T's awards, map and width-check them, load them.

    A too-wide or non-1252 value fails the writing job, which then commits
    nothing, so the table stays empty. Returns the seven filled columns.
    """
    spark = tables.spark
    run = TermRun(tables, term)
    run.params
    files.empty_award_load(spark, target)
    rows = load.award_load_columns(run.awards(), term)
    files.append_award_load(load.enforce_widths(rows, config.LOAD_FILLED_WIDTHS, "award load"), target)
    return files.read_award_load(spark, target).select(*load.LOAD_COLUMNS)


def award_feed_load(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Load a delivered award feed: fix IDs, derive codes, enforce widths, load.

    The feed fields and the load columns are both width-checked inside the
    writing job; any violation fails it and no row is loaded.
    """
    files.empty_award_load(spark, target)
    normalized = load.normalize_student_ids(feed)
    checked = load.enforce_widths(normalized, config.FEED_WIDTHS, "award feed")
    rows = load.derive_load_columns(checked)
    files.append_award_load(load.enforce_widths(rows, config.LOAD_FILLED_WIDTHS, "award load"), target)
    return files.read_award_load(spark, target).select(*load.LOAD_COLUMNS)


def write_award_load(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Empty the 19-column load table and insert the feed's load rows; read all back.

    The width check runs before the table is touched: a violation fails the
    job with the table unchanged.
    """
    normalized = load.normalize_student_ids(feed)
    bad = load.width_violations(normalized).limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(
            f"award feed value of {b['column_name']} does not fit: '{b['value']}' ({b['length']} characters)"
        )
    return files.write_award_load(spark, load.derive_load_columns(normalized), target)


def term_report_snapshot(tables: Tables, target: str) -> DataFrame:
    """Build state-report rows for each reported term and replace the snapshot table.

    The rows are the reported enrollments of every term that appears in
    them, numbered in term order; the table is partitioned by term and
    replaced as a whole in one write.
    """
    spark = tables.spark
    terms = calendar.reported_terms(tables.reported_enrollments, tables.calendar)
    numbers = bounded_broadcast(terms.select("term", "term_number"))
    columns = ("term_number", "student_id", "state_term", "ics", "level_code", "term")
    rows = tables.reported_enrollments.join(numbers, "term").select(*columns)
    files.write_term_snapshot(rows, target)
    return spark.read.schema(rows.schema).parquet(target)  # without rows there is no file to tell the schema


def award_input_errors(tables: Tables, target: str, term: int = config.DEFAULT_TERM) -> DataFrame:
    """Replace the error table of a term with all input rows that its awards would fail on or ignore."""
    errors = input_errors(tables, term)
    errors.write.mode("overwrite").parquet(target)
    return tables.spark.read.schema(errors.schema).parquet(target)
