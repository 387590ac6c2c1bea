"""Jobs that write: staging tables, the award file, the load table, the snapshot.

Each test writes under a fresh folder of its own and reads the result back.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from milepost.operators import load
from milepost.plans import runs
from milepost.plans.award_runs import awards_for_terms
from milepost.plans.awards import TermRun
from milepost.sources import files
from milepost.sources.tables import Tables
from milepost.streaming import registration
from tests.conftest import data_dir
from tests.helpers import rows_of


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="milepost-write-")


@pytest.fixture(scope="module")
def tables(spark):
    return Tables.from_path(spark, data_dir("sf0.01"))


def test_award_calculation_run_writes_all_outputs(spark, tables, target):
    got = runs.award_calculation_run(tables, target)
    expected = TermRun(tables).awards().select("student_id", "cip_code", "letter", "completion_date")
    assert rows_of(got) == rows_of(expected)
    spells = spark.read.parquet(f"{target}/spells")
    run = TermRun(tables)
    assert spells.where(F.col("program") == "ESOL").count() == run.esol_spells.count()
    assert spells.where(F.col("program") == "ABE").count() == run.abe_spells.count()
    assert rows_of(spark.read.parquet(f"{target}/designations")) == rows_of(run.designations)
    header = open([os.path.join(f"{target}/awards", f) for f in os.listdir(f"{target}/awards")
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "STDNT_ID,CIP_CD,LCP,Completion Date"


def test_rerun_leaves_one_clean_run(spark, tables, target):
    first = rows_of(runs.award_calculation_run(tables, target))
    second = rows_of(runs.award_calculation_run(tables, target))
    assert first == second
    spells = spark.read.parquet(f"{target}/spells")
    assert spells.groupBy("student_id", "program").count().where("count > 1").count() == 0


def test_write_keyed_rejects_duplicates(spark, target):
    df = spark.createDataFrame([("1", "ESOL"), ("1", "ESOL")], "student_id string, program string")
    with pytest.raises(ValueError, match="duplicate key"):
        files.write_keyed(spark, df, ["student_id", "program"], f"{target}/t")


def test_write_keyed_append_checks_existing_rows(spark, target):
    first = spark.createDataFrame([("1", "ESOL")], "student_id string, program string")
    files.write_keyed(spark, first, ["student_id", "program"], f"{target}/t")
    with pytest.raises(ValueError, match="duplicate key"):
        files.write_keyed(spark, first, ["student_id", "program"], f"{target}/t", "append")


def test_partial_build_load(spark, tables, target):
    got = runs.partial_build_load(tables, target)
    awards = TermRun(tables).awards()
    assert got.count() == awards.count()
    full = files.read_award_load(spark, target)
    assert len(full.columns) == 19
    assert full.where(F.col("HOLD").isNotNull() | F.col("MAINT_PGM").isNotNull()).count() == 0
    assert {r["TRM_YR_RPTD"] for r in got.collect()} == {"20171"}


def _feed(spark, rows):
    return spark.createDataFrame(rows, "student_id string, type string, letter string, term string")


def test_feed_mapping_examples(spark):
    # Feed rows made up for the test.
    feed = _feed(spark, [
        ("000000001", "AHS", "A", "20171"),
        ("000000002", "ABE", "B", "20171"),
        ("000000003", "ABE-MA", "B", "20171"),
        ("D000000004", "ESOL", "C", "20171"),
        ("000000005", "", "", "20171"),
    ])
    got = load.derive_load_columns(load.normalize_student_ids(feed)).collect()
    assert [tuple(r) for r in got] == [
        ("000000001", "LS", "1532010202", "A", "20171", "Z", "7517"),
        ("000000002", "LA", "1532010200", "B", "20171", "Z", "8555"),
        ("000000003", "LA", "1532010301", "B", "20171", "Z", "8500"),
        ("000000004", "LE", "1532010301", "C", "20171", "Z", "8500"),
        ("000000005", "LE", "1532010301", "", "20171", "Z", "8500"),
    ]


def test_feed_too_wide_fails_and_loads_nothing(spark, target):
    feed = _feed(spark, [("000000001", "AHS", "A", "20171"), ("000000005", "ESOL", "ABC", "20171")])
    with pytest.raises(Exception, match="too wide"):
        runs.award_feed_load(spark, feed, target)
    assert files.read_award_load(spark, target).count() == 0


def test_feed_outside_code_page_is_reported(spark):
    feed = _feed(spark, [("000000001", "ESOL 中", "A", "20171"), ("000000002", "ESOL €", "B", "20171")])
    report = load.width_violations(load.normalize_student_ids(feed)).collect()
    assert [(r["column_name"], r["value"]) for r in report] == [("type", "ESOL 中")]


def test_write_award_load_checks_before_writing(spark, target):
    good = _feed(spark, [("000000001", "AHS", "A", "20171")])
    assert runs.write_award_load(spark, good, target).count() == 1
    bad = _feed(spark, [("0000000011", "AHS", "A", "20171")])
    with pytest.raises(ValueError, match="STDNT_ID|student_id"):
        runs.write_award_load(spark, bad, target)
    assert files.read_award_load(spark, target).count() == 1


def test_award_feed_file_round_trip(spark, target):
    # A delivered feed with quotes, an empty field and a code page 1252 character, made up for the test.
    path = os.path.join(target, "feed.csv")
    with open(path, "wb") as out:
        out.write('StudentID,Type,COMP_POINT_ID,Term\r\n'.encode("cp1252"))
        out.write('"000000001","AHS","A","20171"\r\n'.encode("cp1252"))
        out.write('"000000002","ABE, ""X""","","20171"\r\n'.encode("cp1252"))
        out.write('"000000003","ESOL €","B","20171"\r\n'.encode("cp1252"))
    got = [tuple(r) for r in files.read_award_feed(spark, path).collect()]
    assert got == [
        ("000000001", "AHS", "A", "20171"),
        ("000000002", 'ABE, "X"', "", "20171"),
        ("000000003", "ESOL €", "B", "20171"),
    ]


def test_malformed_feed_line_fails(spark, target):
    path = os.path.join(target, "feed.csv")
    with open(path, "wb") as out:
        out.write(b"StudentID,Type,COMP_POINT_ID,Term\r\n\"000000001\",\"AHS\",\"A\"\r\n")
    with pytest.raises(Exception):
        files.read_award_feed(spark, path).collect()


def test_term_report_snapshot(spark, tables, target):
    got = runs.term_report_snapshot(tables, target)
    assert got.count() == tables.reported_enrollments.where(F.col("term").isNotNull()).count()
    assert sorted(os.listdir(target))[0].startswith("_") or any(d.startswith("term=") for d in os.listdir(target))


def test_awards_for_terms_one_term_equals_term_awards(spark, tables):
    one = awards_for_terms(tables, 20171, 20171)
    assert rows_of(one) == rows_of(TermRun(tables, 20171).awards())


def test_awards_for_terms_never_repeat_a_letter(spark, tables):
    got = awards_for_terms(tables, 20163, 20172)
    level = got.where(F.col("program").isin("ESOL", "ABE", "AHS"))
    assert level.groupBy("student_id", "cip_code", "letter").count().where("count > 1").count() == 0
    assert {r["term"] for r in got.select("term").distinct().collect()} <= {20163, 20171, 20172}


def test_awards_for_terms_missing_term_fails(spark, tables):
    with pytest.raises(ValueError, match="missing"):
        awards_for_terms(tables, 20191, 20201)


def test_registration_stream_restart(spark, tables):
    # The log arrives in two files; the stream stops after the first and restarts.
    folder = tempfile.mkdtemp(prefix="milepost-stream-")
    log = tables.raw("class_log")
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{folder}/in/part1")
    target, checkpoint = f"{folder}/dates", f"{folder}/checkpoint"
    q = registration.start_registration_stream(spark, f"{folder}/in/*", target, checkpoint)
    q.awaitTermination()
    second.write.parquet(f"{folder}/in/part2")
    q = registration.start_registration_stream(spark, f"{folder}/in/*", target, checkpoint)
    q.awaitTermination()
    got = registration.current_registration_dates(spark, target)
    assert rows_of(got) == rows_of(TermRun(tables).registrations)
    q = registration.start_registration_stream(spark, f"{folder}/in/*", target, checkpoint)
    q.awaitTermination()
    assert rows_of(registration.current_registration_dates(spark, target)) == rows_of(got)
