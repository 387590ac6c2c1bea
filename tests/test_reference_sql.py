"""Every job equals its reference SQL, run on DuckDB over the same stored tables.

Runs on the sf0.01 tables and on the small dirty copy (nulls, repeated
rows, repeated keys, odd case and padding).
"""

from __future__ import annotations

import duckdb
import pytest

from milepost import jobs
from milepost.sql import REFERENCE_SELECTS, reference_sql
from tests.conftest import data_dir
from tests.helpers import rows_of, tuples

TABLES = (
    "terms", "courses", "award_catalog", "course_subjects", "codes", "code_attributes",
    "classes", "class_log", "assessments", "reported_enrollments", "reported_awards", "award_feed",
)

# Jobs that write are covered by test_writes.py; they share the SQL of what they write.
WRITING = {"award_calculation_run", "partial_build_load", "write_spells", "write_designations",
           "award_feed_load", "write_award_load"}


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, _duck(folder)


# The dirty copy holds a passing term-20171 class without a grade date; jobs
# that award from passes must fail on it, naming the class.
FAIL_ON_ODD = {"passed_courses", "ahs_awards", "apprenticeship_completion_awards",
               "workplace_completion_awards", "term_awards", "award_report_reconciliation",
               "class_gain_outcomes"}


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SELECTS) - WRITING))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    got = getattr(jobs, name)(spark, folder)
    if folder.endswith("odd") and name in FAIL_ON_ODD:
        with pytest.raises(Exception, match="passing class without grade date"):
            got.collect()
        return
    rel = con.sql(reference_sql(name))
    expected = con.sql(f"SELECT {', '.join(got.columns)} FROM ({reference_sql(name)})").fetchall()
    assert sorted(c.lower() for c in rel.columns) == sorted(c.lower() for c in got.columns)
    assert rows_of(got) == tuples(expected)
