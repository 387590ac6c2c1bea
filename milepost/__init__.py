"""milepost: completion points earned by adult-education students, on Spark.

For a reporting term, the library works out which completion points
(letters within a program) each student newly earned and on what date, from
enrollments, registration logs, test scores, grades and earlier state
reports. It is a set of DataFrame operators (effective-dated, as-of,
interval and prefix joins, continuous-enrollment spells, level gains,
ordered letter allocation, validated loads) and the batch jobs built from
them. See `milepost.jobs` for the jobs and README.md for how to run them.
"""

__version__ = "0.1.0"
