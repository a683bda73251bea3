"""Reports over the typed employee table ``staff``.

Cleaned reports keep rows with a present, positive id; dashboard reports use
every row as it arrives. A null department, city or band is a group of its
own, and text compares exactly, so ``Legal`` and `` Legal`` are two groups.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from workforce import catalog
from workforce.functions.formatting import dollars_text, grouped_number_text, timestamp_text
from workforce.functions.records import record_json
from workforce.operators import aggregates as agg
from workforce.operators.filters import filter_high_salary, filter_valid_ids, rejected_rows, write_validated
from workforce.operators.ordering import ascending, number_rows, preview_rows, sort_by_count
from workforce.operators.projections import LISTING_COLUMNS, assign_age_band, project_columns
from workforce.operators.scaling import scale_to_largest as scale_counts
from workforce.operators.sketches import approx_distinct, frequent_values
from workforce.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from workforce.workspace import new_work_dir

# The SQL form of id validation, shared by the statements below.
VALID_ID_CONDITION = "id IS NOT NULL AND id > 0"
# The listing order: id, then every other column, ascending with nulls last.
LISTING_ORDER = EMPLOYEE_COLUMNS


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.staff(spark, data_dir).select(*EMPLOYEE_COLUMNS)


def _valid_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ids(_staff(spark, data_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS total_records FROM staff"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row, as the dashboard snapshot's total_records."""
    return agg.count_rows(_staff(spark, data_dir), "total_records")


COUNT_KEYED_ROWS_SQL = "SELECT count(id) AS total FROM staff"


def count_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying an id of any sign, without other cleaning."""
    return agg.count_keyed_rows(_staff(spark, data_dir), "id", "total")


TOTAL_VALID_RECORDS_SQL = f"SELECT count(*) AS total_records FROM staff WHERE {VALID_ID_CONDITION}"


def total_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that survive id validation, the exploration report's total."""
    return agg.count_rows(_valid_staff(spark, data_dir), "total_records")


MEAN_SALARY_SQL = "SELECT coalesce(round(avg(salary), 2), 0.0) AS avg_salary FROM staff"


def mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean salary to two decimals, 0.0 when no salary is present."""
    return agg.mean_salary(_staff(spark, data_dir))


HIGH_SALARY_COUNT_SQL = "SELECT count(id) AS count FROM staff WHERE salary > 50000"


def high_salary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows earning strictly more than 50000, without other cleaning."""
    return agg.high_salary_count(_staff(spark, data_dir))


DISTINCT_DEPARTMENTS_SQL = "SELECT count(*) AS departments FROM (SELECT DISTINCT department FROM staff)"


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department groups on the dashboard, the missing department counting as one."""
    return agg.distinct_count(_staff(spark, data_dir), "department", "departments")


DEPARTMENT_COUNTS_SQL = """
SELECT department, count(*) AS count FROM staff GROUP BY department
ORDER BY count DESC, department ASC NULLS LAST
"""


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per department over all rows, largest first, for the dashboard's bars."""
    return sort_by_count(agg.frequency(_staff(spark, data_dir), "department"), "department")


CITY_DISTRIBUTION_SQL = f"""
SELECT city, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} GROUP BY city
ORDER BY count DESC, city ASC NULLS LAST
"""


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employees per city, largest first, ties by city."""
    return sort_by_count(agg.frequency(_valid_staff(spark, data_dir), "city"), "city")


CITY_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, city ASC NULLS LAST) AS position, city, count
FROM (SELECT city, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} GROUP BY city)
ORDER BY position
"""


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities numbered 1..N by valid headcount, largest first, ties by city."""
    counts = agg.frequency(_valid_staff(spark, data_dir), "city")
    return number_rows(counts, [F.col("count").desc(), F.col("city").asc_nulls_last()]).select(
        "position", "city", "count"
    )


SCALE_TO_LARGEST_SQL = """
WITH c AS (SELECT department, count(*) AS count FROM staff GROUP BY department)
SELECT department, count,
       CASE WHEN (SELECT max(count) FROM c) > 0
            THEN count / (SELECT max(count) FROM c) * 200 ELSE 30 END::DOUBLE AS bar
FROM c
"""


def scale_to_largest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's row count as a bar length out of 200 against the largest."""
    return scale_counts(agg.frequency(_staff(spark, data_dir), "department"))


DEPARTMENT_STATS_SQL = f"""
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM staff WHERE {VALID_ID_CONDITION} GROUP BY department
"""


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean, lowest and highest salary per department, cleaned rows."""
    return agg.salary_stats(_valid_staff(spark, data_dir), "department", count_name="employee_count")


DEPARTMENT_STATS_RAW_SQL = """
SELECT department, count(*) AS count, avg(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM staff GROUP BY department
"""


def department_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's department statistics over every row, header lines included."""
    return agg.salary_stats(_staff(spark, data_dir), "department")


DEPARTMENT_SUMMARY_SQL = """
SELECT department, count(id) AS emp_count, avg(salary) AS avg_salary FROM staff GROUP BY department
"""


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed headcount and mean salary per department over uncleaned rows.

    The count skips rows without an id, while the mean covers every row.
    """
    return agg.salary_stats(
        _staff(spark, data_dir), "department", count_name="emp_count", count_column="id", extremes=None
    )


_BAND_SQL = "CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' WHEN age >= 50 THEN 'Senior' END"
_BAND_NULL_SENIOR_SQL = "CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END"

AGE_BAND_STATS_SQL = f"""
SELECT {_BAND_SQL} AS age_group, count(*) AS count, avg(salary) AS avg_salary
FROM staff WHERE {VALID_ID_CONDITION} GROUP BY 1
"""


def age_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean salary per age band, cleaned rows; a null age is its own band."""
    banded = assign_age_band(_valid_staff(spark, data_dir))
    return agg.salary_stats(banded, "age_group", extremes=None)


AGE_BAND_STATS_NULL_SENIOR_SQL = f"""
SELECT {_BAND_NULL_SENIOR_SQL} AS age_group, count(*) AS count, avg(salary) AS avg_salary
FROM staff GROUP BY 1
"""


def age_band_stats_null_senior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's age bands over every row, a missing age counting as Senior."""
    banded = assign_age_band(_staff(spark, data_dir), null_label="Senior")
    return agg.salary_stats(banded, "age_group", extremes=None)


DEPARTMENT_AGE_BAND_STATS_SQL = f"""
SELECT department, {_BAND_SQL} AS age_group, count(*) AS count, avg(salary) AS avg_salary
FROM staff WHERE {VALID_ID_CONDITION} GROUP BY 1, 2
"""


def department_age_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean salary per department and age band, cleaned rows."""
    banded = assign_age_band(_valid_staff(spark, data_dir))
    return agg.salary_stats(banded, ["department", "age_group"], extremes=None)


HIGH_SALARY_BY_DEPARTMENT_SQL = f"""
SELECT department, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} AND salary > 50000 GROUP BY department
"""


def high_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employees earning strictly above 50000, per department."""
    return agg.frequency(filter_high_salary(_valid_staff(spark, data_dir)), "department")


CITY_DEPARTMENT_COUNTS_SQL = f"""
SELECT city, department, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} GROUP BY city, department
"""


def city_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employees per (city, department) pair."""
    return agg.frequency(_valid_staff(spark, data_dir), ["city", "department"])


HIGH_SALARY_CITY_DISTRIBUTION_SQL = f"""
SELECT city, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} AND salary > 50000 GROUP BY city
ORDER BY count DESC, city ASC NULLS LAST
"""


def high_salary_city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employees earning strictly above 50000 per city, largest first."""
    rows = filter_high_salary(_valid_staff(spark, data_dir))
    return sort_by_count(agg.frequency(rows, "city"), "city")


FILTER_VALID_IDS_SQL = f"SELECT * FROM staff WHERE {VALID_ID_CONDITION}"


def filter_valid_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose id is present and positive, repeated rows kept."""
    return _valid_staff(spark, data_dir)


REJECTED_ROWS_SQL = """
SELECT *, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'non_positive_id' END AS reason
FROM staff WHERE id IS NULL OR id <= 0
"""


def rejected_rows_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows id validation drops, with the reason, so they can be inspected.

    The cleaning pass writes the kept rows and, beside them, the rejected rows
    under ``out_dir``; the rejected output is read back.
    """
    out = out_dir or new_work_dir(spark, "validated")
    write_validated(_staff(spark, data_dir), out)
    schema = StructType(EMPLOYEE_SCHEMA.fields + [StructField("reason", StringType()), StructField("outcome", StringType())])
    written = spark.read.schema(schema).parquet(out)
    return written.where(F.col("outcome") == "rejected").select(*EMPLOYEE_COLUMNS, "reason")


def rejected_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows id validation drops, with the reason, computed without writing anything."""
    return rejected_rows(_staff(spark, data_dir))


FILTER_HIGH_SALARY_SQL = "SELECT * FROM staff WHERE salary > 50000"


def filter_high_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with salary strictly above 50000, uncleaned."""
    return filter_high_salary(_staff(spark, data_dir))


ASSIGN_AGE_BAND_SQL = f"SELECT *, {_BAND_SQL} AS age_group FROM staff"


def assign_age_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its age band; a null age gives a null band."""
    return assign_age_band(_staff(spark, data_dir))


ASSIGN_AGE_BAND_NULL_SENIOR_SQL = f"SELECT *, {_BAND_NULL_SENIOR_SQL} AS age_group FROM staff"


def assign_age_band_null_senior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the dashboard's age band, a missing age falling through to Senior."""
    return assign_age_band(_staff(spark, data_dir), null_label="Senior")


PROJECT_COLUMNS_SQL = "SELECT id AS employee_id, name, department, salary FROM staff"


def project_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing columns of every row: employee_id, name, department, salary."""
    return project_columns(_staff(spark, data_dir), LISTING_COLUMNS)


_LISTING_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in LISTING_ORDER)

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LISTING_ORDER_SQL}) AS INTEGER) AS position,
       id, name, department, salary
FROM staff ORDER BY {_LISTING_ORDER_SQL} LIMIT 5
"""


def preview_rows_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five rows in listing order, for the dashboard preview."""
    return preview_rows(
        _staff(spark, data_dir), ascending(LISTING_ORDER), ["id", "name", "department", "salary"], n
    )


NUMBERED_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY {_LISTING_ORDER_SQL}) AS position, *
FROM staff ORDER BY position
"""


def numbered_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row numbered from 1 in listing order, for the full records listing."""
    return number_rows(_staff(spark, data_dir), ascending(LISTING_ORDER))


def _report_time(at: dt.datetime | None):
    if at is None:
        return F.date_trunc("second", F.current_timestamp())
    return F.lit(at).cast("timestamp")


def format_report_columns(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Department statistics as display text, with the report time.

    The mean shows as dollars to two decimals, the extremes with thousands
    separators, and a group without salaries shows ``N/A``. ``at`` defaults to
    the current time, to the second.
    """
    stats = agg.salary_stats(_valid_staff(spark, data_dir), "department")
    return stats.select(
        "department",
        dollars_text("avg_salary").alias("avg_salary_text"),
        grouped_number_text("min_salary").alias("min_salary_text"),
        grouped_number_text("max_salary").alias("max_salary_text"),
        timestamp_text(_report_time(at)).alias("updated"),
    )


COUNTS_TO_MAP_SQL = """
SELECT map_from_entries(list(struct_pack(k := department, v := count) ORDER BY department))
       AS department_counts
FROM (SELECT coalesce(department, '(none)') AS department, count(*) AS count FROM staff GROUP BY 1)
"""


def counts_to_map(spark: SparkSession, data_dir: str, missing_label: str = "(none)") -> DataFrame:
    """Rows per department folded into one map; a missing department counts under the label."""
    return agg.counts_to_map(_staff(spark, data_dir), "department", missing_label)


def summary_snapshot(
    spark: SparkSession, data_dir: str, at: dt.datetime | None = None, missing_label: str = "(none)"
) -> DataFrame:
    """The dashboard snapshot in one scan: total rows, mean salary, rows per department, time."""
    snap = agg.snapshot(_staff(spark, data_dir), "department", missing_label)
    return snap.select("total_records", "avg_salary", "department_counts", _report_time(at).alias("last_update"))


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as one JSON object, null fields kept, for the records listing."""
    return _staff(spark, data_dir).select(record_json(EMPLOYEE_COLUMNS).alias("json"))


def approx_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cities among valid employees, within 5%."""
    return approx_distinct(_valid_staff(spark, data_dir), "city", "cities")


APPROX_TOP_CITIES_SQL = f"""
SELECT city, count(*) AS count FROM staff WHERE {VALID_ID_CONDITION} AND city IS NOT NULL GROUP BY city
HAVING count(*) >= 0.01 * (SELECT count(*) FROM staff WHERE {VALID_ID_CONDITION})
"""


def approx_top_cities(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cities holding at least one percent of valid rows, with their counts."""
    return frequent_values(_valid_staff(spark, data_dir), "city", min_share).select("city", "count")


HIRES_BY_YEAR_SQL = f"""
SELECT CAST(year(hire_date) AS INTEGER) AS year, count(DISTINCT id) AS hires
FROM staff WHERE {VALID_ID_CONDITION} GROUP BY year(hire_date)
"""


def hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees hired in each year, each id counted once a year; those without a hiring date have no year."""
    years = _valid_staff(spark, data_dir).groupBy(F.year("hire_date").alias("year"))
    return years.agg(F.count_distinct("id").alias("hires"))
