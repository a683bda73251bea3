"""Writing the employee table: delimited folders and the department-clustered layout."""

from pyspark.sql import DataFrame, SparkSession

from workforce import catalog
from workforce.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from workforce.sinks.clustered import department_salary_range, read_clustered, write_clustered
from workforce.sinks.delimited import read_delimited, write_delimited
from workforce.workspace import new_work_dir


# Both write-and-read-back jobs return the employee table unchanged.
WRITE_DELIMITED_SQL = "SELECT id, name, age, city, salary, department, hire_date FROM staff"
CLUSTERED_LAYOUT_JOB_SQL = WRITE_DELIMITED_SQL

CLUSTERED_DEPARTMENT_LOOKUP_SQL = """
SELECT id, name, age, city, salary, department, hire_date FROM staff
WHERE department = 'Engineering' AND salary BETWEEN 40000 AND 60000
"""


def write_delimited_staff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the employee table as headerless CSV part files and read it back."""
    path = out_dir or new_work_dir(spark, "delimited")
    write_delimited(catalog.staff(spark, data_dir).select(*EMPLOYEE_COLUMNS), path)
    return read_delimited(spark, path, EMPLOYEE_SCHEMA)


def clustered_layout_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the employee table partitioned by department and sorted by salary and age; read it back."""
    path = out_dir or new_work_dir(spark, "clustered")
    write_clustered(catalog.staff(spark, data_dir).select(*EMPLOYEE_COLUMNS), path)
    return read_clustered(spark, path, EMPLOYEE_SCHEMA)


def clustered_department_lookup(
    spark: SparkSession,
    data_dir: str,
    department: str = "Engineering",
    low: float = 40000.0,
    high: float = 60000.0,
    table_dir: str | None = None,
) -> DataFrame:
    """Employees of one department within a salary range, read from the clustered table.

    Without ``table_dir`` the clustered table is first laid out from the data
    folder's employee table.
    """
    if table_dir is None:
        table_dir = new_work_dir(spark, "clustered")
        write_clustered(catalog.staff(spark, data_dir).select(*EMPLOYEE_COLUMNS), table_dir)
    return department_salary_range(read_clustered(spark, table_dir, EMPLOYEE_SCHEMA), department, low, high)
