"""One current record for each employee, merged from all landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from workforce.sources.landed import FIELD_PARSERS, named_field, split_lines
from workforce.workspace import new_work_dir


def newest_values(records: DataFrame) -> DataFrame:
    """One row for each positive ``id``; every other column comes from the newest record that has it.

    Newest means written last, then the greatest file name, then the last line. A file that
    lacks a column therefore erases nothing, files may land in any order, and reading one
    twice changes nothing. The values combine before the shuffle, so an employee with very
    many records is no burden.
    """
    age = F.struct("created_at", "file_name", "line_no")
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in EMPLOYEE_COLUMNS if c != "id"]
    return records.where("id > 0").groupBy("id").agg(*newest)


def employee_master_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed files of both layouts into ``employees``, one record per employee.

    Records without a positive id go to ``quarantine`` with their file, line number and line,
    for someone to mend. Returns the merged table. Existing folders are an error.
    """
    out = out_dir or new_work_dir(spark, "employee-master")
    records = split_lines(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir)).where("kind = 'record'")
    typed = [FIELD_PARSERS[c](named_field(c)).alias(c) for c in EMPLOYEE_COLUMNS]
    # A generated row keeps filters on its columns from repeating the parsing below it.
    parsed = records.select("created_at", "file_name", "line_no", "line", F.inline(F.array(F.struct(*typed))))
    newest_values(parsed).write.parquet(f"{out}/employees")
    unkeyed = parsed.where("id IS NULL OR id <= 0")
    unkeyed.select("file_name", "line_no", "line").write.parquet(f"{out}/quarantine")
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(f"{out}/employees")
