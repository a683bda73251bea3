"""Schemas of the employee record, its document form and the landed-file tables."""

from pyspark.sql import types as T

# The six positional fields of a headerless employee file, in file order.
EMPLOYEE_FIELDS = ["id", "name", "age", "city", "salary", "department"]

# The typed employee record; the seven-column form adds the hiring date.
EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("department", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]
)

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields]

# A document of the employee collection: fields are matched by name, and
# hire_date is kept as the text the producer wrote.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("hire_date", T.StringType()),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]

# A document of the results collection written by the export job.
RESULT_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("department", T.StringType()),
        T.StructField("emp_count", T.LongType()),
        T.StructField("avg_salary", T.DoubleType()),
    ]
)

# A document of the same collection that dates its summary.
DATED_RESULT_SCHEMA = T.StructType([T.StructField("timestamp", T.TimestampType()), *RESULT_DOCUMENT_SCHEMA.fields])

# The two landed datasets: headerless six-field files, and files with a
# header line and a seventh field holding the hiring date.
HEADERLESS_DATASET = "employees"
DATED_DATASET = "employees_dated"
