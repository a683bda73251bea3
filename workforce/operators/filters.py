"""Row filters of the cleaning step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_SALARY_THRESHOLD = 50000.0


def valid_id(id_col: str = "id") -> Column:
    """True when the id is present and positive.

    A header line read as data has a null id, so this also drops headers.
    """
    return F.col(id_col).isNotNull() & (F.col(id_col) > 0)


def filter_valid_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep rows whose id is present and positive; repeated rows are kept."""
    return df.where(valid_id(id_col))


def rejected_rows(df: DataFrame, id_col: str = "id", reason_col: str = "reason") -> DataFrame:
    """The rows that id validation drops, with the reason for each.

    ``missing_id`` marks a null id and ``non_positive_id`` an id of 0 or below.
    Together with :func:`filter_valid_ids` the rows are exactly the input.
    """
    reason = rejection_reason(id_col)
    return df.where(reason.isNotNull()).withColumn(reason_col, reason)


def rejection_reason(id_col: str = "id") -> Column:
    """Why id validation drops a row, or null for a row it keeps."""
    ident = F.col(id_col)
    return F.when(ident.isNull(), F.lit("missing_id")).when(ident <= 0, F.lit("non_positive_id"))


def write_validated(
    df: DataFrame, path: str, id_col: str = "id", reason_col: str = "reason", outcome_col: str = "outcome"
) -> None:
    """Write cleaned and rejected rows side by side in one pass over the input.

    Rows land in ``path/outcome=kept`` or ``path/outcome=rejected``; rejected
    rows carry their reason. Readers of either output prune to its folder.
    """
    reason = rejection_reason(id_col)
    outcome = F.when(reason.isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    (
        df.withColumn(reason_col, reason)
        .withColumn(outcome_col, outcome)
        .write.mode("errorifexists")
        .partitionBy(outcome_col)
        .parquet(path)
    )


def filter_high_salary(
    df: DataFrame, threshold: float = HIGH_SALARY_THRESHOLD, salary_col: str = "salary"
) -> DataFrame:
    """Keep rows whose salary is strictly above the threshold; null salaries drop out."""
    return df.where(F.col(salary_col) > F.lit(threshold))
