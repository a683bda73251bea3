"""Counts and salary statistics, whole-table and grouped.

A null grouping key forms one group. Means, minima and maxima ignore nulls and
are null for a group without values. Spark aggregates partially on each
partition before the shuffle, so a key holding a large share of the rows costs
one partial row per partition, not a hot task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.operators.filters import HIGH_SALARY_THRESHOLD


def row_count(count_column: str | None = None) -> Column:
    """Count all rows, or only rows where ``count_column`` is not null."""
    return F.count(F.lit(1)) if count_column is None else F.count(F.col(count_column))


def count_rows(df: DataFrame, name: str = "total_records") -> DataFrame:
    """One row holding the number of rows; an empty input gives 0."""
    return df.agg(row_count().alias(name))


def count_keyed_rows(df: DataFrame, id_col: str = "id", name: str = "total") -> DataFrame:
    """One row holding the number of rows with a non-null id, whatever its sign."""
    return df.agg(row_count(id_col).alias(name))


def rounded_mean(value: Column, digits: int = 2, default: float = 0.0) -> Column:
    """Mean rounded half-up, or ``default`` when there is no value."""
    return F.coalesce(F.round(F.avg(value), digits), F.lit(default))


def mean_salary(df: DataFrame, salary_col: str = "salary", name: str = "avg_salary") -> DataFrame:
    """One row: the mean of non-null salaries to two decimals, 0.0 when there is none."""
    return df.agg(rounded_mean(F.col(salary_col)).alias(name))


def high_salary_count(
    df: DataFrame,
    threshold: float = HIGH_SALARY_THRESHOLD,
    salary_col: str = "salary",
    id_col: str = "id",
    name: str = "count",
) -> DataFrame:
    """One row: keyed rows earning strictly above the threshold (0 when none)."""
    return df.where(F.col(salary_col) > F.lit(threshold)).agg(row_count(id_col).alias(name))


def salary_stats(
    df: DataFrame,
    keys: Sequence[str] | str,
    count_name: str = "count",
    count_column: str | None = None,
    mean_name: str = "avg_salary",
    extremes: tuple[str, str] | None = ("min_salary", "max_salary"),
    salary_col: str = "salary",
) -> DataFrame:
    """Per group: a row count, the mean salary and, optionally, the lowest and highest.

    ``count_column`` counts only rows where that column is present (a keyed
    count); the mean always covers every row of the group. One operator serves
    the department, age-band and summary reports.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    salary = F.col(salary_col)
    aggs = [row_count(count_column).alias(count_name), F.avg(salary).alias(mean_name)]
    if extremes is not None:
        aggs += [F.min(salary).alias(extremes[0]), F.max(salary).alias(extremes[1])]
    return df.groupBy(*keys).agg(*aggs)


def frequency(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Rows per distinct key value (or value combination)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(row_count().alias(name))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct values, compared as exact text, a null counting as one value."""
    return df.select(column).distinct().agg(row_count().alias(name))


def counts_to_map(
    df: DataFrame, key: str, missing_label: str = "(none)", name: str = "department_counts"
) -> DataFrame:
    """Fold per-key row counts into one map from key to count.

    A null key is renamed ``missing_label`` before counting, so it merges with
    a key literally named that way and map keys stay unique. Only the grouped
    counts, one row per key, meet in the final single-row aggregate.
    """
    counts = frequency(df.select(F.coalesce(F.col(key), F.lit(missing_label)).alias(key)), key)
    return counts.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("count"))))).alias(name)
    )


def snapshot(
    df: DataFrame, key: str = "department", missing_label: str = "(none)", salary_col: str = "salary"
) -> DataFrame:
    """One row: total rows, mean salary to two decimals, and rows per key as a map.

    Per key it keeps the row count, the salary sum and the number of salaries,
    then rolls those up in a second, tiny aggregate: the mean is the total
    salary over the number of salaries, never a mean of means. A null key is
    renamed ``missing_label`` so map keys stay unique.
    """
    rows = df.select(F.coalesce(F.col(key), F.lit(missing_label)).alias(key), F.col(salary_col).alias("salary"))
    per_key = rows.groupBy(key).agg(
        row_count().alias("count"), F.sum("salary").alias("salary_sum"), F.count("salary").alias("salaries")
    )
    mean = F.try_divide(F.sum("salary_sum"), F.sum("salaries"))
    counts = F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("count")))))
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.round(mean, 2), F.lit(0.0)).alias("avg_salary"),
        F.coalesce(counts, F.create_map().cast("map<string,bigint>")).alias(f"{key}_counts"),
    )
