"""Reading employee CSV files from a folder, with the same typing as the landed-line readers."""

import os

import pytest

from workforce.sources.files import NoUsableFile, read_employee_files, read_first_available, read_header_files

# Made-up employee lines: a quoted name with a comma, a stray header, a byte-order
# mark, carriage returns, blank lines and bad values.
HEADERLESS = '\ufeff1,"Lee, Ann",29,Oslo,50000,Ops\r\nid,name,age,city,salary,department\r\n\r\n2,Bo,x, Lima ,52k,Lab\r\n'
DATED = 'id,name,age,city,salary,department,hire_date\n3,"Cy ""C""",31,Pune, 47000 ,Ops,2021-02-30\n4,Di,50,Oslo,1.2E5,Lab,2021-06-10\n'


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_headerless_files_quoted_and_plain(spark, scratch):
    _write(scratch, "a.csv", HEADERLESS)
    quoted = {tuple(r)[1:] for r in read_employee_files(spark, scratch).collect()}
    assert quoted == {
        (1, "Lee, Ann", 29, "Oslo", 50000.0, "Ops"),
        (2, "Bo", None, " Lima ", None, "Lab"),
        (None, "name", None, "city", None, "department"),
    }
    plain = {r.id: r for r in read_employee_files(spark, scratch, quoted=False).collect()}
    assert (plain[1].name, plain[1].age, plain[1].city, plain[1].salary) == ('"Lee', None, "29", None)


def test_header_files_map_by_name(spark, scratch):
    _write(scratch, "d.csv", DATED)
    got = {r.id: r for r in read_header_files(spark, scratch).collect()}
    assert (got[3].name, got[3].age, got[3].salary, got[3].hire_date) == ('Cy "C"', 31, 47000.0, None)
    assert (got[4].salary, str(got[4].hire_date)) == (120000.0, "2021-06-10")


def test_header_files_may_order_columns_differently(spark, scratch):
    # Made-up rows; the second file swaps age and city, lacks the salary and has a column of its own.
    _write(scratch, "a.csv", DATED)
    _write(scratch, "b.csv", "\n\ufeffID, City ,age,name,department,grade,hire_date,note\n7,Lima,44,Ed,Lab,B,2020-01-02,x\n")
    got = {r.id: r for r in read_header_files(spark, scratch).collect()}
    assert (got[4].age, got[4].city, got[4].salary) == (50, "Oslo", 120000.0)
    assert (got[7].age, got[7].city, got[7].name, got[7].salary, str(got[7].hire_date)) == (44, "Lima", "Ed", None, "2020-01-02")


def test_first_available_file(spark, scratch):
    empty = _write(scratch, "empty.csv", "\n\r\n")
    good = _write(scratch, "good.csv", HEADERLESS)
    missing = os.path.join(scratch, "missing.csv")
    got = read_first_available(spark, [missing, empty, good])
    assert {r.source.rsplit("/", 1)[-1] for r in got.collect()} == {"good.csv"}
    assert got.count() == 3
    with pytest.raises(NoUsableFile) as err:
        read_first_available(spark, [missing, empty])
    assert "missing" in str(err.value) and "no non-blank line" in str(err.value)


def test_first_available_file_default(spark, scratch):
    default = spark.createDataFrame(
        [(1, "Ann", 30, "Oslo", 50000.0, "Ops")],
        "id BIGINT, name STRING, age INT, city STRING, salary DOUBLE, department STRING",
    )
    got = read_first_available(spark, [os.path.join(scratch, "missing.csv")], default=default).collect()
    assert [(r.source, r.id) for r in got] == [("default", 1)]
