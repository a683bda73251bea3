"""Plain-Python versions of the line readers, used as independent checks."""

import csv
import datetime as dt
import math
import re

import pandas as pd

INTEGER = re.compile(r"\s*([+-]?[0-9]+)\s*")
DECIMAL = re.compile(r"\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*")
FIELDS = ["id", "name", "age", "city", "salary", "department"]


def to_int(text, bits):
    if text is None:
        return None
    m = INTEGER.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_float(text):
    if text is None:
        return None
    m = DECIMAL.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def to_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


TYPERS = {
    "id": lambda t: to_int(t, 64),
    "name": lambda t: t or None,
    "age": lambda t: to_int(t, 32),
    "city": lambda t: t or None,
    "salary": to_float,
    "department": lambda t: t or None,
    "hire_date": to_date,
}


def clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return line


def split(line, quoted):
    return next(csv.reader([line])) if quoted else line.split(",")


def load(folder):
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    lines = pd.read_parquet(f"{folder}/staff_lines.parquet")
    return files, lines


def positional_rows(folder, dataset="employees", quoted=True):
    files, lines = load(folder)
    chosen = set(files.loc[files.dataset == dataset, "file_name"])
    out = []
    for f, n, line in zip(lines.file_name, lines.line_no, lines.line):
        if f not in chosen:
            continue
        text = clean(line)
        if text.strip() == "":
            continue
        parts = (split(text, quoted) + [None] * 6)[:6]
        out.append((f, n, *[TYPERS[k](v) for k, v in zip(FIELDS, parts)]))
    return out


def header_rows(folder, dataset="employees_dated"):
    files, lines = load(folder)
    chosen = set(files.loc[files.dataset == dataset, "file_name"])
    lines = lines[lines.file_name.isin(chosen)].sort_values(["file_name", "line_no"])
    headers = {}
    for f, n, line in zip(lines.file_name, lines.line_no, lines.line):
        if n == 1:
            text = clean(line)
            if text.strip():
                headers[f] = [h.strip().lower() for h in split(text, True)]
    out = []
    names = FIELDS + ["hire_date"]
    for f, n, line in zip(lines.file_name, lines.line_no, lines.line):
        text = clean(line)
        if n == 1 or text.strip() == "":
            continue
        parts = split(text, True)
        header = headers.get(f, [])
        values = []
        for k in names:
            i = header.index(k) if k in header else None
            values.append(TYPERS[k](parts[i] if i is not None and i < len(parts) else None))
        out.append((f, n, *values))
    return out
