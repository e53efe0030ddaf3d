"""Feed line parsing against a plain-Python reading of the same rules."""

import re

import pytest
from snapcount.plans.forest_study import fitted_forest
from snapcount.sources.tables import read_table

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def split_fields(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [re.sub(r"^\s+", "", f) for f in out]


def int_ok(f):
    if f in ("", "NA"):
        return True
    return bool(INT.match(f)) and -(2**63) <= int(f) < 2**63


def classify(line_no, line):
    if line_no == 1:
        return "header", None
    if re.fullmatch(r"\s*", line):
        return "blank", None
    fields = split_fields(line)
    if len(fields) != 9:
        return "field_count", fields
    if not all(int_ok(fields[i - 1]) for i in (1, 4, 5, 6, 7, 8)):
        return "bad_integer", fields
    return "parsed", fields


def brute(lines):
    parsed, rejected, kinds = {}, {}, {}
    for r in lines:
        kind, fields = classify(r["line_no"], r["line"])
        key = (r["file_name"], r["line_no"])
        kinds[key] = kind
        if kind == "parsed":
            vals = [None if f in ("", "NA") else f for f in fields]
            for i in (0, 3, 4, 5, 6, 7):
                vals[i] = None if vals[i] is None else int(vals[i])
            parsed[key] = tuple(vals)
        elif kind in ("field_count", "bad_integer"):
            rejected[key] = kind
    return parsed, rejected, kinds


def test_duplicate_files_match_plain_python(spark, medium):
    from snapcount.plans import feed as feed_jobs

    rows = read_table(spark, medium, "feed_lines").collect()
    files = {}
    arrived = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
        arrived[r["file_name"]] = r["arrived_at"]
    groups = {}
    for name, lines in files.items():
        groups.setdefault(tuple(sorted(lines)), []).append(name)
    want = {}
    for names in groups.values():
        if len(names) > 1:
            first = min(names, key=lambda n: (arrived[n], n))
            for n in names:
                want[n] = (first, len(names))
    got = {r["file_name"]: (r["original"], r["n_copies"]) for r in feed_jobs.duplicate_feed_files(spark, medium).collect()}
    assert got == want
