"""CSV manifest jobs against a character-level reference parser written here."""

import collections

import duckdb
import pytest

from sparkfold.plans import manifest as M
from sparkfold.plans.collection import FIELDS, KEY, KEYED_FIELDS
from sparkfold.sources import csv_text
from sparkfold.sources.csv_text import parse_records
from tests.conftest import rows_of


def brute_parse(content):
    """Records of one CSV text, by walking it one character at a time."""
    if content.startswith("﻿"):
        content = content[1:]
    records, fields, field, quoted, i = [], [], [], False, 0
    ends = []
    started = False
    while i < len(content):
        ch = content[i]
        started = True
        if quoted:
            if ch == '"' and content[i + 1:i + 2] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"' and not field:
            quoted = True
        elif ch == ",":
            fields.append("".join(field))
            field = []
        elif ch == "\n" or (ch == "\r" and content[i + 1:i + 2] == "\n"):
            crlf = ch == "\r"
            if crlf:
                i += 1
            fields.append("".join(field))
            records.append(fields)
            ends.append(crlf)
            fields, field, started = [], [], False
        else:
            field.append(ch)
        i += 1
    if started:
        fields.append("".join(field))
        records.append(fields)
        ends.append(False)
    return records, ends


def files(root):
    con = duckdb.connect()
    return con.sql(f"SELECT file_id, file_name, uploaded_at, content FROM "
                   f"read_parquet('{root}/manifest_files.parquet') ORDER BY file_id").fetchall()


@pytest.mark.parametrize("content", [
    'a,b\n1,"x, ""y"""\n',
    'a,b\r\n1,"line\r\nbreak"\r\n2,3',
    '﻿A,B\n,\n\n3\n4,5,6\n',
    'a\n"q"uoted\n "lead",x\n',
])
def test_parser_matches_brute(content):
    # Made-up CSV snippets for the test: quoting, CRLF, BOM, blank and ragged rows.
    got = [f for f, _ in parse_records(content)]
    want, _ = brute_parse(content)
    assert got == want


def test_parser_on_uploaded_files(root):
    for _, _, _, content in files(root):
        got = [(f, e) for f, e in parse_records(content)]
        want_records, want_ends = brute_parse(content)
        assert got == list(zip(want_records, want_ends))


def _expected_load(root):
    latest = {}
    for fid, _, uploaded, content in files(root):
        recs, _ = brute_parse(content)
        header = [h.lower() for h in recs[0]]
        for no, rec in enumerate(recs[1:], start=1):
            vals = {}
            for name in KEYED_FIELDS:
                if name in header:
                    idx = header.index(name)
                    vals[name] = rec[idx] if idx < len(rec) else ""
                else:
                    vals[name] = None
            if not vals[KEY]:
                continue
            order = (uploaded, fid, no)
            if vals[KEY] not in latest or latest[vals[KEY]][0] < order:
                latest[vals[KEY]] = (order, vals)
    return latest


def test_load_manifest_csv(spark, root):
    df = M.load_manifest_csv(spark, root)
    assert df.columns == KEYED_FIELDS + ["file_id", "record_no"]
    latest = _expected_load(root)
    want = sorted((tuple(v[c] for c in KEYED_FIELDS) + (o[1], o[2]) for o, v in latest.values()),
                  key=repr)
    assert rows_of(df) == want


def test_manifest_row_issues(spark, root):
    want = []
    for fid, _, _, content in files(root):
        recs, _ = brute_parse(content)
        header = [h.lower() for h in recs[0]]
        for no, rec in enumerate(recs[1:], start=1):
            if len(rec) < len(header):
                want.append((fid, no, "short", len(rec), len(header)))
            if len(rec) > len(header):
                want.append((fid, no, "long", len(rec), len(header)))
            idx = header.index(KEY) if KEY in header else None
            if idx is None or idx >= len(rec) or rec[idx] == "":
                want.append((fid, no, "blank_key", len(rec), len(header)))
    assert rows_of(M.manifest_row_issues(spark, root)) == sorted(want, key=repr)


def test_manifest_header_audit(spark, root):
    rows = files(root)
    headers = {fid: [h.lower() for h in brute_parse(c)[0][0]] for fid, _, _, c in rows}
    union = set().union(*headers.values())
    want = []
    for fid, name, _, content in rows:
        recs, ends = brute_parse(content)
        dup = min((f for f, _, _, c in rows if c == content and f != fid), default=None)
        want.append((fid, name, tuple(headers[fid]), len(recs) - 1, content.startswith("﻿"),
                     ends[0], tuple(sorted(union - set(headers[fid]))),
                     dup if dup is not None and dup < fid else None))
    assert rows_of(M.manifest_header_audit(spark, root)) == sorted(want, key=repr)


def test_profile_manifest_records(spark, root):
    rows = files(root)
    parsed = {fid: brute_parse(c)[0] for fid, _, _, c in rows}
    union = set().union(*[{h.lower() for h in r[0]} for r in parsed.values()])
    counts = collections.Counter()
    for recs in parsed.values():
        header = [h.lower() for h in recs[0]]
        for rec in recs[1:]:
            for name in union:
                if name in header:
                    idx = header.index(name)
                    counts[(name, rec[idx] if idx < len(rec) else "")] += 1
                else:
                    counts[(name, None)] += 1
    want = sorted(((f, v, c) for (f, v), c in counts.items() if c >= 2), key=repr)
    assert rows_of(M.profile_manifest_records(spark, root)) == want


def test_upsert_and_replace(spark, root):
    merged = {r.passengerid: r for r in M.upsert_manifest_into_passengers(spark, root).collect()}
    latest = _expected_load(root)
    con = duckdb.connect()
    stored = {r[0]: r for r in con.sql(
        f"SELECT passengerid, {', '.join(FIELDS)} FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"passengerid ORDER BY load_seq DESC) rn FROM read_parquet('{root}/passengers.parquet')) WHERE rn = 1"
    ).fetchall()}
    assert set(merged) == set(stored) | set(latest)
    for pid, row in merged.items():
        if pid in latest:
            assert row.source == "manifest"
            assert [row[c] for c in KEYED_FIELDS] == [latest[pid][1][c] for c in KEYED_FIELDS]
        else:
            assert row.source == "collection"
            assert tuple(row[c] for c in KEYED_FIELDS) == stored[pid]
    replaced = {r.passengerid for r in M.passengers_to_replace(spark, root).collect()}
    assert replaced == set(stored) & set(latest)


def test_lone_carriage_returns_stay_in_the_value():
    # Text made up for the test: a CR inside an unquoted field, in quotes and at the end.
    text = 'id,name\r\nx\ry,2\r\n3,"a\rb"\nx,2\r'
    assert [fields for fields, _ in csv_text.parse_records(text)] == [
        ["id", "name"], ["x\ry", "2"], ["3", "a\rb"], ["x", "2\r"]]


def test_read_csv_refuses_colliding_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,Age,age\n1,2,3\n")
    with pytest.raises(ValueError):
        csv_text.read_csv(spark, str(tmp_path / "a.csv"))


def waiting(root):
    """``file_id, file_name, uploaded_at, header, records by name`` of every waiting file."""
    con = duckdb.connect()
    for file_id, name, uploaded, content in con.sql(
            f"SELECT file_id, file_name, uploaded_at, content FROM read_parquet('{root}/staged_files.parquet')").fetchall():
        recs = brute_parse(content)[0] or [[]]
        yield file_id, name, uploaded, [h.lower() for h in recs[0]], recs[1:]


def _value(header, rec, name):
    return (rec + [""] * len(header))[header.index(name)] if name in header else None


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_staged_load_report(spark, request, folder):
    root = request.getfixturevalue(folder)
    last, want = {}, []
    for fid, _, uploaded, header, recs in waiting(root):
        if len(set(header)) == len(header):
            for no, rec in enumerate(recs):
                key = _value(header, rec, KEY)
                if key:
                    last[key] = max(last.get(key, (uploaded, fid, no)), (uploaded, fid, no))
    stored = collections.Counter(fid for _, fid, _ in last.values())
    for fid, name, _, header, recs in waiting(root):
        clashing = tuple(sorted(h for h, n in collections.Counter(header).items() if n > 1))
        keyed = 0 if clashing else sum(bool(_value(header, rec, KEY)) for rec in recs)
        want.append((fid, name, clashing, len(recs), sum(len(r) < len(header) for r in recs),
                     sum(len(r) > len(header) for r in recs), 0 if clashing else len(recs) - keyed,
                     keyed - stored[fid], stored[fid]))
    assert rows_of(M.staged_load_report(spark, root)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_manifest_load_diff(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    current = {r[0]: r[1:] for r in con.sql(
        f"SELECT passengerid, {', '.join(FIELDS)} FROM read_parquet('{root}/passengers.parquet') ORDER BY load_seq").fetchall()}
    want = {}
    for fid, _, _, header, recs in waiting(root):
        for rec in recs if len(set(header)) == len(header) else ():
            key = _value(header, rec, KEY)
            if key:
                changed = tuple(sorted(f for f, old in zip(FIELDS, current.get(key, ()))
                                       if _value(header, rec, f) != old))
                want[fid, key] = (fid, key, "add" if key not in current else "change" if changed else "same", changed)
    assert rows_of(M.manifest_load_diff(spark, root)) == sorted(want.values(), key=repr)


def test_rebuilt_collection(spark, root):
    assert rows_of(M.rebuilt_collection(spark, root)) == rows_of(M.load_manifest_csv(spark, root))
