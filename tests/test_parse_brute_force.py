"""Spark line parsers against a plain-Python parser over the stored line tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelgrid.sources import lines as L
from reelgrid.sources.tables import read_stored


def _csv_fields(text: str):
    """Split one CSV line by the rules: quoted fields with doubled quotes, or plain ones."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def _valid_id(s: str) -> bool:
    return s.isascii() and s.isdigit() and 1 <= int(s) <= 2147483647


def _number(s: str) -> bool:
    head, _, tail = s.partition(".")
    return (head.isascii() and head.isdigit()
            and ("." not in s or (tail.isascii() and tail.isdigit())))


def brute_movies(rows):
    out, bad = {}, {}
    for name, no, raw in rows:
        fmt = "csv" if name.endswith("csv") else "dat" if name.endswith("dat") else None
        if fmt is None:
            continue
        text = raw.decode("iso-8859-1") if fmt == "dat" else raw.decode("utf-8", "replace")
        body = text[:-1] if text.endswith("\r") else text
        if (fmt == "csv" and no == 1) or body == "":
            continue
        if fmt == "csv":
            f = _csv_fields(body)
            if f is None or len(f) != 3:
                bad[(name, no)] = "malformed"
                continue
            mid, title, genres = f
        else:
            first = body.find("::")
            last = body.rfind("::")
            if first < 0 or last < first + 2:
                bad[(name, no)] = "malformed"
                continue
            mid, title, genres = body[:first], body[first + 2:last], body[last + 2:]
            if len(title) >= 2 and title[0] == '"' and title[-1] == '"':
                title = title[1:-1]
        if not _valid_id(mid):
            bad[(name, no)] = "bad_id"
            continue
        out[(name, no)] = (int(mid), title, genres.split("|"))
    return out, bad


def brute_ratings(rows):
    out, bad = {}, {}
    for name, no, line in rows:
        fmt = "csv" if name.endswith("csv") else "dat" if name.endswith("dat") else None
        if fmt is None:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if (fmt == "csv" and no == 1) or body == "":
            continue
        f = body.split("," if fmt == "csv" else "::")
        if len(f) != 4:
            bad[(name, no)] = "field_count"
        elif not (_valid_id(f[0]) and _valid_id(f[1])):
            bad[(name, no)] = "bad_id"
        elif not _number(f[2]):
            bad[(name, no)] = "bad_rating"
        elif not _number(f[3]):
            bad[(name, no)] = "bad_timestamp"
        else:
            micros = int(Decimal(f[3]).quantize(Decimal("0.000001")) * 1_000_000)
            out[(name, no)] = (int(f[0]), int(f[1]), float(f[2]), micros)
    return out, bad


def _micros(ts):
    return round(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movie_parsers_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_stored(spark, data_dir, "movie_lines")
    want, want_bad = brute_movies([(r.file_name, r.line_no, bytes(r.raw)) for r in lines.collect()])
    got = {(r.file_name, r.line_no): (r.movieid, r.title, list(r.genres))
           for r in L.parse_movie_lines(lines).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in L.bad_movie_lines(lines).collect()}
    assert got == want
    assert got_bad == want_bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_parsers_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_stored(spark, data_dir, "rating_lines")
    want, want_bad = brute_ratings([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    got = {(r.file_name, r.line_no): (r.userid, r.movieid, r.rating, _micros(r.ts))
           for r in L.parse_rating_lines(lines).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in L.bad_rating_lines(lines).collect()}
    assert got == want
    assert got_bad == want_bad
