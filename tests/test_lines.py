"""Line parsers on hand-made files, including malformed and unusual lines.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from reelgrid.sources import lines as L


def movie_lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def rating_lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


CSV_MOVIES = [
    "movieId,title,genres",
    "1,Paper Moons (1995),Comedy|Drama",
    '2,"Harbor, The (2001)",Drama',
    '3,"Say ""Hi"" (2002)",Comedy|Romance',
    "4,Café Été (1999),(no genres listed)",
    "5,Orbit: Part II (2010),Sci-Fi||drama| Drama|Sci-Fi",
    "",
    "6,Only Two Fields (1990)",
    '7,"Open Quote (1977),Comedy',
    "8a,Bad Id (1990),Drama",
    "0,Zero Id (1990),Drama",
    "99999999999,Huge Id (1990),Drama",
    "9,Windows Line (2003),Drama\r",
]

DAT_MOVIES = [
    "1::Paper Moons (1995)::Comedy|Drama",
    '2::"Harbor, The (2001)"::Drama',
    "4::Café Été (1999)::Drama",
    "6::Left::Right (2004)::Action",
    '7::"Quoted" Start (1988)::War',
    "8::Colon:::Horror",
    "9::No Genres Here (1983)",
    "x9::Bad (1990)::Drama",
    "",
]


def test_parse_movie_csv(spark):
    rows = [("movies.csv", i + 1, s.encode("utf-8")) for i, s in enumerate(CSV_MOVIES)]
    got = {r.movieid: (r.title, list(r.genres))
           for r in L.parse_movie_lines(movie_lines(spark, rows), "csv").collect()}
    assert got == {
        1: ("Paper Moons (1995)", ["Comedy", "Drama"]),
        2: ("Harbor, The (2001)", ["Drama"]),
        3: ('Say "Hi" (2002)', ["Comedy", "Romance"]),
        4: ("Café Été (1999)", ["(no genres listed)"]),
        5: ("Orbit: Part II (2010)", ["Sci-Fi", "", "drama", " Drama", "Sci-Fi"]),
        9: ("Windows Line (2003)", ["Drama"]),
    }
    bad = {r.line_no: r.reason for r in L.bad_movie_lines(movie_lines(spark, rows)).collect()}
    assert bad == {8: "malformed", 9: "malformed", 10: "bad_id", 11: "bad_id", 12: "bad_id"}


def test_parse_movie_dat_latin1(spark):
    rows = [("movies.dat", i + 1, s.encode("iso-8859-1")) for i, s in enumerate(DAT_MOVIES)]
    got = {r.movieid: r.title for r in L.parse_movie_lines(movie_lines(spark, rows)).collect()}
    assert got == {1: "Paper Moons (1995)", 2: "Harbor, The (2001)", 4: "Café Été (1999)",
                   6: "Left::Right (2004)", 7: '"Quoted" Start (1988)', 8: "Colon:"}
    bad = {r.line_no: r.reason for r in L.bad_movie_lines(movie_lines(spark, rows)).collect()}
    assert bad == {7: "malformed", 8: "bad_id"}


def test_decode_round_trip_and_invalid_utf8(spark):
    text = "Ångström Façade (1926)::Drama"
    rows = [("movies.dat", 1, text.encode("iso-8859-1")),
            ("movies.csv", 1, "Ελληνικά,x".encode("utf-8")),
            ("movies.csv", 2, b"bad \xff byte"),
            ("notes.txt", 1, "plain".encode("utf-8"))]
    got = {(r.file_name, r.line_no): r.text
           for r in L.decode_movie_lines(movie_lines(spark, rows)).collect()}
    assert got[("movies.dat", 1)] == text
    assert got[("movies.dat", 1)].encode("iso-8859-1") == text.encode("iso-8859-1")
    assert got[("movies.csv", 1)] == "Ελληνικά,x"
    assert got[("movies.csv", 2)] == "bad � byte"
    assert got[("notes.txt", 1)] == "plain"


RATING_CASES = [
    ("userId,movieId,rating,timestamp", None),
    ("1,1,4.0,1000000000", "ok"),
    ("x,1,4.0,1000000000", "bad_id"),
    ("1,2,4.0", "field_count"),
    ("1,4,4.0,1000000000,9", "field_count"),
    ("3000000000,1,4.0,1000000000", "bad_id"),
    ("1,3,,1000000000", "bad_rating"),
    ("-5,1,4.0,1000000000", "bad_id"),
    ("2,1,3.5,1000000000.5", "ok"),
    ("", None),
    ("\r", None),
    ("1,1,abc,852089145", "bad_rating"),
    ("1,1,4,2001-09-09", "bad_timestamp"),
    ("0,1,4,852089145", "bad_id"),
    ("userId,movieId,rating,timestamp", "bad_id"),
    ("7,8,10,852089145\r", "ok"),
    ("1, 2,4.0,1000000000", "bad_id"),
]


def test_parse_ratings_csv_and_reasons(spark):
    rows = [("r.csv", i + 1, s) for i, (s, _) in enumerate(RATING_CASES)]
    df = rating_lines(spark, rows)
    parsed = {r.line_no: r for r in L.parse_rating_lines(df).collect()}
    bad = {r.line_no: r.reason for r in L.bad_rating_lines(df).collect()}
    for i, (_, verdict) in enumerate(RATING_CASES):
        n = i + 1
        if verdict is None:
            assert n not in parsed and n not in bad
        elif verdict == "ok":
            assert n in parsed and n not in bad
        else:
            assert bad.get(n) == verdict and n not in parsed
    first = parsed[2]
    assert (first.userid, first.movieid, first.rating) == (1, 1, 4.0)
    assert first.ts.replace(tzinfo=dt.timezone.utc).timestamp() == 1_000_000_000
    half = parsed[9]
    assert half.ts.replace(tzinfo=dt.timezone.utc).timestamp() == 1_000_000_000.5
    assert parsed[16].rating == 10.0


def test_same_data_both_formats(spark):
    csv = ["userId,movieId,rating,timestamp", "1,1,4.0,1000000000", "3,2,4.5,1000000300.25"]
    dat = ["1::1::4.0::1000000000", "3::2::4.5::1000000300.25"]
    rows = ([("a.csv", i + 1, s) for i, s in enumerate(csv)]
            + [("b.dat", i + 1, s) for i, s in enumerate(dat)])
    parsed = L.parse_rating_lines(rating_lines(spark, rows))
    by_fmt = {}
    for r in parsed.collect():
        by_fmt.setdefault(r.file_name, set()).add((r.userid, r.movieid, r.rating, r.ts))
    assert by_fmt["a.csv"] == by_fmt["b.dat"]


def test_line_counts_add_up(spark, odd):
    from reelgrid.sources.tables import read_stored
    counts = L.line_counts(read_stored(spark, odd, "movie_lines"),
                           read_stored(spark, odd, "rating_lines")).collect()
    assert counts
    for r in counts:
        assert r.lines == r.header + r.blank + r.stored + r.rejected


def test_read_line_files_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "ratings.csv"), "w", newline="") as f:
        f.write("userId,movieId,rating,timestamp\r\n1,1,4.0,1000000000\r\n\r\n2,1,3.5,1000000060")
    with open(os.path.join(folder, "movies.dat"), "wb") as f:
        f.write("1::Café (1999)::Drama\n2::B::C\n".encode("iso-8859-1"))
    text = L.read_line_files(spark, os.path.join(folder, "ratings.csv"))
    got = sorted((r.line_no, r.line) for r in text.collect())
    assert got == [(1, "userId,movieId,rating,timestamp\r"), (2, "1,1,4.0,1000000000\r"),
                   (3, "\r"), (4, "2,1,3.5,1000000060")]
    assert L.parse_rating_lines(text).count() == 2
    raw = L.read_line_files(spark, os.path.join(folder, "movies.dat"), binary=True)
    titles = {r.movieid: r.title for r in L.parse_movie_lines(raw).collect()}
    assert titles == {1: "Café (1999)", 2: "B"}


def test_file_readers_policies_and_format_override(spark, scratch):
    import pytest
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as f:
        f.write("1::1::4::1000000000\nx::1::4::1000000000\n2::3::3.5::1000000060\n")
    path = os.path.join(folder, "part-0")
    good, bad = L.read_ratings(spark, path, fmt="dat", on_error="quarantine")
    assert sorted((r.userid, r.movieid) for r in good.collect()) == [(1, 1), (2, 3)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "bad_id")]
    assert L.read_ratings(spark, path, fmt="dat", on_error="drop").count() == 2
    with pytest.raises(ValueError, match="bad_id"):
        L.read_ratings(spark, path, fmt="dat")
    with pytest.raises(ValueError, match="format"):
        L.read_ratings(spark, path, on_error="drop")
    with pytest.raises(ValueError):
        L.read_ratings(spark, path, fmt="tsv")
    with open(os.path.join(folder, "catalogue"), "wb") as f:
        f.write("movieId,title,genres\n5,\"Été, The (1999)\",Drama\n".encode("utf-8"))
    movies = L.read_movies(spark, os.path.join(folder, "catalogue"), fmt="csv")
    assert [(r.movieid, r.title) for r in movies.collect()] == [(5, "Été, The (1999)")]


def test_both_formats_parse_alike_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    record = st.tuples(st.integers(1, 2**31 - 1), st.integers(1, 2**31 - 1),
                       st.sampled_from(["0.5", "3", "4.5", "5.0", "10"]),
                       st.integers(0, 4_000_000_000), st.sampled_from(["", ".5", ".25", ".000001"]))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(record, min_size=1, max_size=12))
    def check(records):
        csv = ["userId,movieId,rating,timestamp"] + [f"{u},{m},{r},{t}{f}" for u, m, r, t, f in records]
        dat = [f"{u}::{m}::{r}::{t}{f}" for u, m, r, t, f in records]
        rows = ([("x.csv", i + 1, s) for i, s in enumerate(csv)]
                + [("x.dat", i + 1, s) for i, s in enumerate(dat)])
        parsed = L.parse_rating_lines(rating_lines(spark, rows)).collect()
        by_file = {"x.csv": [], "x.dat": []}
        for p in sorted(parsed, key=lambda p: p.line_no):
            by_file[p.file_name].append((p.userid, p.movieid, p.rating,
                                         p.ts.replace(tzinfo=dt.timezone.utc).timestamp()))
        assert by_file["x.csv"] == by_file["x.dat"]
        want = [(u, m, float(r), t + float("0" + f) if f else float(t)) for u, m, r, t, f in records]
        got = by_file["x.dat"]
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(abs(g[3] - w[3]) < 1e-6 for g, w in zip(got, want))

    check()


def test_line_numbers_across_many_file_blocks(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    for name, n in (("a.csv", 3000), ("b.dat", 1700)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("".join(f"{i}::{name}::line {i}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = L.read_line_files(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_name, r.line_no): r.line for r in rows}
    assert len(got) == len(rows) == 4700
    assert all(line.startswith(f"{no}::{name}::") for (name, no), line in got.items())


def test_quoted_titles_of_any_length(spark):
    title = "x" * 100_000
    rows = [("movies.csv", 1, b"movieId,title,genres"),
            ("movies.csv", 2, f'1,"{title}",Drama'.encode()),
            ("movies.csv", 3, f'2,"{title},Drama'.encode())]
    lines = movie_lines(spark, rows)
    assert [(r.movieid, r.title) for r in L.parse_movie_lines(lines, "csv").collect()] == [(1, title)]
    assert [(r.line_no, r.reason) for r in L.bad_movie_lines(lines, "csv").collect()] == [(3, "malformed")]
