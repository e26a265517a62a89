"""Rating-file parsing against a plain-Python parser of the same rules."""

import duckdb
import pytest

from cinelytics.plans import feed as P
from cinelytics.schemas import FEED_HEADER


def split_csv(text):
    """Fields of one line, or None when a quote is left open or text follows a closing quote."""
    fields, cur, i, n = [], [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(text[i])
                i += 1
            if i < n and text[i] != ",":
                return None
        else:
            while i < n and text[i] != ",":
                if text[i] == '"':
                    return None
                cur.append(text[i])
                i += 1
        fields.append("".join(cur))
        cur = []
        if i >= n:
            return fields
        i += 1


def is_int64(s):
    body = s[1:] if s[:1] in "+-" else s
    return body.isascii() and body.isdigit() and -(2**63) <= int(s) < 2**63


def is_decimal(s):
    body = s[1:] if s[:1] in "+-" else s
    if not body or not body.isascii():
        return False
    whole, _, frac = body.partition(".")
    return (whole + frac).isdigit() and (whole.isdigit() or (whole == "" and frac.isdigit())) \
        and (frac == "" or frac.isdigit())


def parse(line):
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    if text == "":
        return "empty", None
    if text == FEED_HEADER:
        return "header", None
    f = split_csv(text)
    if f is None or len(f) != 5:
        return "bad", None
    uid, mid, title, genre, rating = f
    if (uid and not is_int64(uid)) or (mid and not is_int64(mid)):
        return "bad", None
    if rating not in ("", "NA") and not is_decimal(rating):
        return "bad", None
    return "good", (
        int(uid) if uid else None,
        int(mid) if mid else None,
        title or None,
        genre or None,
        float(rating) if rating not in ("", "NA") else None,
    )


def expected(root):
    lines = duckdb.connect().execute(
        f"SELECT feed_file, line_no, line FROM '{root}/rating_feed.parquet'"
    ).fetchall()
    out, kinds = {}, {}
    for f, n, line in lines:
        kind, row = parse(line)
        kinds[(f, n)] = kind
        if row is not None:
            out[(f, n)] = row
    return out, kinds


@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_ingest_matches_plain_parser(spark, request, which):
    root = request.getfixturevalue(which)
    want, kinds = expected(root)
    got = {
        (r.feed_file, r.line_no): (r.user_id, r.movie_id, r.title, r.genre, r.rating)
        for r in P.ingest_rating_feed(spark, root).collect()
    }
    assert got == want
    report = {r.feed_file: r for r in P.feed_quality_report(spark, root).collect()}
    for f, r in report.items():
        mine = [k for (ff, _), k in kinds.items() if ff == f]
        assert r.lines == len(mine)
        assert r.header_lines == mine.count("header")
        assert r.empty_lines == mine.count("empty")
        assert r.good_rows == mine.count("good")
        assert r.bad_rows == mine.count("bad")
        assert r.header_lines + r.empty_lines + r.good_rows + r.bad_rows == r.lines


def _export_by_hand(root, max_users=100, max_movies=500):
    """Plain-Python reduce-then-cleanse of the well-formed rows, grouped per user."""
    want, _ = expected(root)
    rows = sorted(want.items())
    users, seen_u = [], set()
    for _, r in rows:
        if r[0] not in seen_u:
            seen_u.add(r[0])
            users.append(r[0])
    keep_u = set(users[:max_users])
    rows = [(k, r) for k, r in rows if r[0] in keep_u]
    movies, seen_m = [], set()
    for _, r in rows:
        if r[1] not in seen_m:
            seen_m.add(r[1])
            movies.append(r[1])
    keep_m = set(movies[:max_movies])
    reduced = [(k, r) for k, r in rows if r[1] in keep_m]
    docs = {}
    for k, (u, m, t, g, rating) in reduced:
        if None in (u, m, t, g, rating) or rating != rating or not 0 <= rating <= 5:
            continue
        docs.setdefault(u, []).append((m, t, g.strip(), float(int(rating))))
    return reduced, docs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_user_document_export_and_report(spark, request, which):
    root = request.getfixturevalue(which)
    reduced, docs = _export_by_hand(root)
    got = P.user_document_export(spark, root).collect()
    assert [r.user_id for r in got] == sorted(docs)
    for r in got:
        assert [tuple(e) for e in r.ratings] == docs[r.user_id]
    rep = P.processing_report(spark, root).first()
    want, _ = expected(root)
    assert rep.initial_rows == len(want)
    assert rep.reduced_rows == len(reduced)
    assert rep.cleansed_rows == sum(len(v) for v in docs.values())
    assert rep.documents_created == len(docs)
    assert rep.unique_users_initial == len({r[0] for r in want.values() if r[0] is not None})
    assert rep.unique_movies_initial == len({r[1] for r in want.values() if r[1] is not None})
    assert rep.unique_users_final == len(docs)
    assert rep.unique_movies_final == len({e[0] for v in docs.values() for e in v})
    rows = P.cleanse_and_summarise(spark, root).collect()
    assert len(rows) == rep.cleansed_rows
    want_rows = sorted(
        (k[0], k[1], u, m, t, g.strip(), int(rating))
        for k, (u, m, t, g, rating) in reduced
        if None not in (u, m, t, g, rating) and rating == rating and 0 <= rating <= 5
    )
    assert sorted(tuple(r) for r in rows) == want_rows


def test_append_numbers_new_rows_after_existing(spark, sf001):
    out = P.append_ratings(spark, sf001)
    existing = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    top = existing.agg({"seq": "max"}).first()[0]
    new = out.where(f"seq > {top}").orderBy("seq").collect()
    want, _ = expected(sf001)
    assert out.count() == existing.count() + len(want)
    assert [r.seq for r in new] == list(range(top + 1, top + 1 + len(want)))
    assert [(r.user_id, r.movie_id, r.title, r.genre, r.rating) for r in new] == \
        [v for _, v in sorted(want.items())]
    assert all(r.rated_at is None and r.loaded_at is None for r in new)
from hypothesis import strategies as st

_PIECES = st.sampled_from(
    ["", "1", "-7", "+3", "42", "99999999999999999999", "u5", "NA", "4.0", "3.5", ".5", "5.",
     "x", "Été", " Drama ", "\t", '"', '""', '"a,b"', '"say ""hi"""', "a\"b", ",", "1e3", "﻿",
     "\r", "3\r", "\n"]
)


def _line():
    fields = st.lists(_PIECES, min_size=1, max_size=7)
    return st.tuples(fields, st.booleans(), st.booleans()).map(
        lambda t: ("﻿" if t[2] else "") + ",".join(t[0]) + ("\r" if t[1] else "")
    )


@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_feed_jobs_match_sql(spark, request, which):
    from tests.helpers import assert_same

    root = request.getfixturevalue(which)
    assert_same(P.ingest_rating_feed(spark, root), root, P.INGEST_RATING_FEED_SQL)
    assert_same(P.feed_quality_report(spark, root), root, P.FEED_QUALITY_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_capped_feed_jobs_match_sql(spark, request, which):
    from tests.helpers import assert_same

    root = request.getfixturevalue(which)
    assert_same(P.user_document_export(spark, root), root, P.USER_DOCUMENT_EXPORT_SQL, ordered=True)
    assert_same(P.cleanse_and_summarise(spark, root), root, P.CLEANSE_AND_SUMMARISE_SQL)
    assert_same(P.processing_report(spark, root), root, P.PROCESSING_REPORT_SQL)


def test_append_matches_sql(spark, odd):
    from tests.helpers import assert_same

    assert_same(P.append_ratings(spark, odd), odd, P.APPEND_RATINGS_SQL)


def test_no_landed_lines(spark, tmp_path):
    from cinelytics.schemas import FEED_LINES

    spark.createDataFrame([], FEED_LINES).write.parquet(str(tmp_path / "rating_feed.parquet"))
    root = str(tmp_path)
    assert P.ingest_rating_feed(spark, root).collect() == []
    assert P.user_document_export(spark, root).collect() == []
    assert P.processing_report(spark, root).first()["initial_rows"] == 0


def test_export_of_rating_files(spark, tmp_path):
    # a made-up rating file in place of the stored table of lines
    (tmp_path / "one.csv").write_text("userID,movieID,title,genre,rating\n5,6,Film, Drama ,4.9\n")
    (row,) = P.user_document_export(spark, "/no/tables", files=str(tmp_path)).collect()
    assert (row.user_id, [tuple(e) for e in row.ratings]) == (5, [(6, "Film", "Drama", 4.0)])
    assert P.processing_report(spark, "/no/tables", files=str(tmp_path)).first().cleansed_rows == 1
