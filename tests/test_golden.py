"""Small hand-made cases with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.functions.columns import java_string_hash
from cinerank.operators import catalog, collaborative as cf, realtime, stats, users
from cinerank.sources import textfiles

# Made-up catalog, rating and tag lines for hand-worked examples.
MOVIE_LINES = [
    "1^Toy Harbor^A toy pilot sails home^81 minutes^March 20, 2001^1995^English^Adventure|Animation|Comedy^A Lee^C Fox",
    "2^ Night Heist ^A thief plans one last heist^110 minutes^September 1, 1999^1998^English^Crime|Thriller^B Ray^D Kim",
    "3^Star Harbor^A pilot guards a star port^95 minutes^April 5, 2005^2004^English^Action|Sci-Fi^A Lee^D Kim",
    "4^Song of War^A choir at the front^120 minutes^^1960^French^Musical|War^E Roy^F Oak",
    "5^Toys^A toy maker retires^88 minutes^December 9, 2010^2010^English^Comedy^B Ray^C Fox",
    "6^Quiet Field^Nothing happens^70 minutes^June 2, 2012^2011^English^Drama^E Roy^F Oak",
]
RATING_LINES = [
    "1,1,5.0,1579046400", "2,1,4.0,1580515199", "3,1,3.0,1580515200", "1,2,2.0,1579046400",
    "1,2,4.0,1581724800", "2,2,4.5,1581724800", "2,3,1.0,1579046400", "3,4,3.0,1581724800",
    "3,5,4.0,1579046400", "3,99,5.0,1579046400",
    # A header and a short line, both rejected.
    "userId,movieId,rating,timestamp", "1,2,4.0",
]
TAG_LINES = [
    "1,1,fun,1579046400", "2,1, fun ,1579046401", "3,1,Fun,1579046402", "1,2,tense,1579046403",
    # A comma inside the tag shifts the timestamp field, so the line is rejected.
    "1,2,dark, slow,1579046400",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for folder, group in (("movies", MOVIE_LINES), ("ratings", RATING_LINES), ("tags", TAG_LINES)):
        for i, value in enumerate(group):
            rows.append((len(rows), f"import/{folder}/part-0.csv", i + 1, value))
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, value string")


@pytest.fixture(scope="module")
def tables(lines):
    return textfiles.load_movies(lines), textfiles.load_ratings(lines), textfiles.load_tags(lines)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_rejects(lines):
    bad = sorted(r["value"] for r in textfiles.import_rejects(lines).collect())
    assert bad == sorted(["userId,movieId,rating,timestamp", "1,2,4.0", "1,2,dark, slow,1579046400"])


def test_counts_and_means(tables):
    _, ratings, _ = tables
    assert as_dict(stats.rating_counts(ratings), "mid", "n_ratings") == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1, 99: 1}
    monthly = {(r.mid, r.year_month): r.n_ratings for r in stats.monthly_rating_counts(ratings).collect()}
    assert monthly == {(1, 202001): 2, (2, 202001): 1, (3, 202001): 1, (5, 202001): 1, (99, 202001): 1,
                       (2, 202002): 2, (1, 202002): 1, (4, 202002): 1}
    assert as_dict(stats.average_scores(ratings), "mid", "avg_score") == {
        1: 4.0, 2: 3.5, 3: 1.0, 4: 3.0, 5: 4.0, 99: 5.0}


def test_genre_leaderboards(tables):
    movies, ratings, _ = tables
    top = stats.genre_top_movies(stats.genre_members(movies, stats.average_scores(ratings)))
    got = {}
    for r in top.orderBy("genre", "rank").collect():
        got.setdefault(r.genre, []).append(r.rid)
    assert got == {"Action": [3], "Adventure": [1], "Animation": [1], "Comedy": [1, 5], "Crime": [2],
                   "Music": [4], "Thriller": [2], "War": [4]}


def test_charts(tables):
    movies, ratings, _ = tables
    hot = stats.hot_movies(stats.monthly_rating_counts(ratings), 4).orderBy("rank")
    assert [r.mid for r in hot.collect()] == [2, 1, 4, 1]
    rated = stats.most_rated_movies(stats.rating_counts(ratings), 3).orderBy("rank")
    assert [r.mid for r in rated.collect()] == [1, 2, 3]
    assert [r.mid for r in stats.newest_movies(movies, 3).orderBy("rank").collect()] == [2, 1, 6]
    dated = stats.newest_movies(movies, 3, date_format="MMMM d, yyyy").orderBy("rank")
    assert [r.mid for r in dated.collect()] == [6, 5, 3]


def test_catalog(tables):
    movies, ratings, tags = tables
    enriched = as_dict(catalog.movies_with_tags(movies, catalog.tag_sets(tags)), "mid", "tags")
    assert enriched == {1: "Fun|fun", 2: "tense", 3: None, 4: None, 5: None, 6: None}
    details = as_dict(catalog.movie_details(movies, stats.average_scores(ratings)), "mid", "score")
    assert details[6] == 0.0 and 99 not in details and details[2] == 3.5


@pytest.fixture(scope="module")
def factors(spark):
    items = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0])],
        "mid bigint, features array<float>")
    users_ = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "uid bigint, features array<float>")
    return users_, items


def test_user_recommendations(spark, factors, tables):
    users_, items = factors
    movies, ratings, _ = tables
    recs = cf.user_recommendations(ratings, users_, items, movies, k=20)
    got = {}
    for r in recs.orderBy("uid", "rank").collect():
        got.setdefault(r.uid, []).append((r.rid, round(r.r, 6)))
    assert got == {1: [(2, 4.0), (3, 3.0), (1, 1.0)], 2: [(3, 4.0), (2, 3.0), (4, 1.0)],
                   3: [(2, 7.0), (3, 7.0), (1, 1.0), (4, 1.0)]}


def test_item_similarity(factors):
    _, items = factors
    got = {(r.mid, r.rid): round(r.r, 6) for r in cf.item_similarity(items).collect()}
    want = {(1, 2): 0.8, (2, 3): 0.96, (3, 4): 0.8}
    want.update({(b, a): v for (a, b), v in want.items()})
    assert got == want


def test_rmse(factors, tables):
    users_, items = factors
    _, ratings, _ = tables
    row = cf.rating_rmse(ratings, users_, items).first()
    assert row.n == 9 and math.isclose(row.rmse, 2.986079, abs_tol=1e-6)


def test_log_filter(spark):
    lines = spark.createDataFrame(
        [(0, "INFO abc:7|12|4.0|100"), (1, "abc:xabc:y"), (2, "INFO started"), (3, "INFO abc:")],
        "offset bigint, value string")
    got = {r.offset: r.value for r in realtime.extract_rating_log(lines, "abc:").collect()}
    assert got == {0: "7|12|4.0|100", 1: "x"}


def test_realtime_example(spark):
    pairs = [(10, 20, 0.9), (10, 21, 0.8), (10, 11, 0.7), (11, 20, 0.7), (11, 22, 0.9), (12, 20, 0.8), (12, 21, 0.6)]
    sims = spark.createDataFrame(pairs + [(b, a, r) for a, b, r in pairs], "mid bigint, rid bigint, r double")
    events = spark.createDataFrame([(1, 7, 12, 4.0, 100), (2, 7, 11, 3.0, 200), (3, 7, 10, 5.0, 300),
                                    (4, 8, 77, 4.0, 400)],
                                   "event_id bigint, uid bigint, mid bigint, score double, timestamp bigint")
    no_ratings = spark.createDataFrame([], "uid bigint, mid bigint, score double, timestamp bigint")
    cands = realtime.unseen_candidates(events, sims, no_ratings)
    got = {}
    for r in cands.orderBy("event_id", "rank").collect():
        got.setdefault(r.event_id, []).append(r.rid)
    assert got == {1: [20, 21], 2: [22, 10, 20], 3: [20, 21]}
    scores = realtime.realtime_scores(cands, realtime.recent_ratings(events), sims)
    lists = {}
    for r in scores.orderBy("event_id", "rank").collect():
        lists.setdefault(r.event_id, []).append((r.rid, round(r.r, 6)))
    assert lists == {1: [(20, 3.2)], 2: [(22, 2.7), (20, 2.65), (10, 2.1)], 3: [(20, 4.266667), (21, 4.0)]}
    current = {r.uid: [(e.rid, round(e.r, 6)) for e in r.recs]
               for r in realtime.upsert_stream_recs(events, scores).collect()}
    assert current == {7: [(20, 4.266667), (21, 4.0)], 8: []}


def test_pack_round_trip(spark):
    df = spark.createDataFrame([([(3, 1.5), (7, 0.25)],), ([],)], "recs array<struct<rid:bigint,r:double>>")
    packed = df.select(realtime.pack_recs(F.col("recs")).alias("p"))
    assert sorted(r.p for r in packed.collect()) == ["", "3:1.5|7:0.25"]
    back = packed.select(realtime.unpack_recs(F.col("p")).alias("recs"))
    assert sorted(len(r.recs) for r in back.collect()) == [0, 2]


def test_java_string_hash(spark):
    # Names chosen for known hash values, including a collision and a surrogate pair.
    names = [("abc", 96354), ("Aa", 2112), ("BB", 2112), ("polygenelubricants", -2147483648), ("\U0001F600", 1772899)]
    df = spark.createDataFrame([(n,) for n, _ in names], "username string")
    got = [r.h for r in df.select(java_string_hash("username").alias("h")).collect()]
    assert got == [h for _, h in names]


def test_genre_choice_split(spark):
    cases = [("a|b", ["a", "b"]), ("a||b|", ["a", "", "b"]), ("", [""]), ("|||", []), (" x |Y", [" x ", "Y"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "g string")
    got = [r.s for r in df.select(users.split_genre_choice(F.col("g")).alias("s")).collect()]
    assert got == [want for _, want in cases]
