"""Operators without a SQL statement, checked against plain-Python brute force."""

import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cinerank.plans import approx as approx_plans
from cinerank.plans import collaborative as cf_plans
from cinerank.plans import imports, requests
from cinerank.sources.tables import Tables


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def code_point_lower(text: str) -> str:
    out = []
    for ch in text:
        low = ch.lower()
        out.append(low if len(low) == 1 else ("i" if ch == "İ" else ch))
    return "".join(out)


TERM = re.compile(r"[^\W_]+", re.UNICODE)


def brute_fuzzy(postings_rows, queries, n):
    by_term = {}
    for term, mid in postings_rows:
        by_term.setdefault(term, set()).add(mid)
    out = {}
    for query in queries:
        q = code_point_lower(query)
        allowed = 0 if len(q) <= 2 else (1 if len(q) <= 5 else 2)
        best = {}
        for term, mids in by_term.items():
            if abs(len(term) - len(q)) > allowed:
                continue
            d = levenshtein(q, term)
            if d <= allowed:
                r = 1 - d / min(len(q), len(term))
                for mid in mids:
                    best[mid] = max(best.get(mid, -1.0), r)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        if ranked:
            out[query] = [(mid, round(r, 9)) for mid, r in ranked]
    return out


def test_import_accounts_for_every_line(spark, odd_dir):
    t = Tables(spark, odd_dir)
    n = t.import_lines.count()
    parts = [imports.load_movies(spark, odd_dir), imports.load_ratings(spark, odd_dir),
             imports.load_tags(spark, odd_dir), imports.import_rejects(spark, odd_dir)]
    assert sum(p.count() for p in parts) == n
    assert imports.import_rejects(spark, odd_dir).where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


def test_json_round_trip(spark, odd_dir):
    back = requests.import_json_documents(spark, odd_dir)
    users = Tables(spark, odd_dir).users
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_json_import_tolerates_shuffled_and_missing_members(spark):
    # Made-up user documents: reordered members, an unknown member, and no genres.
    docs = spark.createDataFrame([('{"username":"a","uid":1,"is_first":true,"x":5}',),
                                  ('{"genres":["War"],"is_first":false,"username":"b","uid":-2}',)], "json string")
    from cinerank.sources.json_docs import user_documents_to_rows
    got = sorted(tuple(r) for r in user_documents_to_rows(docs).collect())
    assert got == [(-2, "b", False, ["War"]), (1, "a", True, [])]


def test_export_documents_keep_values(spark, odd_dir):
    import json

    docs = requests.export_json_documents(spark, odd_dir)
    t = Tables(spark, odd_dir)
    counts = {r.kind: r["count"] for r in docs.groupBy("kind").count().collect()}
    assert counts == {"movie": t.movies.count(), "rating": t.ratings.count(), "tag": t.tags.count(),
                      "user": t.users.count()}
    nan_rows = [json.loads(r.json) for r in docs.where("kind = 'rating' AND json LIKE '%NaN%'").collect()]
    assert all(d["score"] == "NaN" for d in nan_rows)


def test_register_users_adds_new_names_once(spark, odd_dir):
    from cinerank.functions.columns import java_string_hash

    t = Tables(spark, odd_dir)
    out = requests.register_users(spark, odd_dir)
    new_names = (t.api_requests.where("route = 'users/register' AND username IS NOT NULL").select("username")
                 .distinct().join(t.users, "username", "left_anti"))
    assert out.count() == t.users.count() + new_names.count()
    assert out.groupBy("username").count().where("count > 1").count() == 0
    added = out.join(t.users.select("username"), "username", "left_anti")
    assert added.where(F.col("uid") != java_string_hash("username")).count() == 0
    assert added.where(~F.col("is_first") | (F.size("genres") != 0)).count() == 0


def test_sketch_error_bounds(spark, small_dir):
    from cinerank.functions.columns import epoch_year_month

    ratings = Tables(spark, small_dir).ratings
    exact = ratings.groupBy("mid").agg(F.countDistinct("uid").alias("x"))
    est = approx_plans.approx_distinct_raters(spark, small_dir).join(exact, "mid")
    err = F.abs(F.col("raters_est") - F.col("x"))
    row = est.agg(F.avg((err <= F.greatest(F.lit(2), 0.05 * F.col("x"))).cast("double")).alias("within"),
                  F.max((err > F.greatest(F.lit(5), 0.15 * F.col("x"))).cast("int")).alias("far"),
                  F.max((F.col("raters_est") > F.col("n_ratings")).cast("int")).alias("over")).first()
    assert row.within >= 0.95 and row.far == 0 and row.over == 0
    months = ratings.select(epoch_year_month("timestamp").alias("year_month"), "uid").groupBy("year_month").agg(
        F.countDistinct("uid").alias("x"))
    m = approx_plans.approx_monthly_active_users(spark, small_dir).join(months, "year_month")
    assert m.where(F.abs(F.col("users_est") - F.col("x")) > F.greatest(F.lit(2), 0.05 * F.col("x"))).count() == 0


def test_quantiles_are_close_in_rank(spark, odd_dir):
    ratings = Tables(spark, odd_dir).ratings
    scores = {}
    for r in ratings.where(~F.isnan("score")).select("mid", "score").collect():
        scores.setdefault(r.mid, []).append(r.score)
    for r in approx_plans.approx_score_quantiles(spark, odd_dir).collect():
        values = sorted(scores[r.mid])
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(pos - target) <= slack for pos in ok)


def test_clustered_neighbours_recall(spark, small_dir):
    from cinerank.operators.ranking import rank_within

    exact = rank_within(cf_plans.item_similarity(spark, small_dir), ["mid"],
                        [F.col("r").desc(), F.col("rid").asc()], 20)
    got = approx_plans.approx_item_neighbors(spark, small_dir)
    assert got.groupBy("mid").count().where("count > 20").count() == 0
    joined = got.join(exact.select("mid", "rid", F.col("r").alias("x")), ["mid", "rid"])
    assert joined.where(F.abs(F.col("r") - F.col("x")) > 1e-6 * F.abs(F.col("x"))).count() == 0
    assert joined.count() >= 0.9 * exact.count()
    assert got.where("r <= 0.6 OR mid = rid").count() == 0


@pytest.mark.parametrize("slice_events", [3, 40, 100_000])
def test_recent_lists_do_not_depend_on_slicing(spark, odd_dir, slice_events):
    from cinerank.operators import realtime

    events = realtime.rating_events(realtime.extract_rating_log(Tables(spark, odd_dir).rating_log))
    # A made-up user owning many events, so its history spans several slices.
    hot = spark.range(300).select((F.col("id") + 10_000_000).alias("event_id"), F.lit(-7).cast("bigint").alias("uid"),
                                  (F.col("id") % 13).alias("mid"), (F.col("id") % 5).cast("double").alias("score"),
                                  F.floor(F.col("id") / 3).cast("bigint").alias("timestamp"))
    events = events.unionByName(hot)
    norm = lambda df: sorted((r.event_id, r.uid, tuple((e.mid, e.score) for e in r.recent)) for r in df.collect())
    frame = Window.partitionBy("uid").orderBy("timestamp", "event_id").rowsBetween(-19, 0)
    want = events.select("event_id", "uid", F.reverse(F.collect_list(F.struct("mid", "score")).over(frame)).alias("recent"))
    assert norm(realtime.recent_ratings(events, 20, slice_events)) == norm(want)


def test_documents_round_trip_for_every_kind(spark, odd_dir):
    from cinerank import schemas
    from cinerank.sources.json_docs import documents_to_rows, to_documents

    t = Tables(spark, odd_dir)
    for name in ("movies", "ratings", "tags"):
        table = getattr(t, name)
        back = documents_to_rows(to_documents(table, name), schemas.TABLES[name])
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0, name


def test_stream_feed_as_of_request_matches_brute_force(spark, odd_dir):
    from cinerank.operators import realtime
    from cinerank.plans import feeds, statistics

    t = Tables(spark, odd_dir)
    got = sorted(tuple(r) for r in feeds.stream_feed_as_of_request(spark, odd_dir).select(
        "request_id", "rank", "source", "mid").collect())
    events = realtime.rating_events(realtime.extract_rating_log(t.rating_log)).join(
        t.rating_log.select(F.col("offset").alias("event_id"), "logged_at"), "event_id").toPandas()
    sims = {}
    for r in cf_plans.item_similarity(spark, odd_dir).collect():
        sims.setdefault(r.mid, []).append((r.rid, r.r))
    sim_of = {(m, rid): r for m, pairs in sims.items() for rid, r in pairs}
    stored = {}
    for r in t.ratings.select("uid", "mid").distinct().collect():
        stored.setdefault(r.uid, set()).add(r.mid)
    users = {r.username: (r.uid, list(r.genres)) for r in t.users.collect()}
    boards = {}
    for r in statistics.genre_top_movies(spark, odd_dir).collect():
        boards.setdefault(r.genre, []).append((r.rank, r.rid))
    movies = {r.mid for r in t.movies.select("mid").collect()}
    want = []
    asks = t.api_requests.where("route = 'movies/stream' AND num > 0").collect()
    for req in asks:
        if req.username not in users:
            continue
        uid, genres = users[req.username]
        arrived = events[(events.uid == uid) & (events.logged_at <= req.received_at)]
        listed = []
        if len(arrived):
            order = arrived.sort_values(["timestamp", "event_id"])
            latest = order.iloc[-1]
            recent = list(zip(order["mid"], order["score"]))[::-1][:20]
            seen = stored.get(uid, set()) | set(order["mid"])
            ranked = sorted(sims.get(latest["mid"], []), key=lambda x: (-x[1], x[0]))
            candidates = [rid for rid, _ in ranked if rid not in seen][:20]
            scored = []
            for rid in candidates:
                hits = [(sim_of[(rid, m)], s) for m, s in recent if sim_of.get((rid, m), 0) > 0.6]
                if hits:
                    high = sum(1 for _, s in hits if s > 3)
                    low = len(hits) - high
                    r = sum(x * s for x, s in hits) / len(hits) + math.log2(max(high, 1)) - math.log2(max(low, 1))
                    scored.append((rid, r))
            scored.sort(key=lambda x: (-round(x[1], 9), x[0]))
            listed = [(i + 1, rid, "stream") for i, (rid, _) in enumerate(scored) if i + 1 <= req.num]
        if not listed and genres:
            genre = genres[uid % len(genres)]
            listed = [(rank, rid, "genre") for rank, rid in boards.get(genre, []) if rank <= req.num]
        want += [(req.request_id, rank, source, rid) for rank, rid, source in listed if rid in movies]
    assert got == sorted(want)
