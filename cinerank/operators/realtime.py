"""Real-time re-ranking, as operators over static DataFrames (batch replay).

The streaming job in :mod:`cinerank.streaming.jobs` runs the same
operators per micro-batch; running them over the whole log gives the result
the stream must converge to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import decimal_double, strict_long
from cinerank.operators.lists import nest_ranked
from cinerank.operators.ranking import rank_within, score_desc
from cinerank.operators.slices import SLICE_EVENTS, latest_events_lists
from cinerank.operators.users import USER_RATING_LOG_PREFIX, rating_log_text

LOG_KEY = "log"
# How Java prints doubles that are not finite.
NOT_FINITE = r"\A(NaN|-?Infinity)\z"
HIGH_SCORE = 3.0


def rating_log_lines(ratings: DataFrame, marker: str = USER_RATING_LOG_PREFIX) -> DataFrame:
    """One server log line per rating row: the marker then ``uid|mid|score|timestamp``."""
    return ratings.select(
        rating_log_text(F.col("uid"), F.col("mid"), F.col("score"), F.col("timestamp"), marker).alias("value")
    )


def log_payload(value: str, marker: str = USER_RATING_LOG_PREFIX) -> Column:
    """The text between the first and the second marker of a log line; null without a marker."""
    return F.when(F.col(value).contains(marker), F.split_part(F.col(value), F.lit(marker), F.lit(2)))


def extract_rating_log(lines: DataFrame, marker: str = USER_RATING_LOG_PREFIX) -> DataFrame:
    """Lines carrying the marker, reduced to the text between its first and second occurrence.

    Works on batch and streaming DataFrames alike; other columns are kept.
    """
    return (
        lines.where(F.col("value").contains(marker))
        .withColumn("value", log_payload("value", marker))
        .where(F.col("value") != "")
        .withColumn("key", F.lit(LOG_KEY))
    )


def parse_rating_payloads(payloads: DataFrame, id_col: str = "offset", finite: bool = True) -> DataFrame:
    """Payloads ``uid|mid|score|timestamp`` parsed to typed columns, with a ``reason`` for bad ones.

    Unless ``finite`` is asked for, ``NaN`` and infinite scores are no fault but read as null.
    """
    fields = F.split(F.col("value"), r"\|", -1)
    uid, mid, ts = strict_long(F.get(fields, 0)), strict_long(F.get(fields, 1)), strict_long(F.get(fields, 3))
    score = decimal_double(F.get(fields, 2), allow_nan=False)
    checks = [
        (F.size(fields) >= 4, "fewer than 4 '|'-separated fields"),
        (uid.isNotNull(), "user id is not a 64-bit integer"),
        (mid.isNotNull(), "movie id is not a 64-bit integer"),
        (score.isNotNull() | F.lit(not finite) & F.get(fields, 2).rlike(NOT_FINITE), "score is not a finite decimal number"),
        (ts.isNotNull(), "timestamp is not a 64-bit integer"),
    ]
    reason: Column | None = None
    for ok, message in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(reason)
    return payloads.select(
        F.col(id_col).alias("event_id"),
        uid.alias("uid"), mid.alias("mid"), score.alias("score"), ts.alias("timestamp"),
        F.col("value"), reason.alias("reason"),
    )


def rating_events(payloads: DataFrame, id_col: str = "offset") -> DataFrame:
    """Valid rating events ``(event_id, uid, mid, score, timestamp)``; malformed payloads dropped."""
    parsed = parse_rating_payloads(payloads, id_col)
    return parsed.where(F.col("reason").isNull()).select("event_id", "uid", "mid", "score", "timestamp")


def event_order() -> list[Column]:
    return [F.col("timestamp").asc(), F.col("event_id").asc()]


def recent_ratings(events: DataFrame, size: int = 20, slice_events: int = SLICE_EVENTS) -> DataFrame:
    """For each event, the user's latest ``size`` events up to and including it, newest first."""
    return latest_events_lists(events, size, slice_events)


def at_or_before(later_ts: Column, later_id: Column, ts: Column, eid: Column) -> Column:
    """``(ts, eid) <= (later_ts, later_id)`` in event order."""
    return (ts < later_ts) | ((ts == later_ts) & (eid <= later_id))


def unseen_candidates(events: DataFrame, sims: DataFrame, ratings: DataFrame, k: int = 20,
                      asked: DataFrame | None = None) -> DataFrame:
    """Neighbours of each event's movie that the user has not rated, best ``k`` by similarity.

    ``asked`` holds the events to answer, all of them by default; ``events``
    stays the full history that decides what was seen.

    Seen movies are every movie the user has in the stored ratings plus the
    movies of the user's events up to and including this one.
    """
    # Events are spread by their id (uniform even when one user is hot) before
    # each one is multiplied by its movie's neighbour list.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = (events if asked is None else asked).select("event_id", "uid", "mid", "timestamp").repartition(parts, "event_id")
    # At most `history` of a movie's neighbours can be seen by the user, so only
    # its best k + history neighbours can reach the top k: an exact cut that
    # keeps a movie with a huge neighbour list from multiplying every event.
    history = (
        ratings.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(events.groupBy("uid").agg(F.count(F.lit(1)).alias("n")))
        .groupBy("uid").agg(F.sum("n").alias("history"))
    )
    ranked = rank_within(sims.select("mid", "rid", "r"), ["mid"], [F.col("r").desc(), F.col("rid").asc()], None,
                         "nrank")
    neighbours = (
        e.join(history, "uid").join(ranked, "mid")
        .where(F.col("nrank") <= F.lit(k) + F.col("history"))
        .select("event_id", "uid", "timestamp", "rid", "r")
    )
    stored = ratings.select("uid", F.col("mid").alias("rid")).distinct()
    unseen = neighbours.join(stored, ["uid", "rid"], "left_anti")
    earlier = events.select(
        F.col("uid").alias("s_uid"), F.col("mid").alias("s_mid"),
        F.col("timestamp").alias("s_ts"), F.col("event_id").alias("s_id"),
    )
    cond = (
        (unseen.uid == earlier.s_uid) & (unseen.rid == earlier.s_mid)
        & at_or_before(unseen.timestamp, unseen.event_id, earlier.s_ts, earlier.s_id)
    )
    unseen = unseen.join(earlier, cond, "left_anti")
    ranked = rank_within(unseen, ["event_id"], [F.col("r").desc(), F.col("rid").asc()], k)
    return ranked.select("event_id", "uid", "rank", "rid", "r")


def realtime_scores(candidates: DataFrame, recent: DataFrame, sims: DataFrame,
                    threshold: float = 0.6) -> DataFrame:
    """Score each candidate against the event's recent ratings.

    ``r = mean(sim * score) + log2(max(#high, 1)) - log2(max(#low, 1))`` over the
    recent entries whose similarity to the candidate exceeds ``threshold``;
    a score above 3 is high, 3 or below is low.  Candidates with no such
    entry are dropped.  Repeated entries count separately.
    """
    entries = recent.select("event_id", F.posexplode("recent").alias("pos", "e")).select(
        "event_id", "pos", F.col("e.mid").alias("m"), F.col("e.score").alias("s")
    )
    pairs = candidates.select("event_id", "uid", F.col("rid").alias("c")).join(entries, "event_id")
    sim = sims.select(F.col("mid").alias("c"), F.col("rid").alias("m"), F.col("r").alias("sim")).where(
        F.col("sim") > threshold
    )
    matched = pairs.join(sim, ["c", "m"])
    scored = matched.groupBy("event_id", "uid", "c").agg(
        F.avg(F.col("sim") * F.col("s")).alias("base"),
        F.count_if(F.col("s") > HIGH_SCORE).alias("high"),
        F.count_if(F.col("s") <= HIGH_SCORE).alias("low"),
    )
    r = (
        F.col("base")
        + F.log2(F.greatest(F.col("high"), F.lit(1)).cast("double"))
        - F.log2(F.greatest(F.col("low"), F.lit(1)).cast("double"))
    )
    out = scored.select("event_id", "uid", F.col("c").alias("rid"), r.alias("r"))
    return rank_within(out, ["event_id"], [score_desc("r"), F.col("rid").asc()]).select(
        "event_id", "uid", "rank", "rid", "r"
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's latest event by ``(timestamp, event_id)``."""
    return events.groupBy("uid").agg(
        F.max_by("event_id", F.struct("timestamp", "event_id")).alias("event_id")
    )


def upsert_stream_recs(events: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per user: the scored list of the user's latest event, empty when it has none."""
    latest = latest_events(events)
    lists_ = nest_ranked(scores.join(latest.select("event_id"), "event_id", "left_semi"), "event_id")
    return latest.join(lists_, "event_id", "left").select("uid", F.coalesce("recs", no_recs()).alias("recs"))


def no_recs() -> Column:
    """The empty list."""
    return F.array().cast("array<struct<rid:bigint,r:double>>")


def pack_recs(recs: Column) -> Column:
    """A list packed as ``mid:score|mid:score``; the empty list packs to the empty string."""
    return F.array_join(F.transform(recs, lambda e: F.concat(e["rid"].cast("string"), F.lit(":"),
                                                             e["r"].cast("string"))), "|")


def unpack_recs(packed: Column) -> Column:
    """The inverse of :func:`pack_recs`; the empty string unpacks to the empty list."""
    parts = F.filter(F.split(packed, r"\|", -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.split_part(p, F.lit(":"), F.lit(1)).try_cast("bigint").alias("rid"),
        F.split_part(p, F.lit(":"), F.lit(2)).try_cast("double").alias("r"),
    ))
