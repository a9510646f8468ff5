"""Physical-plan checks: no row-level cartesian products, no row-at-a-time Python, pruned scans."""

import pytest

from cinerank.plans import collaborative, feeds, statistics
from cinerank.sources.tables import Tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [
    statistics.genre_top_movies, statistics.tag_sets, collaborative.user_recommendations,
    collaborative.item_similarity,
    feeds.offline_feed, feeds.serve_charts,
])
def test_no_cartesian_or_row_udf(spark, tiny_dir, plan):
    text = physical(plan(spark, tiny_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark, tiny_dir):
    text = physical(statistics.rating_counts(spark, tiny_dir))
    assert "ReadSchema: struct<mid:bigint>" in text


def test_top_k_is_limited_before_the_shuffle(spark, tiny_dir):
    text = physical(statistics.genre_top_movies(spark, tiny_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("plan", [feeds.offline_feed, feeds.cold_start_users])
def test_model_lists_are_made_for_registered_users_only(spark, tiny_dir, monkeypatch, plan):
    asked, make = [], feeds.cf.user_recommendations

    def spy(raters, *rest, **options):
        asked.append(raters)
        return make(raters, *rest, **options)

    monkeypatch.setattr(feeds.cf, "user_recommendations", spy)
    plan(spark, tiny_dir)
    t = Tables(spark, tiny_dir)
    assert t.ratings.join(t.users, "uid", "left_anti").count() > 0
    assert [raters.join(t.users, "uid", "left_anti").count() for raters in asked] == [0]
