"""Stages of the corpus pipeline on documents with missing labels or ids. All texts are made up."""

from pyspark.sql import functions as F

from cinerank.llm.member_filter import MemberFilter, slot_of
from cinerank.llm.near_duplicates import group_near_duplicates
from cinerank.session import materialize
from corpus_pipeline import known_language, one_of_each, without_benchmarks


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "the cat went home", None), (2, "漢字", None), (3, None, None), (4, "", None), (5, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == rows[:2]


def test_one_row_of_each_group_stays_with_missing_and_repeated_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(7, one), (7, one), (None, one), (9, one + " more"), (None, two), (None, two), (7, three), (5, four), (3, four + " more")]
    docs = materialize(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    kept = {tuple(r) for r in one_of_each(spark, docs, "").collect()}
    assert kept == {(7, one), (None, two), (7, three), (3, four + " more")}
    assert one_of_each(spark, docs, "").count() == 4
    copies = group_near_duplicates(docs.where(docs.text == one)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in copies} == {(7, 7, True), (None, 7, False)}


def test_benchmark_texts_go_whatever_their_ids(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"see {passage}"), (7, passage), (7, "a clean text"), (None, "another one")], "doc_id bigint, text string")
    assert {r.text for r in without_benchmarks(spark, docs, str(tmp_path)).collect()} == {"a clean text", "another one"}


def test_filter_of_members_loses_none(spark):
    members = MemberFilter.of(spark.range(0, 3000, 3), "id")
    slots = spark.range(3000).select("id", slot_of(F.col("id")).alias("slot")).toPandas()
    found = members.may_hold(slots["slot"].to_numpy())
    assert found[slots["id"] % 3 == 0].all() and found.sum() < 1010
    assert not MemberFilter.of(spark.range(0), "id").may_hold(slots["slot"].to_numpy()).any()
