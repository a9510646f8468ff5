"""Jobs that change stored tables, and the reader of raw text files."""

import pytest

from cinerank import schemas
from cinerank.plans.erasure import forget_users_job
from cinerank.plans.imports import import_source_files
from cinerank.plans.requests import apply_writes, with_applied
from cinerank.plans.statistics import refresh_statistics_job, statistics_job
from cinerank.sources import snapshots, textfiles
from cinerank.sources.textfiles import read_text_folder
from cinerank.testing import normalize

# Requests made up for the test: (id, minute of arrival, route, username, mid, score, tagname, genres).
REQUESTS = [
    (1, 1, "movies/rate/{mid}", "new", 5, 4.0, None, None),  # before the name is registered
    (2, 2, "users/register", "new", None, None, None, None),
    (3, 3, "users/register", "new", None, None, None, None),
    (4, 4, "movies/rate/{mid}", "new", 5, 4.0, None, None),
    (5, 4, "movies/rate/{mid}", "new", 5, 4.0, None, None),  # sent twice
    (6, 5, "users/genres", "new", None, None, None, "a|b|"),
    (7, 6, "movies/addtag/{mid}", "old", 5, None, " x ", None),
    (8, 6, "movies/addtag/{mid}", "old", 5, None, None, None),
    (9, 6, "users/register", "old", None, None, None, None),
    (10, 7, "users/register", None, None, None, None, None),
    (11, 7, "movies/info/{mid}", "old", 5, None, None, None),
]


def test_writes_apply_once_and_keep_earlier_rows(spark, tmp_path):
    schema = "request_id bigint, minute int, route string, username string, mid bigint, score double, tagname string, genres string"
    requests = spark.createDataFrame(REQUESTS, schema).selectExpr("*", "timestamp_seconds(minute * 60) AS received_at")
    users = spark.createDataFrame([(7, "old", True, ["c"])], "uid bigint, username string, is_first boolean, genres array<string>")
    stored = spark.createDataFrame([(7, 1, 2.0, 9)], schemas.RATINGS)
    root = str(tmp_path / "writes")
    for log in (requests.where("request_id < 5"), requests, requests):
        apply_writes(log, users, root)
    ratings = sorted(tuple(r) for r in with_applied(stored, root, "ratings").collect())
    new = 108960  # "new".hashCode() in Java
    assert ratings == [(7, 1, 2.0, 9), (new, 5, 4.0, 240), (new, 5, 4.0, 240)]
    tags = spark.read.parquet(*[f"{v}/tags" for v in snapshots.complete_versions(spark, root)])
    assert [tuple(r) for r in tags.select("uid", "mid", "tag").collect()] == [(7, 5, " x ")]
    found = {r.username: (r.uid, r.is_first, r.genres) for r in snapshots.read_together(spark, root, "users").collect()}
    assert found == {"old": (7, True, ["c"]), "new": (new, False, ["a", "b"])}
    rejected = spark.read.parquet(*[f"{v}/quarantine" for v in snapshots.complete_versions(spark, root)]).collect()
    assert {r.request_id: r.reason for r in rejected} == {
        1: "unknown user", 3: "name is taken", 8: "missing parameter", 9: "name is taken", 10: "missing username"}


@pytest.mark.parametrize("part_bytes", ["128m", "64"])
def test_lines_of_text_files_are_numbered_in_any_split(spark, tmp_path, part_bytes):
    texts = {"import/ratings/a b+%.csv": "1,2,3.0,4\r\n\r\n  x \n" + "5,6,1.5,7\n" * 40 + "last", "import/tags/t.csv": "1,2,ü ,3\r1,2,b,3\n", "import/tags/empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        lines = read_text_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("import/ratings/a b+%.csv", i + 1, v) for i, v in enumerate(["1,2,3.0,4", "", "  x ", *["5,6,1.5,7"] * 40, "last"])]
    want += [("import/tags/t.csv", 1, "1,2,ü ,3"), ("import/tags/t.csv", 2, "1,2,b,3")]
    assert sorted((r.path, r.line_no, r.value) for r in lines) == want
    assert len({r.line_id for r in lines}) == len(lines)


def test_a_stopped_import_shows_no_table(spark, tiny_dir, tmp_path):
    lines = spark.read.parquet(f"{tiny_dir}/import_lines.parquet")
    root = str(tmp_path / "import")
    first = import_source_files(lines, root)

    with pytest.raises(Exception, match="no_such_column"):
        snapshots.publish_together({"movies": (lines, []), "tags": (lines, ["no_such_column"])}, root)
    assert snapshots.latest_version(spark, root).endswith(first["movies"].rsplit("/", 2)[1])


def test_refreshed_statistics_equal_a_full_run(spark, tmp_path):
    nan = float("nan")
    movies = spark.createDataFrame([(m, "Drama|War" if m % 2 else "drama") for m in range(6)], "mid bigint, genres string")
    old = spark.createDataFrame([(1, 1, 3.0, 0), (2, 1, nan, 0), (3, 2, 5.0, 10**9), (3, 9, 1.0, 5)], schemas.RATINGS)
    new = spark.createDataFrame([(i, i, i % 5, i / 2, i * 4_000_000) for i in range(20)], "request_id bigint, uid bigint, mid bigint, score double, timestamp bigint")
    root, whole = str(tmp_path / "refreshed"), str(tmp_path / "whole")
    statistics_job(old, movies, root)
    # Batches overlap, one is empty and one comes twice.
    for batch in ("request_id >= 12", "request_id < 0", "request_id BETWEEN 5 AND 14", "request_id < 5", "request_id >= 12"):
        refresh_statistics_job(new.where(batch), movies, root)
    statistics_job(old.unionByName(new.drop("request_id")), movies, whole)
    for name in ("rating_counts", "monthly_rating_counts", "average_scores", "genre_top_movies"):
        got, want = (normalize(snapshots.read_together(spark, r, name).collect()) for r in (root, whole))
        assert got == want and got, name


def test_forgotten_users_leave_no_rows(spark, tmp_path):
    # Names and log lines made up for the test.
    users = spark.createDataFrame([(1, "ann", True, []), (1, "bob", True, []), (2, "cy", False, ["x"]), (2, "cy", False, ["x"])], schemas.USERS)
    tables = {
        "users": users,
        "api_requests": spark.createDataFrame([("ann", 1), ("cy", 2), ("Cy", 3), (None, 4)], "username string, request_id bigint"),
        **{name: spark.createDataFrame([(1, 5), (2, 5), (2, 5), (None, 6)], "uid bigint, mid bigint") for name in ("ratings", "tags", "user_factors")},
        "rating_log": spark.createDataFrame([(f"GET USER_RATING_LOG_PREFIX{x}",) for x in ("2|1|1.0|1", " +2\t", "2x|1", "22|1", "1|2", "")] + [("2|1",), (None,)], "value string"),
    }
    asked = spark.createDataFrame([("ann",), ("cy",), ("cy",), ("nobody",), (None,)], "username string")
    paths = forget_users_job(tables, asked, str(tmp_path / "first"))
    left = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert {name: rows.count() for name, rows in left.items()} == {"users": 1, "api_requests": 2, "ratings": 2, "tags": 2, "user_factors": 2, "rating_log": 6}
    again = forget_users_job(left, asked, str(tmp_path / "second"))
    assert all(spark.read.parquet(again[name]).count() == rows.count() for name, rows in left.items())
    with pytest.raises(FileExistsError):
        forget_users_job(left, asked, str(tmp_path / "second"))


def test_import_publishes_what_the_parsers_return(spark, tmp_path):
    # Lines made up for the test: valid, short and non-numeric ones, and a file of no known group.
    values = [("movies", "7^A^d^90^2001^2001^en^Drama^x^y"), ("movies", "7^A"), ("movies", "x^A^d^90^2001^2001^en^Drama^x^y"), ("ratings", "1,7,4.5,100"), ("ratings", "1,7,4.5,100"),
              ("ratings", "1,7,,100"), ("tags", "1,7, dark ,100"), ("tags", "1,8,unknown movie,100"), ("tags", "1,7"), ("other", "1"), ("tags", None)]
    rows = [(i, f"import/{group}/a.csv", i + 1, value) for i, (group, value) in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, value string")
    root = str(tmp_path / "import")
    import_source_files(lines, root)
    for name, want in {"movies": textfiles.load_movies(lines), "ratings": textfiles.load_ratings(lines), "tags": textfiles.load_tags(lines), "rejects": textfiles.import_rejects(lines)}.items():
        found = snapshots.read_together(spark, root, name)
        assert found.columns == want.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) != []
    assert [(r.mid, r.tags) for r in snapshots.read_together(spark, root, "catalog").collect()] == [(7, "dark")]
