"""Raw file import: typed movie, rating and tag rows, rejected lines, and the import job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import fresh_location
from cinerank.sources import snapshots, textfiles
from cinerank.sources.tables import Tables


def load_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textfiles.load_movies(Tables(spark, tables_dir).import_lines)


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textfiles.load_ratings(Tables(spark, tables_dir).import_lines)


def load_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textfiles.load_tags(Tables(spark, tables_dir).import_lines)


def import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textfiles.import_rejects(Tables(spark, tables_dir).import_lines)


def import_source_files(lines: DataFrame, out_root: str) -> dict[str, str]:
    """Import job: parse the three file groups and publish every table as one version.

    Publishes ``movies``, ``ratings``, ``tags``, the quarantine ``rejects``
    (line id, path, line number, text and reason) and the tag-enriched
    ``catalog`` under ``out_root``.  They become visible together; a stopped
    run shows nothing and a rerun adds a newer version.  Each line is parsed once.
    """
    groups = [textfiles.store_parsed(parse(lines)) for parse in (textfiles.parse_movie_lines, textfiles.parse_rating_lines, textfiles.parse_tag_lines)]
    columns = (textfiles.MOVIE_COLUMNS, textfiles.RATING_COLUMNS, textfiles.TAG_COLUMNS)
    movies, ratings, tags = (textfiles.valid_rows(group, names) for group, names in zip(groups, columns, strict=True))
    # Ids after the movie split a much rated or tagged movie over several files.
    return snapshots.publish_together({
        "movies": (movies, ["mid"]),
        "ratings": (ratings, ["mid", "uid", "timestamp"]),
        "tags": (tags, ["mid", "uid", "timestamp"]),
        "rejects": (textfiles.import_rejects(lines, groups), ["line_id"]),
        "catalog": (textfiles.catalog_from_lines(movies, tags), ["mid"]),
    }, out_root)


def load_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the import job into a fresh folder and returns the published catalog."""
    out_root = fresh_location(spark, "load_source_files")
    import_source_files(Tables(spark, tables_dir).import_lines, out_root)
    return snapshots.read_together(spark, out_root, "catalog")


# SQL statements of the same results, over views named like the tables.
_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT = "(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _trim(x: str) -> str:
    return _JTRIM.format(x=x)


_MOVIE_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]
_MOVIE_PARSE = f"""
SELECT line_id, path, line_no, value, f, {_int(_trim('f[1]'))} AS mid,
  {', '.join(f"{_trim(f'f[{i + 2}]')} AS {c}" for i, c in enumerate(_MOVIE_FIELDS))}
FROM (SELECT *, string_split(value, '^') AS f FROM import_lines WHERE starts_with(path, 'import/movies/'))
"""
LOAD_MOVIES_SQL = f"""
SELECT mid, {', '.join(_MOVIE_FIELDS)} FROM ({_MOVIE_PARSE}) WHERE len(f) >= 10 AND mid IS NOT NULL
"""
_SCORE = ("(CASE WHEN regexp_full_match({x}, '[+-]?(NaN|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)') "
          "THEN TRY_CAST({x} AS DOUBLE) END)")
_RATING_PARSE = f"""
SELECT line_id, path, line_no, value, f, {_int('f[1]')} AS uid, {_int('f[2]')} AS mid,
  {_SCORE.format(x=_trim('f[3]'))} AS score, {_int('f[4]')} AS "timestamp"
FROM (SELECT *, string_split(value, ',') AS f FROM import_lines WHERE starts_with(path, 'import/ratings/'))
"""
LOAD_RATINGS_SQL = f"""
SELECT uid, mid, score, "timestamp" FROM ({_RATING_PARSE})
WHERE len(f) >= 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
"""
_TAG_PARSE = f"""
SELECT line_id, path, line_no, value, f, {_int('f[1]')} AS uid, {_int('f[2]')} AS mid,
  {_trim('f[3]')} AS tag, {_int('f[4]')} AS "timestamp"
FROM (SELECT *, string_split(value, ',') AS f FROM import_lines WHERE starts_with(path, 'import/tags/'))
"""
LOAD_TAGS_SQL = f"""
SELECT uid, mid, tag, "timestamp" FROM ({_TAG_PARSE})
WHERE len(f) >= 4 AND uid IS NOT NULL AND mid IS NOT NULL AND "timestamp" IS NOT NULL
"""
LOAD_SOURCE_FILES_SQL = f"""
WITH m AS ({LOAD_MOVIES_SQL}), t AS ({LOAD_TAGS_SQL}),
ts AS (SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM t
       WHERE mid IN (SELECT mid FROM m) GROUP BY mid)
SELECT m.*, ts.tags FROM m LEFT JOIN ts ON ts.mid = m.mid
"""
