"""Sketch and shape jobs over a folder of tables.

Each function takes the session and the folder holding ``sketch_lines``,
``shapes`` and ``shape_stats`` and returns the result DataFrame. Jobs that
keep a side table (the validation quarantine) write it below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import shapes as S
from corvid.operators import sketches as K
from corvid.session import job_dir
from corvid.sources.sinks import write_table
from corvid.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sketch_lines")


def sketch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sketch records of every line that is a JSON object."""
    return K.sketch_records(_lines(spark, tables_dir))


def sketch_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validity and first failing rule per line; rejected lines go to a quarantine table.

    Lines are checked once: the verdicts are written, with the text of rejected
    lines, and both results are read from there.
    """
    target = quarantine_dir or f"{job_dir(spark, 'sketch_validation', tables_dir)}/quarantine"
    verdicts = K.validate_sketches(_lines(spark, tables_dir), keep_line=True)
    verdicts = verdicts.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    checked = spark.read.parquet(write_table(verdicts, f"{target}_verdicts"))
    write_table(checked.filter(~F.col("valid")).select("line_no", "reason", "line"), target)
    return checked.drop("line")


def sketch_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the shapes and shape statistics tables that the shape jobs read, and a quarantine of invalid lines.

    Returns one row per sketch with the columns of both tables.
    """
    out = out_dir or job_dir(spark, "sketch_tables", tables_dir)
    sketch_validation(spark, tables_dir, f"{out}/quarantine")
    facts = spark.read.parquet(write_table(K.sketch_facts(_lines(spark, tables_dir)), f"{out}/sketches"))
    write_table(facts.select("key_id", "word", "countrycode"), f"{out}/shapes")
    write_table(facts.select("key_id", "word", "timestamp", "recognized", "total_strokes"), f"{out}/shape_stats")
    return facts


def sketch_recognition_job(spark: SparkSession, tables_dir: str, word: str = "cat") -> DataFrame:
    """Recognized and weekend-unrecognized counts of the valid sketches of ``word``."""
    return K.recognition_counts(K.valid_sketches(_lines(spark, tables_dir)), word)


def sketch_recognition_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recognition job's counts for every word at once."""
    return K.recognition_counts_by_word(K.valid_sketches(_lines(spark, tables_dir)))


def sketch_distant_country_job(
    spark: SparkSession, tables_dir: str, word: str = "cat", k: float = 50.0
) -> DataFrame:
    """Per country, valid sketches of ``word`` whose first point lies beyond ``k``."""
    return K.distant_counts_by_country(K.valid_sketches(_lines(spark, tables_dir)), word, k)


def sketch_distant_by_word_country(spark: SparkSession, tables_dir: str, k: float = 50.0) -> DataFrame:
    """Per word and country, valid sketches whose first point lies beyond ``k``."""
    return K.distant_counts_by_word_country(K.valid_sketches(_lines(spark, tables_dir)), k)


def sketch_stroke_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and stroke count: valid sketches, share of them recognized, mean points per stroke."""
    return K.stroke_profile(_lines(spark, tables_dir))


def shape_average_strokes_job(spark: SparkSession, tables_dir: str, word: str = "cat") -> DataFrame:
    """Mean strokes of recognized and unrecognized sketches of ``word``."""
    return S.average_strokes(read_table(spark, tables_dir, "shape_stats"), word)


def shape_strokes_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strokes and group sizes for every word."""
    return S.average_strokes_by_word(read_table(spark, tables_dir, "shape_stats"))


def shape_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows joined to shapes rows of the same key_id."""
    return S.join_shapes(read_table(spark, tables_dir, "shape_stats"), read_table(spark, tables_dir, "shapes"))


def shape_sparse_country_job(
    spark: SparkSession, tables_dir: str, word: str = "cat", strokes: int = 5
) -> DataFrame:
    """Per country, joined unrecognized sketches of ``word`` with fewer than ``strokes`` strokes."""
    return S.sparse_counts_by_country(
        read_table(spark, tables_dir, "shape_stats"), read_table(spark, tables_dir, "shapes"), word, strokes
    )


# Expected-result SQL (DuckDB) for the shape jobs, over views named after the tables.
SHAPE_AVERAGE_STROKES_SQL = """
WITH kept AS (
  SELECT word, recognized = 'True' AS rec, CAST(total_strokes AS BIGINT) AS n
  FROM shape_stats
  WHERE recognized IN ('True', 'False') AND regexp_full_match(total_strokes, '[0-9]+') AND word = 'cat'
)
SELECT 'cat' AS word,
  COALESCE(CAST(FLOOR((SUM(n) FILTER (WHERE rec) * 200000 + COUNT(*) FILTER (WHERE rec))
       / (2 * NULLIF(COUNT(*) FILTER (WHERE rec), 0))) AS DOUBLE) / 100000, 0) AS avg_strokes_recognized,
  COALESCE(CAST(FLOOR((SUM(n) FILTER (WHERE NOT rec) * 200000 + COUNT(*) FILTER (WHERE NOT rec))
       / (2 * NULLIF(COUNT(*) FILTER (WHERE NOT rec), 0))) AS DOUBLE) / 100000, 0) AS avg_strokes_unrecognized
FROM kept
"""

SHAPE_STROKES_BY_WORD_SQL = """
WITH kept AS (
  SELECT word, recognized = 'True' AS rec, CAST(total_strokes AS BIGINT) AS n
  FROM shape_stats
  WHERE recognized IN ('True', 'False') AND regexp_full_match(total_strokes, '[0-9]+')
)
SELECT word,
  COALESCE(CAST(FLOOR((SUM(n) FILTER (WHERE rec) * 200000 + COUNT(*) FILTER (WHERE rec))
       / (2 * NULLIF(COUNT(*) FILTER (WHERE rec), 0))) AS DOUBLE) / 100000, 0) AS avg_strokes_recognized,
  COALESCE(CAST(FLOOR((SUM(n) FILTER (WHERE NOT rec) * 200000 + COUNT(*) FILTER (WHERE NOT rec))
       / (2 * NULLIF(COUNT(*) FILTER (WHERE NOT rec), 0))) AS DOUBLE) / 100000, 0) AS avg_strokes_unrecognized,
  COUNT(*) FILTER (WHERE rec) AS n_recognized,
  COUNT(*) FILTER (WHERE NOT rec) AS n_unrecognized
FROM kept
GROUP BY word
"""

SHAPE_SPARSE_COUNTRY_SQL = """
SELECT c.countrycode, COUNT(*) AS count
FROM shape_stats s JOIN shapes c ON s.key_id = c.key_id
WHERE s.word = 'cat' AND s.recognized = 'False'
  AND regexp_full_match(s.total_strokes, '[0-9]+') AND CAST(s.total_strokes AS BIGINT) < 5
GROUP BY c.countrycode
ORDER BY c.countrycode NULLS FIRST
"""

SHAPE_JOINED_SQL = """
SELECT s.key_id, s.word, c.countrycode,
  CASE s.recognized WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS recognized,
  CASE WHEN regexp_full_match(s.total_strokes, '[0-9]+') THEN TRY_CAST(s.total_strokes AS INTEGER) END AS total_strokes
FROM shape_stats s JOIN shapes c ON s.key_id = c.key_id
"""

_SKETCH_CHECKS_SQL = r"""
p AS (
  SELECT line_no, line, COALESCE(json_valid(line), FALSE) AND regexp_matches(line, '^[ \t\n\r]*\{') AS obj FROM sketch_lines
),
f AS (
  SELECT line_no, obj,
    CASE WHEN obj THEN json_type(line, '$.word') END AS tw, CASE WHEN obj THEN json_extract_string(line, '$.word') END AS word,
    CASE WHEN obj THEN json_type(line, '$.countrycode') END AS tc, CASE WHEN obj THEN json_extract_string(line, '$.countrycode') END AS cc,
    CASE WHEN obj THEN json_type(line, '$.recognized') END AS tr, CASE WHEN obj THEN json_extract_string(line, '$.recognized') END AS rec,
    CASE WHEN obj THEN json_type(line, '$.key_id') END AS tk, CASE WHEN obj THEN json_extract_string(line, '$.key_id') END AS key_id,
    CASE WHEN obj THEN json_type(line, '$.drawing') END AS td,
    CASE WHEN obj THEN json_type(line, '$.timestamp') END AS tt, CASE WHEN obj THEN json_extract_string(line, '$.timestamp') END AS ts,
    CASE WHEN obj AND json_type(line, '$.drawing') = 'ARRAY' THEN json_extract(line, '$.drawing[*]') END AS strokes,
    CASE WHEN obj THEN TRY_CAST(json_extract(line, '$.drawing[0][0][0]') AS DOUBLE) END AS x,
    CASE WHEN obj THEN TRY_CAST(json_extract(line, '$.drawing[0][1][0]') AS DOUBLE) END AS y
  FROM p
),
v AS (
  SELECT *,
    CASE
      WHEN NOT obj THEN 'not_json'
      WHEN tw IS NULL OR tw = 'NULL' OR tc IS NULL OR tc = 'NULL' OR tr IS NULL OR tr = 'NULL'
        OR tk IS NULL OR tk = 'NULL' OR td IS NULL OR td = 'NULL' THEN 'missing_field'
      WHEN tw <> 'VARCHAR' OR NOT regexp_full_match(word, '[\p{L}\s]*') THEN 'word'
      WHEN tc <> 'VARCHAR' OR length(cc) <> 2 OR upper(cc) <> cc OR lower(cc) = cc THEN 'countrycode'
      WHEN NOT (tr = 'BOOLEAN' OR (tr IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(rec AS DOUBLE) IN (0, 1))) THEN 'recognized'
      WHEN tk <> 'VARCHAR' OR NOT regexp_full_match(key_id, '[0-9]{16}') THEN 'key_id'
      WHEN td <> 'ARRAY' OR len(strokes) < 1
        OR NOT list_bool_and(list_transform(strokes, lambda s: json_type(s) = 'ARRAY' AND json_array_length(s) = 2)) THEN 'drawing'
    END AS reason,
    CASE WHEN tr = 'BOOLEAN' THEN rec = 'true' ELSE TRY_CAST(rec AS DOUBLE) = 1 END AS recognized_flag
  FROM f
),
ok AS (
  SELECT word, cc AS countrycode, recognized_flag AS recognized, x, y,
    CASE WHEN tt = 'VARCHAR' THEN left(ts, length(ts) - 4) END AS t
  FROM v WHERE reason IS NULL
),
w AS (
  SELECT *, COALESCE(regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
      AND dayofweek(try_strptime(left(t, 19), '%Y-%m-%d %H:%M:%S')) IN (0, 6), FALSE) AS weekend
  FROM ok
)
"""

SKETCH_VALIDATION_SQL = "WITH " + _SKETCH_CHECKS_SQL.replace("\n),\nok AS", "\n),\nok_unused AS") + """
SELECT line_no, reason IS NULL AS valid, reason FROM v
"""

SKETCH_RECOGNITION_SQL = "WITH " + _SKETCH_CHECKS_SQL + """
SELECT 'cat' AS word, COUNT(*) FILTER (WHERE recognized) AS recognized_count,
  COUNT(*) FILTER (WHERE NOT recognized AND weekend) AS weekend_unrecognized_count
FROM w WHERE word = 'cat'
"""

SKETCH_RECOGNITION_BY_WORD_SQL = "WITH " + _SKETCH_CHECKS_SQL + """
SELECT word, COUNT(*) FILTER (WHERE recognized) AS recognized_count,
  COUNT(*) FILTER (WHERE NOT recognized AND weekend) AS weekend_unrecognized_count
FROM w GROUP BY word
"""

SKETCH_DISTANT_COUNTRY_SQL = "WITH " + _SKETCH_CHECKS_SQL + """
SELECT countrycode, COUNT(*) AS count FROM w
WHERE word = 'cat' AND x IS NOT NULL AND y IS NOT NULL AND sqrt(x * x + y * y) > 50
GROUP BY countrycode ORDER BY countrycode
"""

SKETCH_DISTANT_BY_WORD_COUNTRY_SQL = "WITH " + _SKETCH_CHECKS_SQL + """
SELECT word, countrycode, COUNT(*) AS count FROM w
WHERE x IS NOT NULL AND y IS NOT NULL AND sqrt(x * x + y * y) > 50
GROUP BY word, countrycode
"""
