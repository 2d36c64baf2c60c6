"""Jobs that correct addresses by what the other source rows say, to save lookups."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from address_engine.operators import completion, corrections
from address_engine.plans import sql
from address_engine.plans.cleaning import distinct_addresses
from address_engine.plans.common import new_work_dir, save


def unify_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses after writing every country in one way.

    Two more outputs are saved in the run's work folder: ``country_names``,
    each replaced value with its replacement, and ``corrected_keys``, every
    address key with its new key.
    """
    work = new_work_dir(spark, "unify_countries")
    distinct = save(distinct_addresses(spark, tables_dir), posixpath.join(work, "distinct"))
    names = save(corrections.country_names(distinct, work), posixpath.join(work, "country_names"))
    return _merged(corrections.with_country_names(distinct, names), work)


def correct_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses after replacing misspelt street words by the usual ones of their city.

    The second output, ``corrected_keys`` in the run's work folder, has every
    address key with its new key.
    """
    work = new_work_dir(spark, "correct_spellings")
    distinct = save(distinct_addresses(spark, tables_dir), posixpath.join(work, "distinct"))
    return _merged(corrections.with_usual_spellings(distinct, work), work)


def _merged(rows: DataFrame, work: str) -> DataFrame:
    rows = save(rows, posixpath.join(work, "corrected"))
    rows.select("address_key", "corrected_key").write.parquet(posixpath.join(work, "corrected_keys"))
    return completion.merged(rows, "corrected_key")


# Groups corrected addresses; the statement before it defines ``corrected``.
_MERGED = """
SELECT sha256(street || '|' || city || '|' || coalesce(postal_code, '') || '|' || coalesce(country, '')) AS address_key,
       street, city, postal_code, country, min(first_source_id) AS first_source_id,
       CAST(sum(n_source_rows) AS BIGINT) AS n_source_rows, count(*) AS n_addresses
FROM corrected GROUP BY street, city, postal_code, country
"""

UNIFY_COUNTRIES_SQL = sql.CLEANED_ROWS_NO_RESULTS.replace("WITH norm AS", "WITH RECURSIVE norm AS", 1) + """,
places AS (SELECT DISTINCT country, street, city, postal_code FROM distinct_addresses
           WHERE country IS NOT NULL AND postal_code IS NOT NULL),
sizes AS (SELECT country, count(*) AS n FROM places GROUP BY country),
shared AS (
  SELECT a.country AS a, b.country AS b, count(*) AS n FROM places a JOIN places b USING (street, city, postal_code)
  WHERE a.country <> b.country GROUP BY 1, 2
),
replaced AS (
  SELECT s.a AS country, s.b AS replacement FROM shared s JOIN sizes x ON x.country = s.a JOIN sizes y ON y.country = s.b
  WHERE 2 * s.n >= x.n AND (y.n > x.n OR (y.n = x.n AND s.b < s.a))
  QUALIFY row_number() OVER (PARTITION BY s.a ORDER BY y.n DESC, s.b) = 1
),
walk(country, replacement) AS (
  SELECT country, replacement FROM replaced
  UNION ALL SELECT w.country, r.replacement FROM walk w JOIN replaced r ON r.country = w.replacement
),
last AS (SELECT * FROM walk WHERE replacement NOT IN (SELECT country FROM replaced)),
corrected AS (
  SELECT d.* REPLACE (coalesce(l.replacement, d.country) AS country) FROM distinct_addresses d LEFT JOIN last l USING (country)
)
""" + _MERGED

CORRECT_SPELLINGS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """,
parts AS (SELECT address_key, city, n_source_rows, unnest(string_split(street, ' ')) AS word FROM distinct_addresses),
words AS (
  SELECT city, word, sum(n_source_rows) AS weight
  FROM (SELECT DISTINCT * FROM parts WHERE NOT regexp_matches(word, '[0-9]') AND word <> '') GROUP BY city, word
),
usual AS (
  SELECT a.city, a.word, b.word AS usual FROM words a JOIN words b ON a.city = b.city AND b.weight >= 10 * a.weight
  WHERE length(a.word) >= 4 AND a.word <> b.word AND abs(length(a.word) - length(b.word)) <= 1 AND CASE
    WHEN length(a.word) = length(b.word) THEN
      len(list_filter(range(1, length(a.word) + 1), lambda i: substr(a.word, i, 1) <> substr(b.word, i, 1))) = 1
    WHEN length(a.word) > length(b.word) THEN
      list_contains(list_transform(range(1, length(a.word) + 1), lambda i: substr(a.word, 1, i - 1) || substr(a.word, i + 1)), b.word)
    ELSE list_contains(list_transform(range(1, length(b.word) + 1), lambda i: substr(b.word, 1, i - 1) || substr(b.word, i + 1)), a.word)
  END
  QUALIFY row_number() OVER (PARTITION BY a.city, a.word ORDER BY b.weight DESC, b.word) = 1
),
places AS (
  SELECT address_key, city, unnest(string_split(street, ' ')) AS word, generate_subscripts(string_split(street, ' '), 1) AS p
  FROM distinct_addresses
),
streets AS (
  SELECT address_key, string_agg(coalesce(u.usual, p.word), ' ' ORDER BY p.p) AS street
  FROM places p LEFT JOIN usual u ON u.city = p.city AND u.word = p.word GROUP BY address_key
),
corrected AS (SELECT d.* REPLACE (s.street AS street) FROM distinct_addresses d JOIN streets s USING (address_key))
""" + _MERGED
