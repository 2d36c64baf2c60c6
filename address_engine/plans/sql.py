"""Reference SQL shared by the jobs' own tests.

These statements restate, in plain SQL over the same tables, what the jobs
compute, so tests can compare the Spark plans with an independent engine.
``CLEANED_ROWS`` is a ``WITH`` prelude: it defines ``cleaned`` (one row per
raw row with the cleaned fields and ``reject_reason``) and ``valid`` (the
valid rows with ``address_key``).  It is written for DuckDB.
"""

CLEANED_ROWS = r"""
WITH norm AS (
  SELECT source_id, created_at, loaded_at,
         street AS raw_street, city AS raw_city, postal_code AS raw_postal_code, country AS raw_country,
         trim(regexp_replace(lower(street), '[^\p{L}\p{M}\p{N}/-]+', ' ', 'g'), ' ') AS s0,
         trim(regexp_replace(lower(city), '[^\p{L}\p{M}\p{N}/-]+', ' ', 'g'), ' ') AS c0,
         trim(regexp_replace(lower(postal_code), '[^\p{L}\p{M}\p{N}/-]+', ' ', 'g'), ' ') AS p0,
         trim(regexp_replace(lower(country), '[^\p{L}\p{M}\p{N}/-]+', ' ', 'g'), ' ') AS n0
  FROM raw_addresses
),
unplaced AS (
  SELECT *,
         CASE WHEN s0 IN (SELECT token FROM placeholders) THEN NULL ELSE s0 END AS s1,
         CASE WHEN c0 IN (SELECT token FROM placeholders) THEN NULL ELSE c0 END AS city,
         CASE WHEN p0 IN (SELECT token FROM placeholders) THEN NULL ELSE p0 END AS p1,
         CASE WHEN n0 IN (SELECT token FROM placeholders) THEN NULL ELSE n0 END AS country
  FROM norm
),
expanded AS (
  SELECT u.*,
         CASE WHEN a.expansion IS NOT NULL THEN regexp_replace(u.s1, '[^ ]+$', '') || a.expansion ELSE u.s1 END AS street,
         CASE WHEN regexp_replace(u.p1, '[ /-]', '', 'g') IN (SELECT token FROM placeholders) THEN NULL
              ELSE regexp_replace(u.p1, '[ /-]', '', 'g') END AS postal_code
  FROM unplaced u
  LEFT JOIN abbreviations a ON a.abbr = regexp_extract(u.s1, '^.+ ([^ ]+)$', 1)
),
cleaned AS (
  SELECT source_id, created_at, loaded_at, raw_street, raw_city, raw_postal_code, raw_country,
         street, city, postal_code, country,
         CASE WHEN street IS NULL THEN 'missing_street'
              WHEN NOT regexp_matches(street, '\p{L}') THEN 'bad_street'
              WHEN city IS NULL THEN 'missing_city' END AS reject_reason
  FROM expanded
),
valid AS (
  SELECT source_id, created_at, loaded_at, street, city, postal_code, country,
         sha256(coalesce(street, '') || '|' || coalesce(city, '') || '|' || coalesce(postal_code, '') || '|'
                || coalesce(country, '')) AS address_key
  FROM cleaned WHERE reject_reason IS NULL
),
distinct_addresses AS (
  SELECT address_key, any_value(street) AS street, any_value(city) AS city,
         any_value(postal_code) AS postal_code, any_value(country) AS country,
         min(source_id) AS first_source_id, count(*) AS n_source_rows
  FROM valid GROUP BY address_key
),
pending AS (
  SELECT * FROM distinct_addresses
  WHERE address_key NOT IN (SELECT address_key FROM geocoded_addresses WHERE address_key IS NOT NULL)
)
"""

# The prelude above, without the steps that read the result table.
CLEANED_ROWS_NO_RESULTS = CLEANED_ROWS.split(",\npending AS")[0] + "\n"

# Reply decoding, appended to CLEANED_ROWS: requests of pending addresses,
# their latest reply, and the decoded status and candidate list.
REPLIES = r""",
latest AS (
  SELECT query, arg_max_null(body, fetched_at) AS body, max(fetched_at) AS fetched_at, count(*) AS n_attempts
  FROM responses GROUP BY query
),
requests AS (
  SELECT p.address_key, concat_ws(', ', p.street, p.postal_code, p.city, p.country) AS query
  FROM pending p
),
looked_up AS (
  SELECT r.address_key, r.query, l.body, l.query IS NOT NULL AS found
  FROM requests r LEFT JOIN latest l ON l.query = r.query
),
parsed AS (
  SELECT address_key, query, found, body,
         CASE WHEN found AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj
  FROM looked_up
),
replies AS (
  SELECT address_key, query, found,
         CASE WHEN NOT found THEN 'error'
              WHEN json_type(obj, '$.status') = 'VARCHAR' THEN json_extract_string(obj, '$.status') END AS status,
         CASE WHEN found AND json_type(obj, '$.candidates') = 'ARRAY'
              THEN CAST(json_array_length(obj, '$.candidates') AS BIGINT) ELSE 0 END AS n_candidates,
         obj
  FROM parsed
),
decoded AS (
  SELECT r.address_key, r.status, CAST(i.pos AS INTEGER) AS pos,
         CASE WHEN json_type(r.obj, '$.candidates[' || i.pos || '].formatted_address') = 'VARCHAR'
              THEN json_extract_string(r.obj, '$.candidates[' || i.pos || '].formatted_address') END AS formatted_address,
         CASE WHEN json_type(r.obj, '$.candidates[' || i.pos || '].lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(r.obj, '$.candidates[' || i.pos || '].lat') AS DOUBLE) END AS lat,
         CASE WHEN json_type(r.obj, '$.candidates[' || i.pos || '].lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(r.obj, '$.candidates[' || i.pos || '].lon') AS DOUBLE) END AS lon,
         CASE WHEN json_type(r.obj, '$.candidates[' || i.pos || '].precision') = 'VARCHAR'
              THEN json_extract_string(r.obj, '$.candidates[' || i.pos || '].precision') END AS precision,
         CASE WHEN json_type(r.obj, '$.candidates[' || i.pos || '].partial') = 'BOOLEAN'
              THEN CAST(json_extract(r.obj, '$.candidates[' || i.pos || '].partial') AS BOOLEAN) END AS partial
  FROM replies r, LATERAL (SELECT unnest(range(r.n_candidates)) AS pos) i
  UNION ALL
  SELECT address_key, status, NULL, NULL, NULL, NULL, NULL, NULL FROM replies WHERE n_candidates = 0
)
"""


def outcomes(precisions: tuple[str, ...] = ("exact",)) -> str:
    """Outcome per decoded row and the chosen row per address, appended after REPLIES."""
    plist = ", ".join("'%s'" % p for p in precisions)
    return rf""",
rated AS (
  SELECT *,
         CASE WHEN status IS NULL THEN 'malformed'
              WHEN status = 'error' THEN 'error'
              WHEN status <> 'ok' OR formatted_address IS NULL THEN 'no_match'
              WHEN lat IS NULL OR lon IS NULL OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates'
              WHEN partial IS NULL OR partial THEN 'partial'
              WHEN precision IS NULL OR precision NOT IN ({plist}) THEN 'imprecise'
              ELSE 'accepted' END AS outcome
  FROM decoded
),
chosen AS (
  SELECT address_key, outcome, pos,
         CASE WHEN outcome = 'accepted' THEN formatted_address END AS formatted_address,
         CASE WHEN outcome = 'accepted' THEN lat END AS lat,
         CASE WHEN outcome = 'accepted' THEN lon END AS lon,
         CASE WHEN outcome = 'accepted' THEN precision END AS precision
  FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key
                                 ORDER BY CASE WHEN outcome = 'accepted' THEN 0 ELSE 1 END, pos NULLS FIRST) AS rn
    FROM rated
  ) WHERE rn = 1
),
appended AS (
  SELECT p.address_key, p.street, p.city, p.postal_code, p.country, c.formatted_address, c.lat, c.lon
  FROM pending p JOIN chosen c USING (address_key)
  WHERE c.outcome = 'accepted'
)
"""


def json_object(b: str) -> str:
    """DuckDB text for ``b`` when it is a JSON object, else NULL (never raises)."""
    return f"(CASE WHEN json_valid({b}) THEN CASE WHEN json_type({b}) = 'OBJECT' THEN {b} END END)"


def json_status(b: str) -> str:
    """DuckDB text for the decoder's status of body ``b``."""
    o = json_object(b)
    return f"(CASE WHEN json_type({o}, '$.status') = 'VARCHAR' THEN json_extract_string({o}, '$.status') END)"
