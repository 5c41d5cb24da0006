"""Reference SQL of the queries, for DuckDB over views named after the
input tables (reviews, businesses, hospital_reports, lexicon, target_users,
target_zips).

Each statement restates what a query returns, written independently of the
Spark plans, and the test suite compares every query with its statement.
They share the common-table expressions below.  Queries whose result SQL
cannot state exactly (approximations, the factor model, the fixed-point
k-core, map-valued vectors) have no statement; their tests use brute-force
checks instead.
"""

from __future__ import annotations

from ratescope.sources.schemas import HOSPITAL_REPORT_COLUMNS

# --- ratings --------------------------------------------------------------------

_VALID = """valid AS (
  SELECT * FROM reviews
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND date IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND stars >= 1 AND stars <= 5
)"""

_LATEST = _VALID + """,
latest AS (
  SELECT user_id, item_id, rating, date FROM (
    SELECT user_id, business_id AS item_id, stars AS rating, date,
           row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC, stars DESC) AS rn
    FROM valid)
  WHERE rn = 1
)"""

_PREPARED = _LATEST + """,
item_ok AS (SELECT item_id FROM latest GROUP BY item_id HAVING count(*) >= 30),
step1 AS (SELECT user_id, item_id, rating FROM latest WHERE item_id IN (SELECT item_id FROM item_ok)),
user_ok AS (SELECT user_id FROM step1 GROUP BY user_id HAVING count(*) >= 5),
prepared AS (SELECT user_id, item_id, rating FROM step1 WHERE user_id IN (SELECT user_id FROM user_ok)),
targets AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IN (SELECT user_id FROM prepared))"""

# Centred ratings scaled by the group size (cs = n * rating - sum), which
# gives the same cosine as rating - mean with exact integer arithmetic.
_USER_SIM_BASE = _PREPARED + """,
ucent AS (
  SELECT user_id, item_id, rating,
         count(*) OVER (PARTITION BY user_id) * rating - sum(rating) OVER (PARTITION BY user_id) AS cs
  FROM prepared),
unsq AS (SELECT user_id, sum(cs * cs) AS nsq FROM ucent GROUP BY user_id)"""


def _user_sim(anchor_filter: str) -> str:
    return f""",
usim_all AS (
  SELECT a.user_id AS target_id, b.user_id AS neighbor_id, count(*) AS overlap,
         sum(a.cs * b.cs) / (sqrt(max(na.nsq)) * sqrt(max(nb.nsq))) AS sim
  FROM ucent a JOIN ucent b ON a.item_id = b.item_id AND a.user_id <> b.user_id
  JOIN unsq na ON na.user_id = a.user_id JOIN unsq nb ON nb.user_id = b.user_id
  WHERE {anchor_filter}
  GROUP BY 1, 2
  HAVING count(*) >= 2 AND max(na.nsq) > 0 AND max(nb.nsq) > 0),
usim AS (SELECT * FROM usim_all WHERE sim > 0),
unbr AS (
  SELECT target_id, neighbor_id, sim, rnk FROM (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY round(sim, 12) DESC, neighbor_id) AS rnk
    FROM usim) WHERE rnk <= 50),
upred AS (
  SELECT n.target_id AS user_id, p.item_id,
         sum(n.sim * p.rating) / sum(n.sim) AS prediction, count(*) AS n_neighbors
  FROM unbr n JOIN prepared p ON p.user_id = n.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM prepared s WHERE s.user_id = n.target_id AND s.item_id = p.item_id)
  GROUP BY 1, 2 HAVING count(*) >= 3)"""


_USER_TARGETS = _USER_SIM_BASE + _user_sim("a.user_id IN (SELECT user_id FROM targets)")
_USER_ALL = _USER_SIM_BASE + _user_sim("TRUE")

_ITEM_SIM_BASE = _PREPARED + """,
tgt_items AS (
  SELECT item_id, count(*) AS n_targets FROM prepared
  WHERE user_id IN (SELECT user_id FROM targets) GROUP BY item_id),
icent AS (
  SELECT user_id, item_id, rating,
         count(*) OVER (PARTITION BY item_id) * rating - sum(rating) OVER (PARTITION BY item_id) AS cs
  FROM prepared),
insq AS (SELECT item_id, sum(cs * cs) AS nsq FROM icent GROUP BY item_id)"""


def _item_sim(neighbor_filter: str, user_filter: str) -> str:
    return f""",
isim_all AS (
  SELECT a.item_id AS item_id, b.item_id AS neighbor_id, count(*) AS overlap,
         sum(a.cs * b.cs) / (sqrt(max(na.nsq)) * sqrt(max(nb.nsq))) AS sim
  FROM icent a JOIN icent b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  JOIN insq na ON na.item_id = a.item_id JOIN insq nb ON nb.item_id = b.item_id
  WHERE {neighbor_filter}
  GROUP BY 1, 2
  HAVING max(na.nsq) > 0 AND max(nb.nsq) > 0),
isim AS (SELECT * FROM isim_all WHERE sim > 0),
inbr AS (
  SELECT item_id, neighbor_id, sim, rnk FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 12) DESC, neighbor_id) AS rnk
    FROM isim) WHERE rnk <= 50),
ipred AS (
  SELECT r.user_id, n.item_id,
         sum(n.sim * r.rating) / sum(n.sim) AS prediction, count(*) AS n_neighbors
  FROM inbr n JOIN prepared r ON r.item_id = n.neighbor_id
  WHERE {user_filter}
    AND NOT EXISTS (SELECT 1 FROM prepared s WHERE s.user_id = r.user_id AND s.item_id = n.item_id)
  GROUP BY 1, 2 HAVING count(*) >= 3)"""


_ITEM_TARGETS = _ITEM_SIM_BASE + _item_sim(
    "b.item_id IN (SELECT item_id FROM tgt_items)", "r.user_id IN (SELECT user_id FROM targets)"
)
_ITEM_ALL = _ITEM_SIM_BASE + _item_sim("TRUE", "TRUE")


def _first10(source: str, value: str) -> str:
    return f"""SELECT user_id, rnk AS rank, item_id, {value} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS rnk FROM {source})
WHERE rnk <= 10"""


LATEST_RATING = f"WITH {_LATEST} SELECT user_id, item_id, rating FROM latest"
LATEST_RATING_WITH_DATE = f"WITH {_LATEST} SELECT user_id, item_id, rating, date FROM latest"
COLD_START_RECOMMENDATIONS = f"""WITH {_PREPARED},
own AS (SELECT user_id, item_id FROM latest WHERE user_id NOT IN (SELECT user_id FROM prepared)),
cities AS (SELECT DISTINCT user_id, city, state FROM own JOIN businesses ON business_id = item_id),
venues AS (
  SELECT business_id AS item_id, city, state, avg(rating) AS mean_rating
  FROM businesses JOIN latest ON business_id = item_id WHERE is_open = 1 GROUP BY ALL HAVING count(*) >= 30)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(mean_rating, 12) DESC, item_id) AS rank, item_id, mean_rating
FROM cities JOIN venues USING (city, state)
WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.user_id = cities.user_id AND own.item_id = venues.item_id)
QUALIFY rank <= 10"""
ITEM_RATER_COUNTS = (
    f"WITH {_LATEST} SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM latest GROUP BY item_id"
)
FILTER_ITEM_SUPPORT = f"""WITH {_LATEST}
SELECT user_id, item_id, rating FROM latest
WHERE item_id IN (SELECT item_id FROM latest GROUP BY item_id HAVING count(*) >= 30)"""
FILTER_USER_SUPPORT = f"""WITH {_LATEST}
SELECT user_id, item_id, rating FROM latest
WHERE user_id IN (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 5)"""
PREPARE_RATINGS = f"WITH {_PREPARED} SELECT user_id, item_id, rating FROM prepared"
TARGET_USER_RATINGS = f"""WITH {_PREPARED}
SELECT user_id, rnk AS rank, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS rnk
  FROM prepared WHERE user_id IN (SELECT user_id FROM targets))
WHERE rnk <= 10"""
CENTER_BY_USER = f"""WITH {_PREPARED}
SELECT user_id, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM prepared"""
CENTER_BY_ITEM = f"""WITH {_PREPARED}
SELECT user_id, item_id, rating, rating - avg(rating) OVER (PARTITION BY item_id) AS centered FROM prepared"""
VECTOR_NORMS = f"""WITH {_PREPARED},
c AS (SELECT user_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM prepared)
SELECT user_id, sqrt(sum(d * d)) AS norm FROM c GROUP BY user_id"""
CO_RATED_PAIRS = f"""WITH {_PREPARED}
SELECT a.user_id AS target_id, b.user_id AS neighbor_id, count(*) AS overlap
FROM prepared a JOIN prepared b ON a.item_id = b.item_id AND a.user_id <> b.user_id
WHERE a.user_id IN (SELECT user_id FROM targets)
GROUP BY 1, 2 HAVING count(*) >= 2"""
USER_SIMILARITY = f"WITH {_USER_TARGETS} SELECT target_id, neighbor_id, overlap, sim FROM usim"
TOP_K_NEIGHBORS = f"WITH {_USER_TARGETS} SELECT target_id, rnk AS rank, neighbor_id, sim FROM unbr"
NEIGHBOR_RATINGS = f"""WITH {_USER_TARGETS}
SELECT n.target_id, n.neighbor_id, p.item_id, n.sim, p.rating
FROM unbr n JOIN prepared p ON p.user_id = n.neighbor_id"""
UNSEEN_CANDIDATE_ITEMS = f"""WITH {_USER_TARGETS}
SELECT n.target_id, p.item_id, count(*) AS n_raters
FROM unbr n JOIN prepared p ON p.user_id = n.neighbor_id
WHERE NOT EXISTS (SELECT 1 FROM prepared s WHERE s.user_id = n.target_id AND s.item_id = p.item_id)
GROUP BY 1, 2"""
PREDICT_USER_BASED = f"WITH {_USER_TARGETS} SELECT user_id, item_id, prediction, n_neighbors FROM upred"
RECOMMEND_USER_BASED = f"WITH {_USER_TARGETS} " + _first10("upred", "prediction")
TOP_NEIGHBORS_ALL_USERS = f"WITH {_USER_ALL} SELECT target_id AS user_id, rnk AS rank, neighbor_id, sim FROM unbr"
RECOMMEND_USER_BASED_ALL_USERS = f"WITH {_USER_ALL} " + _first10("upred", "prediction")

TARGET_ITEMS = f"WITH {_ITEM_SIM_BASE} SELECT item_id, n_targets FROM tgt_items"
ITEM_CANDIDATE_PAIRS = f"""WITH {_ITEM_SIM_BASE}
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS overlap
FROM prepared a JOIN prepared b ON a.user_id = b.user_id AND a.item_id <> b.item_id
WHERE b.item_id IN (SELECT item_id FROM tgt_items)
GROUP BY 1, 2"""
ITEM_SIMILARITY = f"WITH {_ITEM_TARGETS} SELECT item_id, neighbor_id, overlap, sim FROM isim"
TOP_K_ITEM_NEIGHBORS = f"WITH {_ITEM_TARGETS} SELECT item_id, rnk AS rank, neighbor_id, sim FROM inbr"
PREDICT_ITEM_BASED = f"WITH {_ITEM_TARGETS} SELECT user_id, item_id, prediction, n_neighbors FROM ipred"
RECOMMEND_ITEM_BASED = f"WITH {_ITEM_TARGETS} " + _first10("ipred", "prediction")
ITEM_NEIGHBORS_ALL_ITEMS = f"WITH {_ITEM_ALL} SELECT item_id, rnk AS rank, neighbor_id, sim FROM inbr"
RECOMMEND_ITEM_BASED_ALL_USERS = f"WITH {_ITEM_ALL} " + _first10("ipred", "prediction")

# --- hospital reports ------------------------------------------------------------

_SENTINELS = "('', '''''', '-99', '-999', '-9999', '-99999', '-999999')"
_HEADER = " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in HOSPITAL_REPORT_COLUMNS)


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN {_SENTINELS})"


_RECORDS = f"""body AS (SELECT * FROM hospital_reports WHERE NOT ({_HEADER})),
rec AS (
  SELECT DISTINCT hospital_pk, collection_week, zip,
         TRY_CAST(total_beds_7_day_avg AS DOUBLE) AS capacity,
         TRY_CAST(inpatient_beds_used_7_day_avg AS DOUBLE) AS used
  FROM body
  WHERE {_present('zip')} AND {_present('total_beds_7_day_avg')} AND {_present('inpatient_beds_used_7_day_avg')}),
records AS (
  SELECT *, used / capacity AS ratio FROM rec
  WHERE capacity IS NOT NULL AND NOT isnan(capacity) AND capacity >= 30 AND used IS NOT NULL),
hospitals AS (
  SELECT hospital_pk, min(zip) AS zip, avg(ratio) AS mean_ratio, count(*) AS n_records
  FROM records GROUP BY hospital_pk),
outcome AS (
  SELECT zip, avg(mean_ratio) AS mean_usage, count(*) AS n_hospitals FROM hospitals GROUP BY zip)"""

RECORD_USAGE_RATIO = f"WITH {_RECORDS} SELECT hospital_pk, collection_week, zip, capacity, used, ratio FROM records"
HOSPITAL_MEAN_USAGE = f"WITH {_RECORDS} SELECT hospital_pk, zip, mean_ratio, n_records FROM hospitals"
BED_USAGE_BY_ZIP = f"WITH {_RECORDS} SELECT zip, mean_usage, n_hospitals FROM outcome"
TARGET_ZIP_BED_USAGE = f"""WITH {_RECORDS}
SELECT zip, mean_usage, n_hospitals FROM outcome WHERE zip IN (SELECT postal_code FROM target_zips)"""
WEEKLY_BED_USAGE_BY_ZIP = f"""WITH {_RECORDS},
hw AS (SELECT zip, collection_week, hospital_pk, avg(ratio) AS r FROM records GROUP BY 1, 2, 3)
SELECT zip, CAST(strptime(collection_week, '%Y/%m/%d') AS DATE) AS collection_week,
       avg(r) AS mean_usage, count(*) AS n_hospitals
FROM hw GROUP BY zip, hw.collection_week"""

# Weeks all start on a Sunday, so in a run of weeks the date less seven days for each week so far is constant.
OVER_CAPACITY_SPELLS = f"""WITH {_RECORDS},
full_weeks AS (
  SELECT hospital_pk, CAST(strptime(collection_week, '%Y/%m/%d') AS DATE) AS week, max(ratio) AS ratio
  FROM records WHERE ratio >= 1 AND NOT isnan(ratio) AND hospital_pk IS NOT NULL AND collection_week IS NOT NULL
  GROUP BY 1, 2),
runs AS (
  SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY hospital_pk ORDER BY week) AS INTEGER) AS run FROM full_weeks)
SELECT hospital_pk, min(week) AS start_week, max(week) AS end_week, count(*) AS n_weeks, max(ratio) AS peak_ratio
FROM runs GROUP BY hospital_pk, run"""

FULL_HOSPITAL_ALERTS = f"""WITH {_RECORDS},
weeks AS (
  SELECT hospital_pk, CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) AS week, max(ratio) >= 1 AS is_full
  FROM records WHERE ratio >= 0 AND hospital_pk IS NOT NULL GROUP BY ALL),
latest AS (SELECT max(CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE)) AS week FROM hospital_reports)
SELECT a.hospital_pk, a.week, 'full' AS alert FROM weeks a
LEFT JOIN weeks b ON b.hospital_pk = a.hospital_pk AND b.week = a.week - 7 WHERE a.is_full AND b.is_full IS NOT true
UNION ALL
SELECT a.hospital_pk, a.week + 7, CASE WHEN b.is_full IS NULL THEN 'silent' ELSE 'free' END FROM weeks a
LEFT JOIN weeks b ON b.hospital_pk = a.hospital_pk AND b.week = a.week + 7
WHERE a.is_full AND b.is_full IS NOT true AND (b.is_full IS NOT NULL OR a.week + 7 <= (SELECT week FROM latest))"""
_COMMUNITIES = _RECORDS + """,
communities AS (
  SELECT zip5, avg(latitude) AS lat, avg(longitude) AS lon FROM (
    SELECT *, nullif(regexp_extract(postal_code, '^\\s*([0-9]{5})(\\s*|-.*)$', 1), '') AS zip5 FROM businesses)
  WHERE zip5 IS NOT NULL GROUP BY zip5),
hospital_zips AS (SELECT zip5 AS hospital_zip, lat AS hlat, lon AS hlon, mean_usage FROM communities JOIN outcome ON zip = zip5)"""


def _km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
      + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


NEAREST_HOSPITAL_USAGE = f"""WITH {_COMMUNITIES},
pairs AS (
  SELECT zip5, hospital_zip, mean_usage, CASE WHEN zip5 = hospital_zip THEN 0 ELSE {_km("lat", "lon", "hlat", "hlon")} END AS distance_km
  FROM communities LEFT JOIN hospital_zips ON true)
SELECT zip5, hospital_zip, distance_km, mean_usage FROM pairs
QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY zip5 = hospital_zip DESC, round(distance_km, 6), hospital_zip) = 1"""
BED_USAGE_CLUSTERS_GROUPS = f"""WITH {_COMMUNITIES},
places AS (SELECT * FROM hospital_zips WHERE mean_usage >= 0),
pairs AS (
  SELECT a.hospital_zip AS zip, a.mean_usage, b.mean_usage AS other,
         row_number() OVER (PARTITION BY a.hospital_zip ORDER BY a.hospital_zip = b.hospital_zip DESC,
           round({_km("a.hlat", "a.hlon", "b.hlat", "b.hlon")}, 6), b.hospital_zip) AS rnk
  FROM places a CROSS JOIN places b),
total AS (SELECT count(*) AS n, avg(mean_usage) AS m, stddev_pop(mean_usage) AS s FROM places)
SELECT zip, any_value(mean_usage) AS mean_usage, avg(other) AS group_usage,
       CASE WHEN any_value(n) >= 7 AND any_value(s) > 1e-12
            THEN (avg(other) - any_value(m)) / (any_value(s) * sqrt((any_value(n) - 6) / (6.0 * (any_value(n) - 1)))) END AS z
FROM pairs CROSS JOIN total WHERE rnk <= 6 GROUP BY zip"""

_TYPED_REPORTS = f"""body AS (SELECT * FROM hospital_reports WHERE NOT ({_HEADER})),
typed AS (
  SELECT hospital_pk,
         CAST(strptime(collection_week, '%Y/%m/%d') AS DATE) AS collection_week,
         state, hospital_name, hospital_subtype,
         CASE WHEN {_present('zip')} THEN zip END AS zip,
         CASE WHEN {_present('total_beds_7_day_avg')} THEN TRY_CAST(total_beds_7_day_avg AS DOUBLE) END AS total_beds,
         CASE WHEN {_present('inpatient_beds_used_7_day_avg')} THEN TRY_CAST(inpatient_beds_used_7_day_avg AS DOUBLE) END AS beds_used,
         ({_present('total_beds_7_day_avg')} AND TRY_CAST(total_beds_7_day_avg AS DOUBLE) IS NULL)
         OR ({_present('inpatient_beds_used_7_day_avg')} AND TRY_CAST(inpatient_beds_used_7_day_avg AS DOUBLE) IS NULL) AS bad
  FROM body)"""
INGEST_HOSPITAL_REPORTS = f"""WITH {_TYPED_REPORTS}
SELECT DISTINCT hospital_pk, collection_week, state, hospital_name, hospital_subtype, zip, total_beds, beds_used
FROM typed WHERE NOT bad"""

# --- reviews, venues, dictionary ---------------------------------------------------

INGEST_REVIEWS = f"""WITH {_VALID}
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at FROM valid"""
INGEST_BUSINESSES = "SELECT business_id, name, city, state, postal_code, is_open, categories FROM businesses"

_TERMS = """terms AS (SELECT DISTINCT lower(trim(term)) AS term FROM lexicon WHERE term IS NOT NULL),
tparts AS (
  SELECT term, ends_with(term, '*') AS is_prefix,
         CASE WHEN ends_with(term, '*') THEN left(term, length(term) - 1) ELSE term END AS stem
  FROM terms)"""
INGEST_LEXICON = f"WITH {_TERMS} SELECT term, stem, is_prefix FROM tparts"

_REVIEW_REASON = """CASE WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL THEN 'missing_id'
     WHEN date IS NULL THEN 'missing_date'
     WHEN stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5 THEN 'bad_stars' END"""
_REPORT_REASON = f"""CASE WHEN NOT {_present('zip')} THEN 'missing_zip'
     WHEN NOT {_present('total_beds_7_day_avg')} OR TRY_CAST(total_beds_7_day_avg AS DOUBLE) IS NULL THEN 'missing_capacity'
     WHEN NOT {_present('inpatient_beds_used_7_day_avg')} OR TRY_CAST(inpatient_beds_used_7_day_avg AS DOUBLE) IS NULL THEN 'missing_used'
     WHEN isnan(TRY_CAST(total_beds_7_day_avg AS DOUBLE)) OR TRY_CAST(total_beds_7_day_avg AS DOUBLE) < 30 THEN 'low_capacity' END"""
_ALL_REPORT_COLS = ", ".join(HOSPITAL_REPORT_COLUMNS)
REPORT_REJECTION_COUNTS = f"""WITH r AS (
  SELECT 'reviews' AS table_name,
         CASE WHEN row_number() OVER (PARTITION BY review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at) > 1
              THEN 'duplicate' ELSE {_REVIEW_REASON} END AS reason
  FROM reviews),
h AS (
  SELECT 'hospital_reports' AS table_name,
         CASE WHEN {_HEADER} THEN 'header'
              WHEN row_number() OVER (PARTITION BY {_ALL_REPORT_COLS}) > 1 THEN 'duplicate'
              ELSE {_REPORT_REASON} END AS reason
  FROM hospital_reports)
SELECT table_name, reason, count(*) AS n_rows FROM (SELECT * FROM r UNION ALL SELECT * FROM h)
WHERE reason IS NOT NULL GROUP BY 1, 2"""

# --- text study -----------------------------------------------------------------------

_DOCS = """qual AS (
  SELECT DISTINCT review_id, business_id, text FROM reviews
  WHERE text IS NOT NULL AND length(text) >= 256 AND review_id IS NOT NULL),
docs AS (
  SELECT q.review_id, q.business_id, b.postal_code, q.text
  FROM qual q JOIN businesses b ON b.business_id = q.business_id
  WHERE b.postal_code IS NOT NULL),
ndocs AS (SELECT postal_code, count(*) AS n_docs FROM docs GROUP BY postal_code)"""


def _matches(lower_words: bool, exact_whole: bool) -> str:
    text = "lower(text)" if lower_words else "text"
    prefix_test = "starts_with(lower(g.g), lower(k.key))" if exact_whole else "starts_with(g.g, k.key)"
    return f""",
tkeys AS (
  SELECT term, is_prefix,
         array_to_string(list_filter(regexp_split_to_array(stem, '[ \\-]+'), lambda x: x <> ''), ' ') AS key,
         len(list_filter(regexp_split_to_array(stem, '[ \\-]+'), lambda x: x <> '')) AS n_words
  FROM tparts),
toks AS (SELECT review_id, postal_code, regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}_]+') AS w FROM docs),
lens AS (SELECT DISTINCT n_words FROM tkeys WHERE n_words > 0),
grams AS (
  SELECT DISTINCT t.review_id, t.postal_code, l.n_words AS n,
         array_to_string(t.w[s.i : s.i + l.n_words - 1], ' ') AS g
  FROM toks t CROSS JOIN lens l CROSS JOIN LATERAL generate_series(1, len(t.w) - l.n_words + 1) AS s(i)),
matches AS (
  SELECT DISTINCT g.review_id, g.postal_code, k.term
  FROM grams g JOIN tkeys k ON g.n = k.n_words
  WHERE CASE WHEN k.is_prefix THEN {prefix_test} ELSE g.g = k.key END),
usage AS (
  SELECT m.postal_code, m.term, count(*) AS n_hits, max(d.n_docs) AS n_docs,
         count(*) / max(d.n_docs) AS usage
  FROM matches m JOIN ndocs d ON d.postal_code = m.postal_code
  GROUP BY 1, 2)"""


_USAGE = f"WITH {_TERMS}, {_DOCS}" + _matches(True, False)
_CASE_TERMS = """terms AS (SELECT DISTINCT trim(term) AS term FROM lexicon WHERE term IS NOT NULL),
tparts AS (
  SELECT term, ends_with(term, '*') AS is_prefix,
         CASE WHEN ends_with(term, '*') THEN left(term, length(term) - 1) ELSE term END AS stem
  FROM terms)"""
_USAGE_CASE = f"WITH {_CASE_TERMS}, {_DOCS}" + _matches(False, True)

REVIEW_POSTAL_CODES = f"""WITH {_DOCS}
SELECT review_id, business_id, postal_code, length(text) AS n_chars FROM docs"""
REVIEWS_PER_ZIP = f"WITH {_DOCS} SELECT postal_code, n_docs FROM ndocs"
REVIEW_TERM_MATCHES = f"{_USAGE} SELECT DISTINCT review_id, term FROM matches"
TERM_USAGE_BY_ZIP = f"{_USAGE} SELECT postal_code, term, n_hits, n_docs, usage FROM usage"
TERM_USAGE_EXECUTED_CASE = f"{_USAGE_CASE} SELECT postal_code, term, n_hits, n_docs, usage FROM usage"


def _top5(filter_sql: str = "TRUE") -> str:
    return f"""{_USAGE}
SELECT postal_code, rnk AS rank, term, usage FROM (
  SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY n_hits DESC, term) AS rnk
  FROM usage WHERE {filter_sql})
WHERE rnk <= 5"""


TOP_TERMS_BY_ZIP = _top5()
TARGET_ZIP_TOP_TERMS = _top5("postal_code IN (SELECT postal_code FROM target_zips)")
_WEEKLY_DOCS = """qual AS (
  SELECT DISTINCT review_id, business_id, text,
         CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM reviews
  WHERE text IS NOT NULL AND length(text) >= 256 AND review_id IS NOT NULL),
docs AS (
  SELECT q.review_id, q.business_id, b.postal_code || chr(31) || CAST(q.day - CAST(dayofweek(q.day) AS INTEGER) AS VARCHAR) AS postal_code, q.text
  FROM qual q JOIN businesses b ON b.business_id = q.business_id
  WHERE b.postal_code IS NOT NULL AND q.day IS NOT NULL),
ndocs AS (SELECT postal_code, count(*) AS n_docs FROM docs GROUP BY postal_code)"""
# Weekly usage reuses the per-code matching with the code and week joined into one key.
WEEKLY_TERM_USAGE_BY_ZIP = f"""WITH {_TERMS}, {_WEEKLY_DOCS}""" + _matches(True, False) + """
SELECT split_part(postal_code, chr(31), 1) AS postal_code,
       CAST(split_part(postal_code, chr(31), 2) AS DATE) AS week,
       term, n_hits, n_docs, usage
FROM usage"""

USAGE_WITH_OUTCOME = f"""SELECT postal_code, week, term, n_hits, n_docs, usage, mean_usage AS outcome
FROM ({WEEKLY_TERM_USAGE_BY_ZIP}) JOIN ({WEEKLY_BED_USAGE_BY_ZIP}) ON zip = postal_code AND collection_week = week"""

# Terms of more than three words can't match within a phrase.
FREQUENT_PHRASES_BY_ZIP = f"""{_USAGE},
phrases AS (
  SELECT DISTINCT t.review_id, t.postal_code, t.w[s.i : s.i + l.n - 1] AS p
  FROM toks t CROSS JOIN (VALUES (2), (3)) l(n) CROSS JOIN LATERAL generate_series(1, len(t.w) - l.n + 1) AS s(i)),
frequent AS (
  SELECT postal_code, p, count(*) AS n_hits, any_value(n_docs) AS n_docs FROM phrases JOIN ndocs USING (postal_code)
  GROUP BY postal_code, p HAVING count(*) >= 5 AND 100 * count(*) >= any_value(n_docs)),
known AS (
  SELECT DISTINCT f.p FROM (SELECT DISTINCT p FROM frequent) f CROSS JOIN generate_series(1, 3) AS s(i)
  JOIN tkeys k ON k.n_words > 0 AND s.i + k.n_words - 1 <= len(f.p)
  WHERE CASE WHEN k.is_prefix THEN starts_with(array_to_string(f.p[s.i : s.i + k.n_words - 1], ' '), k.key)
             ELSE array_to_string(f.p[s.i : s.i + k.n_words - 1], ' ') = k.key END)
SELECT postal_code, array_to_string(p, ' ') AS phrase, n_hits, n_docs, n_hits / n_docs AS usage
FROM frequent WHERE p NOT IN (SELECT p FROM known)"""

TERM_USAGE_OVERALL = f"""{_USAGE},
total AS (SELECT count(*) AS n_docs FROM docs),
hits AS (SELECT term, count(*) AS n_hits FROM matches GROUP BY term)
SELECT t.term, coalesce(h.n_hits, 0) AS n_hits, total.n_docs,
       coalesce(h.n_hits, 0) / total.n_docs AS usage
FROM tparts t CROSS JOIN total LEFT JOIN hits h ON h.term = t.term"""

# --- association -------------------------------------------------------------------------

_ASSOC_BASE = _USAGE + """, """ + _RECORDS + """,
groups AS (SELECT zip, mean_usage AS outcome FROM outcome WHERE zip IN (SELECT postal_code FROM ndocs)),
aligned AS (
  SELECT t.term, g.zip, coalesce(u.usage, 0) AS usage, g.outcome
  FROM tparts t CROSS JOIN groups g
  LEFT JOIN usage u ON u.postal_code = g.zip AND u.term = t.term),
aligned_sparse AS (
  SELECT u.term, o.zip, u.usage, o.mean_usage AS outcome
  FROM usage u JOIN outcome o ON o.zip = u.postal_code)"""


def _tests(source: str) -> str:
    # Two-sided p-value of Pearson's r by the finite series for Student's t
    # (Abramowitz and Stegun 26.7.3-4), with df = n - 2 and x = 1 - r^2.
    return f""",
stats AS (
  SELECT term, count(*) AS n, covar_pop(usage, outcome) AS cov,
         var_pop(usage) AS vx, var_pop(outcome) AS vy
  FROM {source} GROUP BY term),
corr AS (
  SELECT term, n,
         CASE WHEN n >= 3 AND vx > 0 AND vy > 0
              THEN greatest(-1.0, least(1.0, cov / (sqrt(vx) * sqrt(vy)))) END AS r
  FROM stats),
pv AS (
  SELECT c.term, c.n, c.r,
    CASE WHEN c.r IS NULL THEN NULL
         WHEN (c.n - 2) % 2 = 0 THEN
           1 - abs(c.r) * coalesce((
             SELECT sum(exp(lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5)) * pow(1 - c.r * c.r, k))
             FROM range(0, (c.n - 2) // 2) AS t(k)), 0)
         ELSE
           1 - (2 / pi()) * (asin(abs(c.r)) + abs(c.r) * coalesce((
             SELECT sum(exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(1 - c.r * c.r, k + 0.5))
             FROM range(0, (c.n - 5) // 2 + 1) AS t(k)), 0))
    END AS p_value
  FROM corr c),
m AS (SELECT count(*) AS m FROM tparts),
tests AS (
  SELECT t.term, coalesce(pv.n, 0) AS n, pv.r,
         CASE WHEN pv.p_value IS NOT NULL THEN greatest(0.0, least(1.0, pv.p_value)) END AS p_value,
         CASE WHEN pv.p_value IS NOT NULL THEN least(1.0, greatest(0.0, pv.p_value) * m.m) END AS p_adjusted
  FROM tparts t CROSS JOIN m LEFT JOIN pv ON pv.term = t.term)"""


USAGE_OUTCOME_PAIRS = f"{_ASSOC_BASE} SELECT term, zip, usage, outcome FROM aligned"
ZSCORE_BY_TERM = f"""{_ASSOC_BASE}
SELECT term, zip,
  CASE WHEN stddev_pop(usage) OVER w > 0 THEN (usage - avg(usage) OVER w) / stddev_pop(usage) OVER w END AS usage_z,
  CASE WHEN stddev_pop(outcome) OVER w > 0 THEN (outcome - avg(outcome) OVER w) / stddev_pop(outcome) OVER w END AS outcome_z
FROM aligned WINDOW w AS (PARTITION BY term)"""
TERM_OUTCOME_ASSOCIATION = f"{_ASSOC_BASE}{_tests('aligned')} SELECT term, n, r, p_value, p_adjusted FROM tests"
TERM_ASSOCIATION_SPARSE = f"{_ASSOC_BASE}{_tests('aligned_sparse')} SELECT term, n, r, p_value, p_adjusted FROM tests"
TOP_CORRELATED_TERMS = f"""{_ASSOC_BASE}{_tests('aligned')}
SELECT direction, rnk AS rank, term, r, p_value, p_adjusted FROM (
  SELECT *, row_number() OVER (PARTITION BY direction ORDER BY round(abs(r), 12) DESC, term) AS rnk
  FROM (SELECT *, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
        FROM tests WHERE r IS NOT NULL AND r <> 0))
WHERE rnk <= 20"""
