"""SQL statements (DuckDB dialect) stating what the passenger jobs return.

Each constant reads the raw tables as views named after them; the tests compare
the Spark jobs with these statements.
"""

_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]

NULL_COUNTS_PER_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls FROM passengers" for c in _COLUMNS
)

CLASS_PORT_COUNTS = """
WITH k AS (SELECT pclass, embarked FROM passengers WHERE pclass IS NOT NULL AND embarked IS NOT NULL),
     c AS (SELECT DISTINCT pclass FROM k),
     e AS (SELECT DISTINCT embarked FROM k),
     n AS (SELECT pclass, embarked, count(*) AS n FROM k GROUP BY 1, 2)
SELECT c.pclass, e.embarked, coalesce(n.n, 0) AS n
FROM c CROSS JOIN e LEFT JOIN n ON n.pclass = c.pclass AND n.embarked = e.embarked
"""

SURVIVAL_RATE_BY_CLASS_AND_SEX = """
SELECT pclass, sex, count(*) AS n, avg(survived) AS rate,
       avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS lower,
       avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS upper
FROM passengers WHERE survived IS NOT NULL GROUP BY pclass, sex
"""

SHARED_TICKET_HOLDERS = """
WITH g AS (SELECT ticket, count(*) AS holders FROM passengers GROUP BY ticket HAVING count(*) >= 2)
SELECT p.ticket, g.holders, p.passenger_id, p.pclass, p.fare FROM passengers p JOIN g USING (ticket)
"""

TICKET_GROUP_FARE_SHARES = """
WITH g AS (
  SELECT ticket, count(*) AS n, arg_min_null(fare, passenger_id) AS first_fare,
         max(CASE WHEN parch > 1 THEN 1 ELSE 0 END) AS children
  FROM passengers GROUP BY ticket)
SELECT p.passenger_id, p.ticket, g.n AS group_size,
       CASE WHEN g.n >= 2 THEN g.first_fare / g.n ELSE p.fare END AS fare_share,
       CASE WHEN g.n >= 2 THEN g.children ELSE 0 END AS with_children
FROM passengers p JOIN g USING (ticket)
"""

TICKET_PARTS = """
SELECT passenger_id,
       nullif(trim(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 1)), '') AS prefix,
       regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 2) AS number,
       length(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 2)) AS digits,
       CASE WHEN left(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 2), 1) IN ('1', '2', '3')
            THEN CAST(left(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 2), 1) AS INTEGER) ELSE 0 END AS first_digit
FROM passengers
"""

CABIN_PARTS = """
WITH c AS (
  SELECT passenger_id, cabin, nullif(regexp_extract(cabin, '^(\\w)', 1), '') AS deck,
         CASE WHEN regexp_matches(cabin, '^\\w[0-9]+$') THEN CAST(substr(cabin, 2) AS DOUBLE) END AS cabin_number
  FROM passengers)
SELECT passenger_id, deck,
       CASE WHEN cabin IS NULL THEN 0 ELSE coalesce(CASE deck WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3
            WHEN 'D' THEN 4 WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'T' THEN 8 END, 0) END AS deck_code,
       cabin_number,
       CASE WHEN cabin_number < 40 THEN 1 WHEN cabin_number < 80 THEN 2 WHEN cabin_number < 200 THEN 3 ELSE 0 END AS ship_area
FROM c
"""

TITLE_AND_FILLED_AGE = """
WITH t AS (
  SELECT passenger_id, name, age,
         CASE WHEN contains(name, ', ') THEN nullif(regexp_extract(regexp_extract(name, '.*, (.*)$', 1), '^(\\w+\\.)', 1), '') END AS raw
  FROM passengers),
r AS (
  SELECT *, CASE
      WHEN raw IN ('Jonkheer.', 'Sir.', 'Mme.', 'Don.', 'Dona.', 'Lady.', 'Mlle.', 'Ms.') THEN 'Other'
      WHEN raw IN ('Capt.', 'Major.', 'Col.') THEN 'Military'
      WHEN raw IS NULL THEN 'Other' ELSE raw END AS title
  FROM t),
m AS (SELECT title, median(age) AS med FROM r GROUP BY title)
SELECT passenger_id, title, coalesce(age, med) AS adjusted_age,
       CASE WHEN contains(name, '(') THEN 1 ELSE 0 END AS maiden_name
FROM r JOIN m USING (title)
"""

FARE_QUINTILE_BINS = """
WITH e AS (SELECT quantile_cont(fare, [0.2, 0.4, 0.6, 0.8]) AS q FROM passengers)
SELECT passenger_id, fare,
       CASE WHEN fare IS NULL THEN NULL ELSE
         (CASE WHEN fare > q[1] THEN 1 ELSE 0 END) + (CASE WHEN fare > q[2] THEN 1 ELSE 0 END)
       + (CASE WHEN fare > q[3] THEN 1 ELSE 0 END) + (CASE WHEN fare > q[4] THEN 1 ELSE 0 END) END AS fare_bin
FROM passengers, e
"""

FARE_MINUS_CLASS_MEAN = """
WITH s AS (SELECT *, CASE WHEN survived IS NOT NULL THEN 'train' ELSE 'test' END AS split FROM passengers),
     m AS (SELECT split, pclass, avg(fare) AS mean_fare FROM s GROUP BY 1, 2)
SELECT passenger_id, split, fare - mean_fare AS fare_class_diff FROM s JOIN m USING (split, pclass)
"""

_CORR_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n,
       CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
            THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r
FROM passengers"""
    for i, a in enumerate(_CORR_COLUMNS) for b in _CORR_COLUMNS[i + 1:]
)

SURVIVAL_BY_TICKET_FAMILY = """
WITH p AS (
  SELECT survived, coalesce(nullif(trim(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 1)), ''), 'NONE') AS prefix
  FROM passengers WHERE survived IS NOT NULL),
f AS (
  SELECT survived, CASE
    WHEN prefix IN ('A/5', 'A/5.', 'A/4', 'A.5.', 'A4.') THEN 'A'
    WHEN prefix IN ('C.A.', 'CA', 'CA.') THEN 'C'
    WHEN prefix IN ('PC', 'LP', 'P/PP') THEN 'PP'
    WHEN prefix IN ('SOTON/O.Q.', 'SOTON/O2', 'SOTON/OQ') THEN 'SOTON'
    WHEN prefix IN ('STON/O2.', 'STON/O 2.') THEN 'STON'
    WHEN prefix IN ('W./C.', 'W/C') THEN 'WC'
    WHEN prefix IN ('F.C.', 'F.C.C.') THEN 'FC'
    WHEN prefix IN ('S.O.C.', 'S.O.P.', 'S.P.') THEN 'SO'
    ELSE prefix END AS family
  FROM p)
SELECT family, count(*) AS n, avg(survived) AS rate FROM f GROUP BY family
"""

LOG_FARE_DENSITY = """
WITH x AS (SELECT pclass, ln(fare) AS x FROM passengers WHERE fare > 0),
s AS (
  SELECT pclass, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM x GROUP BY pclass
  HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (
  SELECT pclass, n, s * pow(n, -0.2) AS h, lo - 0.5 * (hi - lo) AS g0, hi + 0.5 * (hi - lo) AS g1 FROM s),
p AS (
  SELECT pclass, n, h, i AS point,
         CASE WHEN i = 999 THEN g1 ELSE g0 + i * (g1 - g0) / 999 END AS gx
  FROM g, range(1000) r(i))
SELECT p.pclass, CAST(p.point AS INTEGER) AS point, p.gx AS x,
       sum(exp(-0.5 * ((p.gx - x.x) / p.h) * ((p.gx - x.x) / p.h)) / sqrt(2 * pi())) / (p.n * p.h) AS density
FROM p JOIN x USING (pclass)
GROUP BY p.pclass, p.point, p.gx, p.n, p.h
"""

FIVE_NEAREST_LABELLED_VOTE = """
WITH p AS (
  SELECT passenger_id, survived, CAST(pclass AS DOUBLE) AS a, CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END AS b,
         CAST(sibsp AS DOUBLE) AS c, CAST(parch AS DOUBLE) AS d, ln(1 + fare) AS e
  FROM passengers WHERE fare IS NOT NULL),
q AS (SELECT * FROM p WHERE survived IS NULL),
t AS (SELECT * FROM p WHERE survived IS NOT NULL),
pairs AS (
  SELECT q.passenger_id AS qid, t.passenger_id AS tid, t.survived,
         sqrt(0.0 + (q.a - t.a) * (q.a - t.a) + (q.b - t.b) * (q.b - t.b) + (q.c - t.c) * (q.c - t.c)
              + (q.d - t.d) * (q.d - t.d) + (q.e - t.e) * (q.e - t.e)) AS dist
  FROM q, t),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, tid) AS rn FROM pairs)
SELECT qid AS passenger_id, CAST(CASE WHEN sum(survived) > count(*) / 2.0 THEN 1 ELSE 0 END AS INTEGER) AS survived
FROM r WHERE rn <= 5 GROUP BY qid
"""

SURVIVAL_BY_TITLE_AND_SHARED_FARE_BIN = f"""
WITH g AS (SELECT ticket, count(*) AS n, arg_min_null(fare, passenger_id) AS first_fare FROM passengers GROUP BY ticket),
s AS (SELECT p.*, CASE WHEN g.n >= 2 THEN g.first_fare / g.n ELSE p.fare END AS fare_share FROM passengers p JOIN g USING (ticket)),
t AS (SELECT *, CASE WHEN contains(name, ', ') THEN nullif(regexp_extract(regexp_extract(name, '.*, (.*)$', 1), '^(\\w+\\.)', 1), '') END AS raw FROM s),
r AS (SELECT *, CASE
      WHEN raw IN ('Jonkheer.', 'Sir.', 'Mme.', 'Don.', 'Dona.', 'Lady.', 'Mlle.', 'Ms.') THEN 'Other'
      WHEN raw IN ('Capt.', 'Major.', 'Col.') THEN 'Military'
      WHEN raw IS NULL THEN 'Other' ELSE raw END AS title FROM t),
e AS (SELECT quantile_cont(fare_share, [0.2, 0.4, 0.6, 0.8]) AS q FROM r),
b AS (SELECT r.*, (CASE WHEN fare_share > q[1] THEN 1 ELSE 0 END) + (CASE WHEN fare_share > q[2] THEN 1 ELSE 0 END)
               + (CASE WHEN fare_share > q[3] THEN 1 ELSE 0 END) + (CASE WHEN fare_share > q[4] THEN 1 ELSE 0 END) AS fare_bin
      FROM r, e WHERE fare_share IS NOT NULL)
SELECT title, CAST(fare_bin AS INTEGER) AS fare_bin, count(*) AS n, avg(survived) AS rate,
       avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS lower,
       avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS upper
FROM b WHERE survived IS NOT NULL GROUP BY title, fare_bin
"""

SURVIVAL_AND_FARE_BY_FACTOR_LEVEL = """
WITH l AS (SELECT *, nullif(regexp_extract(ticket, '^(.* |[A-Za-z]+)?([0-9]*)', 2), '') AS num
           FROM passengers WHERE survived IS NOT NULL),
top AS (SELECT CAST(floor(max(age) + 1) AS INTEGER) AS t FROM l),
v AS (
  SELECT survived, fare, unnest([
    {'factor': 'pclass', 'level': CAST(pclass AS VARCHAR)},
    {'factor': 'sex', 'level': sex},
    {'factor': 'embarked', 'level': embarked},
    {'factor': 'deck', 'level': nullif(regexp_extract(cabin, '^[A-Za-z0-9_]'), '')},
    {'factor': 'has_cabin', 'level': CASE WHEN cabin IS NULL THEN '0' ELSE '1' END},
    {'factor': 'maiden_name', 'level': CASE WHEN contains(name, '(') THEN '1' ELSE '0' END},
    {'factor': 'ticket_len', 'level': CAST(coalesce(length(num), 0) AS VARCHAR)},
    {'factor': 'ticket_first', 'level': CASE WHEN num[1] IN ('1', '2', '3') THEN num[1] ELSE '0' END},
    {'factor': 'free_fare', 'level': CASE WHEN fare = 0 THEN '1' WHEN fare IS NOT NULL THEN '0' END},
    {'factor': 'age_group', 'level': CASE WHEN age > 0 AND ceil(age / 20) * 20 < t
       THEN '(' || CAST(ceil(age / 20) * 20 - 20 AS INTEGER) || ', ' || CAST(ceil(age / 20) * 20 AS INTEGER) || ']' END}
  ], recursive := true)
  FROM l, top)
SELECT factor, level, count(*) AS n, avg(survived) AS rate, avg(fare) AS mean_fare
FROM v WHERE level IS NOT NULL GROUP BY ALL
"""
