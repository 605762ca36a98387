"""SQL statements (DuckDB dialect) stating what the listing jobs return."""

_PRICE = "CASE WHEN regexp_replace(sold_price, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(sold_price, '[^0-9]', '', 'g') AS DOUBLE) END"
_DISTRICT = "trim(split_part(display_address, ',', 4))"
_PART = "CASE WHEN len(string_split(display_address, ',')) >= {n} THEN trim(string_split(display_address, ',')[{n}]) END"

BASEMENT_VALUE_FREQUENCIES = """
WITH d AS (SELECT DISTINCT * FROM listings_raw)
SELECT lower(regexp_replace(basement_details, '^\\s+|\\s+$', '', 'g')) AS value, count(*) AS n
FROM d WHERE basement_details IS NOT NULL GROUP BY 1
"""

_DIGITS = "CASE WHEN regexp_replace({c}, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS DOUBLE) END"
_PCT = "CASE WHEN len(string_split(owner_renter_divide, '/')) = 2 THEN TRY_CAST(trim(replace(string_split(owner_renter_divide, '/')[{i}], '%', '')) AS DOUBLE) / 100 END"

TYPED_AREA_STATISTICS = f"""
WITH d AS (SELECT DISTINCT * FROM area_stats)
SELECT mls_num,
       CAST(try_strptime(trim(replace(sold_date, 'SOLD', '')), '%b %d, %Y') AS DATE) AS sold_date,
       TRY_CAST(trim(median_age) AS DOUBLE) AS median_age,
       {_DIGITS.format(c='median_income')} AS median_income,
       {_DIGITS.format(c='pop_density')} AS pop_density,
       {_DIGITS.format(c='total_owners')} AS total_owners,
       {_DIGITS.format(c='total_renters')} AS total_renters,
       {_DIGITS.format(c='total_pop')} AS total_pop,
       TRY_CAST(trim(hh_size) AS DOUBLE) AS hh_size,
       {_PCT.format(i=1)} AS owner_pct,
       {_PCT.format(i=2)} AS renter_pct
FROM d
"""

LISTINGS_WITH_AREA_STATISTICS = """
WITH l AS (SELECT DISTINCT mls_num, address, sold_price, date_scraped FROM listings_raw),
     a AS (SELECT DISTINCT * FROM area_stats)
SELECT l.mls_num, l.address, l.sold_price, l.date_scraped, a.sold_date, a.median_age, a.median_income,
       a.owner_renter_divide, a.pop_density, a.total_owners, a.hh_size, a.college_educated, a.total_renters, a.total_pop
FROM l LEFT JOIN a ON l.mls_num = a.mls_num
"""

PRICE_GAP_TO_DISTRICT_MEAN = f"""
WITH d AS (SELECT DISTINCT * FROM listings_raw),
j AS (SELECT d.mls_num, d.date_scraped, d.city, {_PART.format(n=4)} AS district, {_PRICE} AS price
      FROM d LEFT JOIN geocodes g ON d.mls_num = g.mls_num),
m AS (SELECT district, avg(price) AS mean_price FROM j WHERE district IS NOT NULL GROUP BY district)
SELECT j.mls_num, j.date_scraped, j.city, j.district, j.price, j.price - m.mean_price AS gap
FROM j LEFT JOIN m ON j.district = m.district
"""

DISTRICT_PRICE_INTERACTIONS_LONG = f"""
WITH d AS (SELECT DISTINCT * FROM listings_raw),
j AS (SELECT d.mls_num, d.date_scraped, d.city, {_PART.format(n=4)} AS district, {_PRICE} AS price
      FROM d LEFT JOIN geocodes g ON d.mls_num = g.mls_num),
lv AS (SELECT DISTINCT district AS level FROM j WHERE district IS NOT NULL)
SELECT j.mls_num, j.date_scraped, j.city, lv.level,
       CASE WHEN j.price IS NULL THEN NULL WHEN j.district = lv.level THEN j.price ELSE 0.0 END AS value
FROM j CROSS JOIN lv
"""

_BEDS = "TRY_CAST(trim(CASE WHEN contains(beds, '+') THEN split_part(beds, '+', 1) ELSE beds END) AS INTEGER)"
_BEDS_OTHER = "CASE WHEN beds IS NULL THEN NULL WHEN contains(beds, '+') THEN TRY_CAST(trim(substr(beds, instr(beds, '+') + 1)) AS INTEGER) ELSE 0 END"
_SQFT_BAND = """CASE sqft_range WHEN '700–1100 sq. ft.' THEN 900.0 WHEN '1100–1500 sq. ft.' THEN 1300.0
  WHEN '1500–2000 sq. ft.' THEN 1750.0 WHEN '2000–2500 sq. ft.' THEN 2250.0 WHEN '2500–3000 sq. ft.' THEN 2750.0
  WHEN '3000–3500 sq. ft.' THEN 3250.0 WHEN '3500–5000 sq. ft.' THEN 4250.0 END"""

TYPED_LISTING_FIELDS = f"""
WITH d AS (SELECT DISTINCT * FROM listings_raw)
SELECT mls_num, date_scraped, city,
       {_BEDS} AS beds, {_BEDS_OTHER} AS beds_other, {_BEDS} + {_BEDS_OTHER} AS beds_total,
       TRY_CAST(trim(baths) AS INTEGER) AS baths,
       CASE WHEN trim(parking) = 'no' THEN 0 ELSE TRY_CAST(trim(parking) AS INTEGER) END AS parking,
       CASE WHEN garage_spaces IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(trim(garage_spaces) AS DOUBLE)) AS INTEGER) END AS garage_spaces,
       {_SQFT_BAND} AS sqft_band,
       CASE age WHEN 'New years' THEN 1.0 WHEN '0-5 years' THEN 2.5 WHEN '6-15 years' THEN 10.5 WHEN '16-30 years' THEN 23.0
                WHEN '31-50 years' THEN 40.5 WHEN '51-99 years' THEN 75.0 WHEN '100+ years' THEN 100.0 END AS age_years,
       nullif(sqft_calc, 0) AS sqft_calc, nullif(n_rooms, 0) AS n_rooms
FROM d
"""

LOT_FRONT_DEPTH_AREA = """
WITH d AS (SELECT DISTINCT * FROM listings_raw),
t AS (SELECT mls_num, date_scraped, city, coalesce(lot_size, '0 x 0') AS txt FROM d),
u AS (SELECT *, CASE WHEN contains(txt, 'metres') THEN 'metres' WHEN contains(txt, 'acres') THEN 'acres' ELSE 'feet' END AS unit FROM t),
b AS (SELECT *, replace(txt, unit, '') AS bare FROM u),
p AS (SELECT *, trim(CASE WHEN instr(bare, 'x') > 0 THEN substr(bare, 1, instr(bare, 'x') - 1) ELSE bare END) AS f,
                trim(CASE WHEN instr(bare, 'x') > 0 THEN substr(bare, instr(bare, 'x') + 1) END) AS dp FROM b),
v AS (SELECT *, CASE WHEN f <> '0' THEN TRY_CAST(f AS DOUBLE) END AS lot_front,
                CASE WHEN dp <> '0' THEN TRY_CAST(dp AS DOUBLE) END AS lot_depth FROM p)
SELECT mls_num, date_scraped, city, lot_front, lot_depth,
       CASE WHEN lot_front * lot_depth <> 0 THEN lot_front * lot_depth END AS lot_area, unit
FROM v
"""

TAX_AND_AREA_OUTLIERS_NULLED = """
WITH d AS (SELECT DISTINCT * FROM listings_raw),
t AS (SELECT mls_num, date_scraped, city,
             CASE WHEN regexp_replace(taxes, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(taxes, '[^0-9]', '', 'g') AS DOUBLE) END AS tx,
             CAST(nullif(sqft_calc, 0) AS DOUBLE) AS sq FROM d),
m AS (SELECT avg(sq) AS m FROM t),
a AS (SELECT avg(abs(sq - m.m)) AS a FROM t, m)
SELECT mls_num, date_scraped, city,
       CASE WHEN tx > 100 AND tx < 100000 THEN tx END AS taxes_value,
       CASE WHEN sq <= m.m + 3 * a.a THEN sq END AS sqft_calc_clean
FROM t, m, a
"""

SALE_DATE_AND_DAYS_SINCE = """
WITH d AS (SELECT mls_num, date_scraped, city FROM (SELECT DISTINCT * FROM listings_raw)),
s AS (SELECT mls_num, min(CAST(try_strptime(trim(replace(sold_date, 'SOLD', '')), '%b %d, %Y') AS DATE)) AS sold
      FROM area_stats GROUP BY mls_num),
j AS (SELECT d.*, s.sold,
             coalesce(s.sold, CAST(CAST(try_strptime(d.date_scraped, '%Y-%m-%d') AS DATE) - INTERVAL 91 DAY AS DATE)) AS sold_date
      FROM d LEFT JOIN s ON d.mls_num = s.mls_num)
SELECT mls_num, date_scraped, city, sold_date,
       CASE WHEN sold IS NULL THEN 1 ELSE 0 END AS imputed,
       CAST(sold_date - DATE '2020-01-25' AS INTEGER) AS days_since
FROM j
"""

_FLAG = "CASE WHEN contains(lower({c}), '{s}') THEN 1 ELSE 0 END"

KEYWORD_FLAGS_BY_SUBSTRING = f"""
WITH d AS (SELECT DISTINCT * FROM listings_raw)
SELECT mls_num, date_scraped, city,
  {_FLAG.format(c='basement_details', s='none')} AS bsmt_none,
  {_FLAG.format(c='basement_details', s='part fin')} AS bsmt_part_fin,
  CASE WHEN contains(regexp_replace(regexp_replace(lower(basement_details), 'part fin', 'part #', 'g'), 'unfin', 'un#', 'g'), 'fin') THEN 1 ELSE 0 END AS bsmt_fin,
  {_FLAG.format(c='basement_details', s='unfin')} AS bsmt_unfin,
  {_FLAG.format(c='basement_details', s='w/o')} AS bsmt_walkout,
  {_FLAG.format(c='basement_details', s='apartment')} AS bsmt_apartment,
  {_FLAG.format(c='basement_details', s='sep entrance')} AS bsmt_separate,
  {_FLAG.format(c='exterior_type', s='brick')} AS ext_brick,
  {_FLAG.format(c='exterior_type', s='stone')} AS ext_stone,
  {_FLAG.format(c='exterior_type', s='vinyl')} AS ext_vinyl,
  {_FLAG.format(c='exterior_type', s='stucco')} AS ext_stucco,
  {_FLAG.format(c='room_names', s='rec')} AS room_rec,
  {_FLAG.format(c='room_names', s='den')} AS room_den,
  {_FLAG.format(c='room_names', s='media/ent')} AS room_media,
  {_FLAG.format(c='room_names', s='games')} AS room_games
FROM d
"""

CONTEXT_FLAGS_WITH_GUARDS = """
WITH d AS (SELECT DISTINCT * FROM listings_raw),
t AS (SELECT mls_num, date_scraped, city, lower(description) AS x FROM d)
SELECT mls_num, date_scraped, city,
  CASE WHEN contains(regexp_replace(x, 'pool( table|-size| size|s)', '#', 'g'), 'pool')
        AND NOT regexp_matches(x, '(close|walk|steps|near|drive|mins|minute|seconds)[^.!]+pool') THEN 1 ELSE 0 END AS pool,
  CASE WHEN regexp_matches(regexp_replace(x, '(builder|blder)''s', '#', 'g'), 'builder|blder|buildable|build your|sold as is')
       THEN 1 ELSE 0 END AS lot_value,
  CASE WHEN contains(x, 'rented')
         OR contains(regexp_replace(x, '(ac-|a/c-|ac |a/c |a\\.c |a-c |opport|comm|wall |wall|end-|inside-|end |inside )unit|united', '#', 'g'), 'unit')
       THEN 1 ELSE 0 END AS rental
FROM t
"""

ROOM_AREA_AND_ORDERED_NAMES = """
SELECT mls_num,
       CAST(round_even(sum(CASE WHEN regexp_matches(dimensions, '^\\s*([0-9]*\\.?[0-9]+)\\s*[x×]\\s*([0-9]*\\.?[0-9]+)')
            THEN CAST(regexp_extract(dimensions, '^\\s*([0-9]*\\.?[0-9]+)\\s*[x×]\\s*([0-9]*\\.?[0-9]+)', 1) AS DOUBLE)
               * CAST(regexp_extract(dimensions, '^\\s*([0-9]*\\.?[0-9]+)\\s*[x×]\\s*([0-9]*\\.?[0-9]+)', 2) AS DOUBLE)
            ELSE 0 END), 0) AS BIGINT) AS total_area,
       count(*) AS n_rooms,
       string_agg(name, ', ' ORDER BY pos, name, floor, dimensions) AS names,
       string_agg(coalesce(floor, ''), ', ' ORDER BY pos, name, floor, dimensions) AS floors
FROM listing_rooms GROUP BY mls_num
"""

RESOLVED_DISTRICTS = f"""
WITH g AS (SELECT mls_num, {_PART.format(n=3)} AS neighbourhood, {_PART.format(n=4)} AS district, {_PART.format(n=5)} AS area
           FROM geocodes WHERE display_address IS NOT NULL),
s1 AS (SELECT mls_num, neighbourhood, area,
              CASE WHEN neighbourhood IN (SELECT district FROM g WHERE district IS NOT NULL) THEN neighbourhood ELSE district END AS district
       FROM g),
s2 AS (SELECT mls_num, neighbourhood, area,
              CASE WHEN area IN (SELECT district FROM s1 WHERE district IS NOT NULL) THEN area ELSE district END AS district
       FROM s1),
c AS (SELECT neighbourhood, district, count(*) AS n FROM s2
      WHERE contains(district, '—') AND neighbourhood IS NOT NULL GROUP BY 1, 2),
m AS (SELECT neighbourhood, arg_min(district, (-n, district)) AS mode FROM c GROUP BY neighbourhood),
s3 AS (SELECT s2.mls_num, s2.neighbourhood, s2.area,
              CASE WHEN contains(s2.district, '—') THEN s2.district ELSE m.mode END AS district
       FROM s2 LEFT JOIN m ON s2.neighbourhood = m.neighbourhood)
SELECT mls_num, neighbourhood, area, district FROM s3 WHERE district IS NOT NULL AND contains(district, '—')
"""

NEAREST_STATION_PER_LISTING = f"""
WITH s AS (SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT g.mls_num, s.station_id, s.name,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude) - radians(g.latitude)) / 2), 2)
           + cos(radians(g.latitude)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(g.longitude)) / 2), 2)))) AS km
  FROM geocodes g, s WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL),
b AS (SELECT mls_num, arg_min(station_id, (km, station_id)) AS station_id, arg_min(name, (km, station_id)) AS name, min(km) AS km
      FROM p GROUP BY mls_num)
SELECT g.mls_num, b.station_id,
       replace(replace(split_part(b.name, ',', 1), '(', ''), ')', '') AS station_name,
       round_even(b.km, 2) AS distance_km,
       CASE WHEN b.station_id IS NOT NULL THEN {_PART.format(n=3)} END AS neighbourhood,
       CASE WHEN b.station_id IS NOT NULL THEN {_PART.format(n=4)} END AS district,
       CASE WHEN b.station_id IS NOT NULL THEN {_PART.format(n=5)} END AS area,
       g.latitude, g.longitude
FROM geocodes g LEFT JOIN b ON g.mls_num = b.mls_num
"""

PRICE_BOX_PLOT_BY_TYPE = f"""
WITH d AS (SELECT type, {_PRICE} AS price FROM (SELECT DISTINCT * FROM listings_raw)),
k AS (SELECT * FROM d WHERE price IS NOT NULL AND type IS NOT NULL),
q AS (SELECT type, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM k GROUP BY type),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.type, b.n, b.q1, b.median, b.q3,
       min(CASE WHEN k.price >= b.lo AND k.price <= b.hi THEN k.price END) AS lower_whisker,
       max(CASE WHEN k.price >= b.lo AND k.price <= b.hi THEN k.price END) AS upper_whisker,
       count(CASE WHEN k.price < b.lo OR k.price > b.hi THEN 1 END) AS n_outliers
FROM b JOIN k USING (type) GROUP BY b.type, b.n, b.q1, b.median, b.q3
"""

PRICE_TRENDS_BY_CITY = f"""
WITH d AS (SELECT city, {_PRICE} AS price, CAST(nullif(sqft_calc, 0) AS DOUBLE) AS sq, CAST(nullif(n_rooms, 0) AS DOUBLE) AS nr
           FROM (SELECT DISTINCT * FROM listings_raw)),
l AS (SELECT city, 'sqft_calc' AS predictor, price, sq AS x FROM d UNION ALL SELECT city, 'n_rooms', price, nr FROM d),
a AS (SELECT city, predictor, regr_count(price, x) AS n, regr_sxx(price, x) AS sxx, regr_syy(price, x) AS syy,
             regr_sxy(price, x) AS sxy, regr_avgx(price, x) AS mx, regr_avgy(price, x) AS my FROM l GROUP BY 1, 2)
SELECT city, predictor, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM a
"""

DISTINCT_RAW_LISTINGS = "SELECT DISTINCT * FROM listings_raw"

_LISTING_COLUMNS = [
    "mls_num", "address", "list_price", "sold_price", "beds", "baths", "parking", "description", "type", "levels",
    "sqft_range", "taxes", "laundry_level", "central_vac", "fireplace", "acreage", "lot_size", "exterior_type", "garage",
    "age", "basement_details", "driveway", "garage_spaces", "heat_type", "ac_type", "heating_fuel", "extras",
    "sqft_calc", "n_rooms", "room_floors", "room_names", "city", "date_scraped", "url",
]
_ALL_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _LISTING_COLUMNS)

LATEST_ROW_PER_LISTING = f"""
WITH v AS (SELECT *, CAST(try_strptime(date_scraped, '%Y-%m-%d') AS DATE) AS d FROM listings_raw),
r AS (SELECT *, row_number() OVER (PARTITION BY mls_num ORDER BY d DESC, city DESC NULLS LAST, url DESC NULLS LAST, {_ALL_DESC}) AS rn
      FROM v WHERE d IS NOT NULL)
SELECT * EXCLUDE (d, rn) FROM r WHERE rn = 1
"""

FLOORS_AND_ADJUSTED_ROOMS = f"""
WITH d AS (SELECT DISTINCT * FROM listings_raw),
f AS (
  SELECT mls_num, date_scraped, city, room_floors, room_names, basement_details, n_rooms, beds, baths,
         CASE WHEN room_floors IS NULL THEN NULL ELSE greatest(1, len(list_distinct(list_filter(string_split(
           replace(replace(replace(replace(replace(replace(replace(lower(room_floors), ',', ''), 'sub-bsmt', ''), 'bsmt', ''),
             'in betwn', ''), 'ground', 'main'), 'lower', 'main'), 'upper', '2nd'), ' '), lambda s: s <> '')))) END AS floors,
         CAST(nullif(n_rooms, 0) - (length(lower(room_names)) - length(regexp_replace(lower(room_names), 'bedroom|master|bathroom', '', 'g'))) * 0
           - len(regexp_extract_all(lower(room_names), 'bedroom|master|bathroom')) AS INTEGER) AS other_rooms,
         (CASE WHEN NOT contains(lower(basement_details), 'none') THEN 1 ELSE 0 END)
           + (CASE WHEN contains(lower(basement_details), 'and') THEN 1 ELSE 0 END) AS bsmt,
         {_BEDS} + {_BEDS_OTHER} AS beds_total,
         TRY_CAST(trim(baths) AS INTEGER) AS baths_n
  FROM d),
m AS (SELECT median(CAST(coalesce(floors, 0) AS DOUBLE)) AS mf, median(CAST(other_rooms AS DOUBLE)) AS mo FROM f)
SELECT mls_num, date_scraped, city,
       coalesce(CAST(floors AS DOUBLE), m.mf) + CASE WHEN contains(lower(room_floors), 'in betwn') THEN 0.25 ELSE 0.0 END AS n_floors,
       other_rooms,
       CAST(coalesce(CAST(other_rooms AS DOUBLE), m.mo) + beds_total + baths_n + bsmt AS DOUBLE) AS adjusted_rooms
FROM f, m
"""

MONTHLY_PRICES_BY_DISTRICT = f"""
WITH l AS (SELECT mls_num, date_scraped, {_PRICE} AS price FROM ({LATEST_ROW_PER_LISTING})),
s AS (SELECT mls_num, min(CAST(try_strptime(trim(replace(sold_date, 'SOLD', '')), '%b %d, %Y') AS DATE)) AS sold
      FROM area_stats GROUP BY mls_num),
m AS (
  SELECT district, CAST(date_trunc('month', coalesce(sold, CAST(date_scraped AS DATE) - 91)) AS DATE) AS month,
         count(*) AS sales, median(price) AS median_price
  FROM l LEFT JOIN s USING (mls_num) LEFT JOIN ({RESOLVED_DISTRICTS}) USING (mls_num)
  WHERE price > 0 GROUP BY ALL)
SELECT m.*, m.median_price / b.median_price - 1 AS change
FROM m LEFT JOIN m b ON m.district IS NOT DISTINCT FROM b.district AND b.month = m.month - INTERVAL 1 MONTH
"""

FIVE_NEAREST_SALES = f"""
WITH l AS (
  SELECT mls_num, latitude, longitude, {_PRICE} AS price FROM ({LATEST_ROW_PER_LISTING}) JOIN geocodes USING (mls_num)
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (
  SELECT a.mls_num, b.mls_num AS near_mls_num, b.price AS near_price,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM l a JOIN l b ON a.mls_num <> b.mls_num AND b.price > 0)
SELECT mls_num, CAST(row_number() OVER w AS INTEGER) AS rank, near_mls_num, distance_km, near_price
FROM p WINDOW w AS (PARTITION BY mls_num ORDER BY distance_km, near_mls_num) QUALIFY row_number() OVER w <= 5
"""
