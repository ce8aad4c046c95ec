"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant reads the tables as views under their own names (districts,
search_pages, ad_pages, raw_listings, card_details).  The test suite runs them
in DuckDB and compares with the Spark jobs; they share no code with the jobs.
The area and currency rules use ASCII classes, which is all the stored
details and currencies need.
"""

# Cleaned listings: a priceless row is dropped when its (district, card_id) repeats.
CLEANED_LISTINGS_CTE = """
raw_n AS (
  SELECT title, url, NULLIF(price_raw, '') AS price_raw, price_value, price_currency,
         location_text, posted_date_raw, posted_date, time_raw, card_id, district_id,
         district_name, district,
         COUNT(*) OVER (PARTITION BY district, card_id) AS n_key
  FROM raw_listings
),
cleaned AS (
  SELECT * EXCLUDE (n_key) FROM raw_n
  WHERE NOT (price_raw IS NULL AND price_value IS NULL AND n_key > 1)
)"""

# Every joined (details, cleaned listing) pair, priced, before the validity filter.
PRICED_ALL_CTE = CLEANED_LISTINGS_CTE + """,
joined AS (
  SELECT d.card_id,
         TRY_CAST(NULLIF(regexp_extract(d.area, '([0-9]+\\.?[0-9]*)', 1), '') AS DOUBLE) AS area,
         d.number_rooms, d.furniture, COALESCE(d.condition, 'Not Specified') AS condition,
         d.date, l.title, l.url, l.price_raw, l.price_value, l.price_currency,
         l.district_id, l.district_name, d.district,
         CASE WHEN l.price_currency = 'сум' THEN l.price_value
              ELSE l.price_value * 13933 END AS price_uzs
  FROM card_details d
  JOIN cleaned l ON d.district = l.district AND d.card_id IS NOT DISTINCT FROM l.card_id
  WHERE d.district IN (SELECT district FROM districts)
),
priced_all AS (
  SELECT *, CASE WHEN area = 0 THEN NULL ELSE price_uzs / area END AS price_per_sq_meter
  FROM joined
)"""

PRICED_CTE = PRICED_ALL_CTE + """,
priced AS (
  SELECT * FROM priced_all
  WHERE price_per_sq_meter IS NOT NULL AND NOT isnan(price_per_sq_meter)
    AND price_per_sq_meter > 0
)"""

CLEAN_LISTINGS = "WITH " + CLEANED_LISTINGS_CTE + "\nSELECT * FROM cleaned"

CLEAN_ONE_DISTRICT = "WITH " + CLEANED_LISTINGS_CTE + "\nSELECT * FROM cleaned WHERE district = 'oldtown'"

CLEANING_STATS = """
WITH raw_n AS (
  SELECT district, NULLIF(price_raw, '') IS NULL AND price_value IS NULL AS priceless,
         COUNT(*) OVER (PARTITION BY district, card_id) AS n_key
  FROM raw_listings
),
per AS (
  SELECT district, COUNT(*) AS rows_in,
         COUNT(*) FILTER (WHERE priceless AND n_key > 1) AS rows_removed
  FROM raw_n GROUP BY district
)
SELECT district, rows_in::BIGINT AS rows_in, rows_removed::BIGINT AS rows_removed,
       (rows_in - rows_removed)::BIGINT AS rows_out, NULL::INTEGER AS districts FROM per
UNION ALL
SELECT NULL, SUM(rows_in)::BIGINT, SUM(rows_removed)::BIGINT,
       (SUM(rows_in) - SUM(rows_removed))::BIGINT, COUNT(*)::INTEGER FROM per
"""

PENDING_CARDS = "WITH " + CLEANED_LISTINGS_CTE + """
SELECT c.* FROM cleaned c
WHERE c.card_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM card_details d WHERE d.district = c.district AND d.card_id = c.card_id)
"""

NORMALIZE_CURRENCY = """
SELECT price_value, price_currency,
       CASE WHEN price_currency = 'сум' THEN price_value ELSE price_value * 13933 END AS price_uzs
FROM raw_listings
"""

NUMERIC_AREA = """
SELECT card_id, district, area,
       TRY_CAST(NULLIF(regexp_extract(area, '([0-9]+\\.?[0-9]*)', 1), '') AS DOUBLE) AS area_value
FROM card_details
"""

PRICED_LISTINGS = "WITH " + PRICED_CTE + "\nSELECT * FROM priced"

JOIN_DETAILS = "WITH " + CLEANED_LISTINGS_CTE + """,
d AS (SELECT district, card_id, COUNT(*) AS detail_rows FROM card_details GROUP BY ALL),
l AS (SELECT district, card_id, COUNT(*) AS listing_rows FROM cleaned GROUP BY ALL)
SELECT d.district, d.card_id, d.detail_rows::BIGINT AS detail_rows,
       l.listing_rows::BIGINT AS listing_rows, (d.detail_rows * l.listing_rows)::BIGINT AS joined_rows
FROM d JOIN l ON d.district = l.district AND d.card_id IS NOT DISTINCT FROM l.card_id
"""

AVG_BY_DISTRICT_CONDITION = "WITH " + PRICED_CTE + """
SELECT p.district, x.display_name, x.position, p.condition,
       AVG(p.price_per_sq_meter) AS avg_price_per_sq_meter, COUNT(*)::BIGINT AS rows
FROM priced p JOIN districts x ON p.district = x.district
GROUP BY p.district, x.display_name, x.position, p.condition
"""

MEDIAN_BY_DISTRICT_CONDITION = "WITH " + PRICED_CTE + """
SELECT district, condition, COUNT(*)::BIGINT AS rows,
       MEDIAN(price_per_sq_meter) AS median_price_per_sq_meter
FROM priced GROUP BY district, condition
"""

AVG_BY_DISTRICT_ROOMS = "WITH " + PRICED_CTE + """
SELECT district, number_rooms, COUNT(*)::BIGINT AS rows,
       AVG(price_per_sq_meter) AS avg_price_per_sq_meter
FROM priced GROUP BY district, number_rooms
"""

MONTHLY_PRICE_TREND = "WITH " + PRICED_CTE + """
SELECT district, date_trunc('month', date)::DATE AS posted_month, COUNT(*)::BIGINT AS rows,
       AVG(price_per_sq_meter) AS avg_price_per_sq_meter
FROM priced GROUP BY ALL
"""

OVERALL_SUMMARY = "WITH " + PRICED_CTE + """
SELECT COUNT(*)::BIGINT AS rows, AVG(price_per_sq_meter) AS mean,
       MEDIAN(price_per_sq_meter) AS median
FROM priced
"""

DISTRICT_COVERAGE = "WITH " + CLEANED_LISTINGS_CTE + """
SELECT x.district, x.display_name,
       x.district IN (SELECT district FROM cleaned) AS has_listings,
       x.district IN (SELECT district FROM card_details) AS has_details,
       x.district IN (SELECT district FROM cleaned)
         AND x.district IN (SELECT district FROM card_details) AS used
FROM districts x
"""

LISTING_COUNTS = "WITH " + PRICED_CTE + """,
loaded AS (
  SELECT district FROM districts
  WHERE district IN (SELECT district FROM cleaned) AND district IN (SELECT district FROM card_details)
),
per AS (
  SELECT l.district, (SELECT COUNT(*) FROM priced p WHERE p.district = l.district) AS rows
  FROM loaded l
)
SELECT district, rows::BIGINT AS rows, NULL::INTEGER AS districts_loaded FROM per
UNION ALL
SELECT NULL, COALESCE(SUM(rows), 0)::BIGINT, COUNT(*)::INTEGER FROM per
"""

DISTRICT_RANKING = "WITH " + PRICED_CTE + """,
m AS (SELECT district, AVG(price_per_sq_meter) AS avg_price_per_sq_meter, COUNT(*) AS rows
      FROM priced GROUP BY district)
SELECT (ROW_NUMBER() OVER (ORDER BY m.avg_price_per_sq_meter DESC, m.district))::INTEGER AS rank,
       m.district, x.display_name, m.avg_price_per_sq_meter, m.rows::BIGINT AS rows
FROM m JOIN districts x ON m.district = x.district
"""

CONDITION_RANKING = "WITH " + PRICED_CTE + """,
m AS (SELECT condition, AVG(price_per_sq_meter) AS avg_price_per_sq_meter, COUNT(*) AS rows
      FROM priced GROUP BY condition)
SELECT (ROW_NUMBER() OVER (ORDER BY avg_price_per_sq_meter DESC, condition COLLATE C))::INTEGER AS rank,
       condition, avg_price_per_sq_meter, rows::BIGINT AS rows
FROM m
"""

DISTRICT_CONDITION_HEAD = "WITH " + PRICED_ALL_CTE + """,
m AS (
  SELECT condition,
         AVG(price_per_sq_meter) FILTER (WHERE NOT isnan(price_per_sq_meter)) AS avg_price_per_sq_meter
  FROM priced_all WHERE district = 'northgate' GROUP BY condition
),
r AS (SELECT (ROW_NUMBER() OVER (ORDER BY condition COLLATE C))::INTEGER AS rank, condition,
             avg_price_per_sq_meter FROM m)
SELECT * FROM r WHERE rank <= 5
"""

PPM_HISTOGRAM = "WITH " + PRICED_CTE + """
SELECT district, (FLOOR(price_per_sq_meter / 10000) * 10000)::DOUBLE AS bucket_start,
       COUNT(*)::BIGINT AS rows
FROM priced GROUP BY ALL
"""

TOP_PRICED_ADS = "WITH " + PRICED_CTE + """,
m AS (SELECT district, card_id, MAX(price_per_sq_meter) AS max_price_per_sq_meter
      FROM priced WHERE card_id IS NOT NULL GROUP BY ALL),
r AS (SELECT district,
             (ROW_NUMBER() OVER (PARTITION BY district
                                 ORDER BY max_price_per_sq_meter DESC, card_id COLLATE C))::INTEGER AS rank,
             card_id, max_price_per_sq_meter FROM m)
SELECT * FROM r WHERE rank <= 10
"""

CHART_SERIES = "WITH " + PRICED_CTE + """,
m AS (SELECT district, condition, AVG(price_per_sq_meter) AS v FROM priced GROUP BY ALL),
cols AS (SELECT DISTINCT x.district, x.display_name, x.position FROM m JOIN districts x USING (district)),
conds AS (SELECT condition, (DENSE_RANK() OVER (ORDER BY condition COLLATE C) - 1)::INTEGER AS series_index
          FROM (SELECT DISTINCT condition FROM m)),
cells AS (
  SELECT c.condition, k.display_name, k.position, m.v AS value, c.series_index
  FROM conds c, cols k LEFT JOIN m ON m.district = k.district AND m.condition = c.condition
)
SELECT condition, display_name, position, value,
       CASE WHEN value IS NULL THEN '' ELSE format('{:,.0f}', value) END AS label,
       series_index, (series_index % 10)::INTEGER AS color_slot,
       COALESCE(SUM(value) OVER (PARTITION BY display_name ORDER BY series_index
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS stack_base
FROM cells
"""

PRICE_TEXT_AUDIT = """
SELECT price_currency, COUNT(*)::BIGINT AS rows,
       COUNT(price_value)::BIGINT AS with_amount,
       COUNT(price_value) FILTER (WHERE price_currency IS DISTINCT FROM 'сум')::BIGINT AS converted,
       MIN(price_value) AS min_amount, MAX(price_value) AS max_amount
FROM raw_listings GROUP BY price_currency
"""

LISTING_QUALITY_REPORT = """
WITH l AS (SELECT * REPLACE (NULLIF(price_raw, '') AS price_raw) FROM raw_listings),
ids AS (SELECT district, card_id, COUNT(*) AS n FROM l WHERE card_id IS NOT NULL GROUP BY ALL),
top AS (SELECT district, COUNT(*) AS distinct_ids, MAX(n) AS top_id_rows FROM ids GROUP BY district),
dist AS (SELECT district, COUNT(*) AS d FROM (SELECT DISTINCT * FROM l) GROUP BY district),
base AS (
  SELECT district, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE price_raw IS NULL AND price_value IS NULL) AS priceless_rows,
         COUNT(*) FILTER (WHERE price_raw IS NOT NULL AND price_value IS NULL) AS negotiable_rows,
         COUNT(*) FILTER (WHERE card_id IS NULL) AS null_ids
  FROM l GROUP BY district
)
SELECT b.district, b.rows::BIGINT AS rows, b.priceless_rows::BIGINT AS priceless_rows,
       b.negotiable_rows::BIGINT AS negotiable_rows, b.null_ids::BIGINT AS null_ids,
       (b.rows - dist.d)::BIGINT AS repeated_rows,
       COALESCE(top.distinct_ids, 0)::BIGINT AS distinct_ids,
       COALESCE(top.top_id_rows, 0)::BIGINT AS top_id_rows
FROM base b JOIN dist USING (district) LEFT JOIN top USING (district)
"""

DETAILS_QUALITY_REPORT = """
WITH d AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(area, '([0-9]+\\.?[0-9]*)', 1), '') AS DOUBLE) AS area_value
  FROM card_details
),
dist AS (SELECT district, COUNT(*) AS n FROM (SELECT DISTINCT * FROM card_details) GROUP BY district)
SELECT d.district, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT card_id)::BIGINT AS distinct_ids,
       COUNT(*) FILTER (WHERE card_id IS NULL)::BIGINT AS null_ids,
       (COUNT(*) - ANY_VALUE(dist.n))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE area_value IS NULL)::BIGINT AS area_missing,
       COUNT(*) FILTER (WHERE area_value < 10)::BIGINT AS area_under_10,
       COUNT(*) FILTER (WHERE regexp_matches(area, '[0-9][ \\t\\n\\r\\f\\v  ][0-9]'))::BIGINT AS grouped_digit_areas,
       COUNT(*) FILTER (WHERE condition IS NULL)::BIGINT AS condition_missing,
       COUNT(*) FILTER (WHERE number_rooms > 10)::BIGINT AS rooms_over_10
FROM d JOIN dist USING (district) GROUP BY d.district
"""

SUSPECT_AREAS = """
WITH d AS (
  SELECT district, card_id, area,
         TRY_CAST(NULLIF(regexp_extract(area, '([0-9]+\\.?[0-9]*)', 1), '') AS DOUBLE) AS area_value,
         COALESCE(regexp_matches(area, '[0-9][ \\t\\n\\r\\f\\v  ][0-9]'), false) AS grouped
  FROM card_details
)
SELECT district, card_id, area, ANY_VALUE(area_value) AS area_value,
       ANY_VALUE(CASE WHEN grouped THEN 'grouped_digits' ELSE 'under_10' END) AS reason,
       COUNT(*)::BIGINT AS rows
FROM d WHERE grouped OR area_value < 10
GROUP BY district, card_id, area
"""

CROSS_DISTRICT_ADS = "WITH " + CLEANED_LISTINGS_CTE + """
SELECT card_id, COUNT(DISTINCT district)::INTEGER AS n_districts,
       list_sort(list_distinct(list(district))) AS districts, COUNT(*)::BIGINT AS rows
FROM cleaned WHERE card_id IS NOT NULL GROUP BY card_id HAVING COUNT(DISTINCT district) >= 2
"""

CASE_COLLIDING_IDS = """
WITH ids AS (
  SELECT DISTINCT card_id FROM (SELECT card_id FROM raw_listings UNION ALL SELECT card_id FROM card_details)
  WHERE card_id IS NOT NULL
)
SELECT lower(card_id) AS id_lower, list_sort(list(card_id)) AS ids, COUNT(*)::INTEGER AS n_ids
FROM ids GROUP BY lower(card_id) HAVING COUNT(*) >= 2
"""

CONDITION_SHARE_BY_DISTRICT = """
WITH c AS (SELECT district, COALESCE(condition, 'Not Specified') AS condition, COUNT(*) AS rows
           FROM card_details GROUP BY ALL)
SELECT district, condition, rows::BIGINT AS rows,
       rows / SUM(rows) OVER (PARTITION BY district) AS share
FROM c
"""

DAILY_NEW_LISTINGS = "WITH " + CLEANED_LISTINGS_CTE + """,
f AS (SELECT district, card_id, MIN(posted_date) AS posted_date FROM cleaned
      WHERE card_id IS NOT NULL AND posted_date IS NOT NULL GROUP BY ALL)
SELECT district, posted_date, COUNT(*)::BIGINT AS new_ads FROM f GROUP BY ALL
"""

PAGE_PLAN = """
SELECT district_id, district, p::INTEGER AS page,
       'https://rent.example.test/nedvizhimost/kvartiry/arenda-dolgosrochnaya/mirgrad/?search[district_id]='
         || district_id || '&currency=UZS&page=' || p AS url
FROM districts, range(1, 11) t(p)
"""

SELECT_DISTRICTS = """
SELECT DISTINCT capture_id, district_id, page, fetched_on FROM search_pages
WHERE district_id IN (41, 39, 99) AND district_id IN (SELECT district_id FROM districts)
"""

LATEST_AD_CAPTURE_KEYS = """
WITH d AS (SELECT DISTINCT capture_id, url, status, fetched_at FROM ad_pages),
n AS (SELECT url, COUNT(*) AS captures FROM d GROUP BY url),
l AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY url
                                                  ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT l.url, n.captures::BIGINT AS captures, l.capture_id, l.status, l.fetched_at
FROM l JOIN n USING (url)
"""

SCAN_PAGES = """
SELECT DISTINCT 'search' AS kind, capture_id, district_id, page, url, status, error, html,
       fetched_at, fetched_on,
       COALESCE(status = 200 AND error IS NULL AND html IS NOT NULL, false) AS fetched_ok
FROM search_pages
UNION ALL
SELECT DISTINCT 'ad', capture_id, NULL::INTEGER, NULL::INTEGER, url, status, error, html,
       fetched_at, fetched_on,
       COALESCE(status = 200 AND error IS NULL AND html IS NOT NULL, false)
FROM ad_pages
"""
