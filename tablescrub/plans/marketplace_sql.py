"""DuckDB SQL for the reports over the joined exports, to compare them with."""

from __future__ import annotations

from .reference_sql import CLEAN_REVIEW_ROWS

TIME = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"


def _time(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{TIME}') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"


def _number(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


LINES = "SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines"

COORDINATES_OUT_OF_RANGE = f"""
WITH g AS (SELECT geolocation_zip_code_prefix, {_number('geolocation_lat')} AS lat, {_number('geolocation_lng')} AS lng
           FROM geolocation),
j AS (SELECT *, coalesce(abs(lat) > 90, false) OR coalesce(abs(lng) > 180, false) AS invalid,
             coalesce(lat NOT BETWEEN -33.75 AND 5.27, false) OR coalesce(lng NOT BETWEEN -73.99 AND -34.79, false) AS beyond
      FROM g)
SELECT geolocation_zip_code_prefix, count(*) AS n_rows, count(*) FILTER (invalid) AS n_invalid,
       count(*) FILTER (beyond AND NOT invalid) AS n_outside
FROM j GROUP BY 1 HAVING bool_or(invalid OR beyond)"""

ZIP_COORDINATES = f"""
WITH p AS (SELECT DISTINCT geolocation_zip_code_prefix, {_number('geolocation_lat')} AS lat, {_number('geolocation_lng')} AS lng
           FROM geolocation),
k AS (SELECT *, coalesce(lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -34.79, false) AS kept FROM p)
SELECT geolocation_zip_code_prefix, count(*) FILTER (kept) AS n_points, avg(lat) FILTER (kept) AS lat, avg(lng) FILTER (kept) AS lng
FROM k GROUP BY 1"""

DELIVERY_DISTANCES = f"""
WITH z AS ({ZIP_COORDINATES}), l AS ({LINES}),
o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders GROUP BY 1),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
c AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers)
SELECT l.order_id, l.order_item_id, seller_zip_code_prefix AS seller_zip, customer_zip_code_prefix AS customer_zip,
       6371.0 * 2 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
FROM l LEFT JOIN o USING (order_id) LEFT JOIN s USING (seller_id) LEFT JOIN c USING (customer_id)
LEFT JOIN z a ON a.geolocation_zip_code_prefix = seller_zip_code_prefix
LEFT JOIN z b ON b.geolocation_zip_code_prefix = customer_zip_code_prefix"""

ORDER_TABLE = f"""
WITH o AS (SELECT order_id, customer_id, order_status, {_time('order_purchase_timestamp')} AS bought,
                  {_time('order_delivered_customer_date')} AS delivered, {_time('order_estimated_delivery_date')} AS estimated
           FROM shop_orders),
k AS (SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status, min(bought) AS bought,
             min(delivered) AS delivered, min(estimated) AS estimated FROM o WHERE bought IS NOT NULL GROUP BY 1),
l AS (SELECT order_id, count(*) AS n, sum({_number('price')}) AS price, sum({_number('freight_value')}) AS freight
      FROM ({LINES}) GROUP BY 1),
p AS (SELECT order_id, sum({_number('payment_value')}) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM payments) GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers),
r AS (SELECT order_id, avg(review_score) AS review_score FROM ({CLEAN_REVIEW_ROWS}) GROUP BY 1)
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status, bought AS order_purchase_timestamp,
       delivered AS order_delivered_customer_date, estimated AS order_estimated_delivery_date,
       coalesce(n, 0) AS n_lines, price, freight, paid, review_score
FROM k LEFT JOIN c USING (customer_id) LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)"""

SALES_BY_CATEGORY_MONTH = f"""
WITH o AS (SELECT order_id, min({_time('order_purchase_timestamp')}) AS bought FROM shop_orders GROUP BY 1),
p AS (SELECT DISTINCT product_id, coalesce(product_category_name_english, product_category_name) AS category
      FROM products LEFT JOIN category_names USING (product_category_name))
SELECT CAST(date_trunc('month', bought) AS DATE) AS month, category, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       sum({_number('price')}) AS sales, sum({_number('freight_value')}) AS freight
FROM ({LINES}) LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id) GROUP BY 1, 2"""

STANDARD_CITIES = """
WITH t AS (SELECT 'customer' AS kind, customer_id AS id, customer_state AS state, customer_city AS city FROM customers
           UNION ALL SELECT 'seller', seller_id, seller_state, seller_city FROM sellers
           UNION ALL SELECT 'place', NULL, geolocation_state, geolocation_city FROM geolocation),
y AS (SELECT *, nullif(trim(regexp_replace(lower(split_part(city, '/', 1)), ' +', ' ', 'g')), '') AS tidy FROM t),
n AS (SELECT state, strip_accents(tidy) AS bare, tidy, count(*) AS n FROM y WHERE tidy IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT ON (state, bare) state, bare, tidy AS city_standard FROM n ORDER BY state, bare, n DESC, tidy)
SELECT DISTINCT kind, id, y.state, city, city_standard
FROM y LEFT JOIN s ON y.state = s.state AND strip_accents(y.tidy) = s.bare WHERE kind != 'place'"""

PRICE_BEFORE_PURCHASE = f"""
WITH o AS (SELECT order_id, min({_time('order_purchase_timestamp')}) AS purchase FROM shop_orders GROUP BY 1),
l AS (SELECT order_id, order_item_id, product_id, price, purchase FROM ({LINES}) LEFT JOIN o USING (order_id)),
s AS (SELECT product_id, purchase, min(price) AS price FROM l WHERE price IS NULL OR NOT isnan(price) GROUP BY 1, 2)
SELECT l.order_id, l.order_item_id, l.product_id, l.price, s.purchase AS previous_purchase, s.price AS previous_price
FROM l ASOF LEFT JOIN s ON l.product_id = s.product_id AND l.purchase > s.purchase"""

DELIVERY_SURVIVAL = f"""
WITH t AS ({ORDER_TABLE}),
o AS (SELECT customer_state, order_purchase_timestamp AS bought, order_delivered_customer_date AS got, TIMESTAMP '2018-10-31' AS stop
      FROM t WHERE order_status NOT IN ('canceled', 'unavailable')),
k AS (SELECT customer_state, coalesce(got < stop, false) AS done,
             CAST(floor(epoch(CASE WHEN got < stop THEN got ELSE stop END - bought) / 86400) AS INTEGER) AS day
      FROM o WHERE bought < stop AND (got IS NULL OR got >= bought)),
d AS (SELECT customer_state, day, count(*) FILTER (done) AS n_delivered FROM k GROUP BY 1, 2 HAVING bool_or(done)),
n AS (SELECT d.*, (SELECT count(*) FROM k WHERE k.customer_state IS NOT DISTINCT FROM d.customer_state AND k.day >= d.day) AS n_open FROM d)
SELECT customer_state, day, n_open, n_delivered,
       product(1 - n_delivered / n_open) OVER (PARTITION BY customer_state ORDER BY day) AS share_undelivered
FROM n"""

NEAREST_SELLERS = f"""
WITH z AS ({ZIP_COORDINATES}),
c AS (SELECT DISTINCT customer_zip_code_prefix AS customer_zip FROM customers),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
p AS (SELECT customer_zip, seller_id,
             6371.0 * 2 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
      FROM c JOIN z a ON a.geolocation_zip_code_prefix = customer_zip AND a.n_points > 0, s
      JOIN z b ON b.geolocation_zip_code_prefix = seller_zip_code_prefix AND b.n_points > 0)
SELECT customer_zip, CAST(row_number() OVER (PARTITION BY customer_zip ORDER BY distance_km, seller_id) AS INTEGER) AS "rank",
       seller_id, distance_km
FROM p QUALIFY "rank" <= 5"""
