"""Plain DuckDB statements of the shop analytics and rental-log jobs, over
the source tables registered as views under their own names."""

from __future__ import annotations

# The latest version of every rental, and those with a customer.
CURRENT_CTE = """
cur AS (SELECT DISTINCT ON (rental_id) * FROM rental ORDER BY rental_id, last_update DESC),
cur_c AS (FROM cur WHERE customer_id IS NOT NULL)"""

# Rentals with the genres of their film (none: null), counted per customer.
GENRE_CTES = CURRENT_CTE + """,
genres AS (SELECT fc.film_id, c.name FROM film_category fc JOIN category c USING (category_id)),
shelf AS (
  SELECT i.inventory_id, f.film_id, g.name AS movie_genre
  FROM inventory i JOIN film f USING (film_id) LEFT JOIN genres g USING (film_id)),
labelled AS (
  SELECT r.customer_id, r.rental_id, s.film_id, s.movie_genre FROM cur_c r LEFT JOIN shelf s USING (inventory_id)),
per_genre AS (SELECT customer_id, movie_genre, count(*) AS total_rent FROM labelled GROUP BY ALL),
per_customer AS (SELECT customer_id, count(*) AS total_rent FROM labelled GROUP BY ALL)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}"


_DATED = GENRE_CTES + """,
dated AS (
  SELECT r.customer_id, r.rental_id, r.rental_date, r.return_date, c.name AS movie_genre
  FROM cur_c r
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
  LEFT JOIN film_category fc ON f.film_id = fc.film_id
  LEFT JOIN category c ON fc.category_id = c.category_id)"""

CUSTOMER_GENRE_PROFILE = _with(GENRE_CTES, """
SELECT g.customer_id, g.movie_genre, g.total_rent, CAST(g.total_rent AS DOUBLE) / t.total_rent AS share,
  CAST(dense_rank() OVER (PARTITION BY g.customer_id ORDER BY g.total_rent DESC, g.movie_genre DESC)
       AS BIGINT) AS genre_rank
FROM per_genre g JOIN per_customer t ON g.customer_id = t.customer_id
WHERE g.movie_genre IS NOT NULL""")

GENRE_LEADERBOARD = _with(GENRE_CTES, """
SELECT movie_genre, customer_id, total_rent, position FROM (
  SELECT movie_genre, customer_id, total_rent,
    CAST(dense_rank() OVER (PARTITION BY movie_genre ORDER BY total_rent DESC) AS BIGINT) AS position
  FROM per_genre WHERE movie_genre IS NOT NULL) WHERE position <= 10""")

GENRE_SUMMARY = _with(GENRE_CTES, """
SELECT m.movie_genre, count(*) AS rentals, count(DISTINCT m.customer_id) AS renters,
  count(DISTINCT m.film_id) AS films_rented,
  CAST(floor(count(*) / count(DISTINCT m.customer_id)) AS BIGINT) AS avg_rent,
  (SELECT max(total_rent) FROM per_genre g WHERE g.movie_genre = m.movie_genre) AS max_rent
FROM labelled m WHERE m.movie_genre IS NOT NULL GROUP BY m.movie_genre""")

CUSTOMER_ACTIVITY_SUMMARY = _with(CURRENT_CTE, """
SELECT r.customer_id, count(*) AS rentals, count(DISTINCT i.film_id) AS distinct_films,
  (SELECT count(DISTINCT c.name) FROM cur_c r2
     JOIN inventory i2 ON r2.inventory_id = i2.inventory_id
     JOIN film f2 ON i2.film_id = f2.film_id
     JOIN film_category fc ON f2.film_id = fc.film_id
     JOIN category c ON fc.category_id = c.category_id
   WHERE r2.customer_id = r.customer_id) AS distinct_genres,
  min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental,
  count(r.return_date) AS returned
FROM cur_c r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY r.customer_id""")

ACTOR_POPULARITY = _with(CURRENT_CTE, """,
hits AS (
  SELECT fa.actor_id, r.rental_id, r.customer_id
  FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN (SELECT DISTINCT film_id, actor_id FROM film_actor) fa ON fa.film_id = i.film_id)
SELECT a.actor_id, a.first_name, a.last_name,
  (SELECT count(DISTINCT rental_id) FROM hits h WHERE h.actor_id = a.actor_id) AS rentals,
  (SELECT count(DISTINCT customer_id) FROM hits h WHERE h.actor_id = a.actor_id) AS renters
FROM actor a""")

TOP_ACTOR_PER_GENRE = _with(CURRENT_CTE, """,
hits AS (
  SELECT c.name AS movie_genre, a.actor_id, a.first_name, a.last_name,
         count(DISTINCT r.rental_id) AS rentals
  FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
  JOIN (SELECT DISTINCT film_id, actor_id FROM film_actor) fa ON fa.film_id = f.film_id
  JOIN actor a ON a.actor_id = fa.actor_id
  GROUP BY c.name, a.actor_id, a.first_name, a.last_name)
SELECT movie_genre, actor_id, first_name, last_name, rentals FROM hits h
WHERE rentals = (SELECT max(rentals) FROM hits h2 WHERE h2.movie_genre = h.movie_genre)""")

REPEAT_RENTALS = _with(CURRENT_CTE, """
SELECT r.customer_id, i.film_id, count(*) AS times, min(r.rental_date) AS first_rental,
  max(r.rental_date) AS last_rental
FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE i.film_id IS NOT NULL GROUP BY r.customer_id, i.film_id HAVING count(*) >= 2""")

INVENTORY_UTILIZATION = _with(CURRENT_CTE, """
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals,
  max(r.rental_date) AS last_rental
FROM inventory i LEFT JOIN cur r ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id""")

FILMS_NEVER_RENTED = _with(CURRENT_CTE, """
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i JOIN cur r ON r.inventory_id = i.inventory_id
                  WHERE i.film_id = f.film_id)""")

MONTHLY_GENRE_TREND = _with(_DATED, """
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, movie_genre, count(*) AS rentals,
  count(DISTINCT customer_id) AS renters
FROM dated WHERE rental_date IS NOT NULL AND movie_genre IS NOT NULL GROUP BY 1, 2""")

DAILY_RENTAL_COUNTS = _with(CURRENT_CTE, """,
days AS (SELECT CAST(rental_date AS DATE) AS day FROM cur_c WHERE rental_date IS NOT NULL
         UNION SELECT CAST(return_date AS DATE) FROM cur_c WHERE return_date IS NOT NULL)
SELECT d.day,
  (SELECT count(*) FROM cur_c r WHERE CAST(r.rental_date AS DATE) = d.day) AS rentals,
  (SELECT count(DISTINCT customer_id) FROM cur_c r WHERE CAST(r.rental_date AS DATE) = d.day) AS renters,
  (SELECT count(*) FROM cur_c r WHERE CAST(r.return_date AS DATE) = d.day) AS returns
FROM days d""")

STORE_GENRE_MIX = _with(CURRENT_CTE, """,
rows AS (
  SELECT i.store_id, c.name AS movie_genre FROM cur_c r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
  LEFT JOIN film_category fc ON f.film_id = fc.film_id
  LEFT JOIN category c ON fc.category_id = c.category_id)
SELECT store_id, movie_genre, count(*) AS rentals,
  count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM rows GROUP BY store_id, movie_genre""")

OVERDUE_RENTALS = _with(CURRENT_CTE, """,
d AS (
  SELECT r.rental_id, r.customer_id, f.film_id, r.return_date,
    r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due
  FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id WHERE r.rental_date IS NOT NULL)
SELECT rental_id, customer_id, film_id, due, return_date,
  CAST(floor((epoch_us(coalesce(return_date, TIMESTAMP '2025-01-01 00:00:00')) - epoch_us(due))
       / 86400000000.0) AS BIGINT) AS days_late
FROM d WHERE return_date > due OR (return_date IS NULL AND TIMESTAMP '2025-01-01 00:00:00' > due)""")

RENTAL_DURATION_BY_GENRE = _with(_DATED, """
SELECT movie_genre, count(*) AS returned,
  avg((epoch_us(return_date) - epoch_us(rental_date)) / 86400000000.0) AS mean_days,
  max((epoch_us(return_date) - epoch_us(rental_date)) / 86400000000.0) AS max_days
FROM dated WHERE rental_date IS NOT NULL AND return_date IS NOT NULL AND return_date >= rental_date
GROUP BY movie_genre""")

GENRE_AFFINITY_LIFT = _with(GENRE_CTES, """,
named AS (SELECT * FROM per_genre WHERE movie_genre IS NOT NULL)
SELECT customer_id, movie_genre, total_rent,
  (CAST(total_rent AS DOUBLE) / sum(total_rent) OVER (PARTITION BY customer_id))
  / (CAST(sum(total_rent) OVER (PARTITION BY movie_genre) AS DOUBLE) / sum(total_rent) OVER ()) AS lift
FROM named""")

RATING_MIX = _with(CURRENT_CTE, """
SELECT r.customer_id, upper(trim(f.rating)) AS rating, count(*) AS rentals
FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY 1, 2""")

TOP_GENRES_BY_QUARTER = _with(_DATED, """
SELECT customer_id, quarter, movie_genre, total_rent FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, quarter
                               ORDER BY total_rent DESC, movie_genre DESC) AS rk
  FROM (SELECT customer_id, CAST(date_trunc('quarter', rental_date) AS DATE) AS quarter, movie_genre,
               count(*) AS total_rent
        FROM dated WHERE rental_date IS NOT NULL AND movie_genre IS NOT NULL GROUP BY 1, 2, 3))
WHERE rk = 1""")

RENTAL_QUARANTINE = _with(CURRENT_CTE, """,
checked AS (
  SELECT r.*, list_filter([
    CASE WHEN r.customer_id IS NULL THEN 'no_customer' END,
    CASE WHEN r.inventory_id IS NULL THEN 'no_copy' END,
    CASE WHEN r.inventory_id IS NOT NULL AND i.inventory_id IS NULL THEN 'unknown_copy' END,
    CASE WHEN r.rental_date IS NULL OR r.rental_date < TIMESTAMP '2000-01-01 00:00:00'
              OR r.rental_date > r.last_update THEN 'bad_rental_date' END,
    CASE WHEN r.return_date IS NOT NULL AND r.rental_date IS NOT NULL
              AND r.return_date < r.rental_date THEN 'return_before_rental' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT * FROM checked WHERE len(reasons) > 0""")

RENTAL_VERSION_HISTORY = """
SELECT rental_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM rental r2 WHERE r2.rental_id = r.rental_id)) AS versions,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental r2 WHERE r2.rental_id = r.rental_id))
    AS repeats,
  min(last_update) AS first_update, max(last_update) AS last_update,
  count(DISTINCT coalesce(CAST(inventory_id AS VARCHAR), 'null')) > 1 AS copy_changed
FROM rental r GROUP BY rental_id"""

LATE_RENTAL_ROWS = """
SELECT DISTINCT rental_id, last_update, coalesce(return_date, rental_date) AS event_time,
  (epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) / 3600000000.0 AS delay_hours
FROM rental
WHERE coalesce(return_date, rental_date) IS NOT NULL
  AND (epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) > 24 * 3600000000"""


def _link(child: str, column: str, parent: str, key: str, name: str) -> str:
    return f"""
SELECT '{name}' AS link, count(*) AS checked, count(*) FILTER (WHERE p.{key} IS NULL) AS missing,
  count(DISTINCT c.{column}) FILTER (WHERE p.{key} IS NULL) AS missing_values
FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON c.{column} = p.{key}
WHERE c.{column} IS NOT NULL"""


REFERENCE_INTEGRITY_REPORT = _with(CURRENT_CTE, " UNION ALL ".join([
    _link("cur", "inventory_id", "inventory", "inventory_id", "rental.inventory_id->inventory"),
    _link("inventory", "film_id", "film", "film_id", "inventory.film_id->film"),
    _link("film_category", "film_id", "film", "film_id", "film_category.film_id->film"),
    _link("film_category", "category_id", "category", "category_id",
          "film_category.category_id->category"),
    _link("film_actor", "film_id", "film", "film_id", "film_actor.film_id->film"),
    _link("film_actor", "actor_id", "actor", "actor_id", "film_actor.actor_id->actor"),
]))

CATALOG_SNAPSHOT = """
SELECT f.film_id, f.title,
  coalesce((SELECT list_sort(list(DISTINCT c.name)) FROM film_category fc
            JOIN category c ON c.category_id = fc.category_id WHERE fc.film_id = f.film_id),
           CAST([] AS VARCHAR[])) AS genres,
  coalesce((SELECT list_sort(list(DISTINCT fa.actor_id)) FROM film_actor fa WHERE fa.film_id = f.film_id),
           CAST([] AS BIGINT[])) AS cast_ids,
  (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
  (SELECT count(DISTINCT store_id) FROM inventory i WHERE i.film_id = f.film_id) AS stores
FROM film f"""

CUSTOMER_RENTAL_GAPS = _with(CURRENT_CTE, """,
d AS (SELECT customer_id, epoch_us(rental_date) AS t FROM cur_c WHERE rental_date IS NOT NULL),
g AS (SELECT customer_id, t, t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) AS gap FROM d)
SELECT customer_id, count(*) AS rentals_dated,
  (max(t) - min(t)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days,
  max(gap) / 86400000000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2""")

COSTAR_PAIRS = """
WITH e AS (SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa JOIN film f ON f.film_id = fa.film_id)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM e a JOIN e b ON a.film_id = b.film_id AND a.actor_id < b.actor_id GROUP BY 1, 2"""


_RENTAL_EDGES = CURRENT_CTE + """,
edges AS (SELECT DISTINCT r.customer_id, i.film_id FROM cur_c r
          JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id)"""

FILM_CO_RENTALS = _with(_RENTAL_EDGES, """,
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS together
          FROM edges a JOIN edges b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT film_id, other_film_id, together, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY film_id ORDER BY together DESC, other_film_id)
                 AS BIGINT) AS position FROM pairs) WHERE position <= 5""")

_CAST_GRAPH = """
e AS (SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa JOIN film f ON f.film_id = fa.film_id),
adj AS (SELECT DISTINCT a.actor_id AS a, b.actor_id AS b FROM e a JOIN e b ON a.film_id = b.film_id)"""

COSTAR_COMPONENTS = "WITH RECURSIVE " + _CAST_GRAPH.strip() + """,
reach(a, b) AS (SELECT a, b FROM adj UNION SELECT r.a, j.b FROM reach r JOIN adj j ON r.b = j.a),
comp AS (SELECT a AS actor_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT actor_id, component_id,
  count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

ACTOR_SEPARATION = "WITH RECURSIVE " + _CAST_GRAPH.strip() + """,
bfs(actor_id, hops) AS (
  SELECT min(actor_id), 0 FROM e
  UNION
  SELECT j.b, s.hops + 1 FROM bfs s JOIN adj j ON j.a = s.actor_id
  WHERE s.hops < (SELECT count(DISTINCT actor_id) FROM e))
SELECT actor_id, CAST(min(hops) AS BIGINT) AS hops FROM bfs GROUP BY actor_id"""

STREAMING_LOG_QUALITY = """
SELECT date_trunc('hour', last_update) AS hour, count(*) AS rows,
  count(*) - count(DISTINCT (rental_id, last_update)) AS repeats,
  count(*) FILTER (WHERE coalesce(return_date, rental_date) IS NOT NULL
    AND epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date)) > 24 * 3600000000) AS late
FROM rental GROUP BY 1"""

HEAVY_HITTER_FILMS = _with(CURRENT_CTE, """,
counts AS (SELECT i.film_id, count(*) AS n FROM cur_c r JOIN inventory i ON r.inventory_id = i.inventory_id
           WHERE i.film_id IS NOT NULL GROUP BY 1)
SELECT film_id, n AS count_est, n / (SELECT count(*) FROM cur_c) AS share_est FROM counts
WHERE n >= 0.001 * (SELECT count(*) FROM cur_c)""")
