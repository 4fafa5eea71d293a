"""DuckDB SQL stating what the queries on the film register return, over views
named after the delivered tables.  See :mod:`cinelake.reference_sql`."""

from __future__ import annotations

from cinelake import reference_sql as base
from cinelake.reference_sql import r
from cinelake.sources.schemas import MOVIES_COLUMNS

_INTEGER = r"\s*[+-]?[0-9]+\s*"
# Credits rows that differ, each with its director.
_EACH_DIRECTOR = base.DIRECTORS.replace("directors AS", "each_director AS").replace(
    "FROM credits",
    f"""FROM (SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT)::VARCHAR AS id, "cast", crew FROM credits WHERE regexp_full_match(id, '{_INTEGER}'))""",
)
_LEAD_DIRECTOR = """
lead_director AS (
  SELECT id, first(director ORDER BY n DESC, director) AS director
  FROM (SELECT id, director, count(*) AS n FROM each_director GROUP BY id, director) GROUP BY id
)"""
_VOTES = f"(SELECT CASE WHEN isfinite(v) THEN v END FROM (SELECT {base._amount('vote_count')} AS v))"


def _latest(rows: str) -> str:
    """One row per film: the most votes, then the greatest row column by column."""
    text = ", ".join(f"coalesce('=' || {c}::VARCHAR, '')" for c in MOVIES_COLUMNS)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in MOVIES_COLUMNS)
    return f"""SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, CASE WHEN id = 0 THEN [{text}] END ORDER BY {_VOTES} DESC NULLS LAST, {order}) AS place
    FROM {rows}) WHERE place = 1"""


_OWN = "CASE WHEN f.id <> 0 THEN d.director END AS director"
REGISTER = f"""
dated AS (SELECT * FROM valid_films WHERE release_date IS NOT NULL),
latest AS ({_latest('dated')}),
register AS (
  SELECT f.*, {_OWN}, revenue - budget AS profit, (revenue - budget) / budget AS roi, CAST(year(release_date) AS INTEGER) AS release_year
  FROM latest f JOIN lead_director d ON f.id = d.id
)"""


def with_register(body: str) -> str:
    parts = [base.MOVIES_TYPED, base.VALID_FILMS, _EACH_DIRECTOR, _LEAD_DIRECTOR, REGISTER]
    return "WITH " + ",".join(parts) + "\n" + body


CAST_PERFORMANCE = with_register(f"""
, listed AS (
  SELECT TRY_CAST(trim(id) AS BIGINT) AS id, unnest({base._records('"cast"')}) AS rec FROM credits WHERE regexp_full_match(id, '{_INTEGER}')),
played AS (
  SELECT id, TRY_CAST(nullif(regexp_extract(rec, '''id'':\\s*(-?[0-9]+)\\s*[,}}]', 1), '') AS BIGINT) AS actor_id, min({base._decode(base._NAME)}) AS actor
  FROM listed GROUP BY 1, 2)
SELECT actor_id, min(actor) AS actor, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano, {r('stddev_samp(roi)', 3)} AS roi_stddev, {r('sum(profit)', 2)} AS ganancia_total
FROM played JOIN register USING (id) WHERE id <> 0 AND actor_id IS NOT NULL
GROUP BY actor_id HAVING count(*) >= 3 ORDER BY roi_mediano DESC, actor_id""")

_LEAD_GENRE = f"({base._names('genres')})[1]"
PROJECT_OUTLOOK = with_register(f"""
, planned AS (
  SELECT * FROM movies_typed WHERE id IS NOT NULL AND budget > 1000 AND isfinite(budget)
    AND status IN ('Rumored', 'Planned', 'In Production', 'Post Production')),
newest AS ({_latest('planned')}),
projects AS (
  SELECT f.id, title, {_OWN}, {_LEAD_GENRE} AS genre, budget, {base.MARKET_BAND} AS budget_range
  FROM newest f LEFT JOIN lead_director d ON f.id = d.id),
past AS (SELECT director, {_LEAD_GENRE} AS genre, {base.MARKET_BAND} AS budget_range, roi FROM register WHERE status = 'Released'),
by_director AS (SELECT director, count(*) AS n, quantile_disc(roi, 0.5) AS m FROM past WHERE director IS NOT NULL GROUP BY director),
alike AS (
  SELECT genre, budget_range, count(*) AS n, quantile_disc(roi, 0.5) AS m, count_if(roi > 0) / count(*) AS s
  FROM past WHERE genre IS NOT NULL GROUP BY genre, budget_range)
SELECT p.*, coalesce(d.n, 0)::BIGINT AS director_films, {r('d.m', 3)} AS director_roi_mediano,
  coalesce(a.n, 0)::BIGINT AS comparable_films, {r('a.m', 3)} AS comparable_roi_mediano, {r('a.s', 3)} AS comparable_success_rate
FROM projects p LEFT JOIN by_director d ON p.director = d.director LEFT JOIN alike a ON p.genre = a.genre AND p.budget_range = a.budget_range""")

STRATEGY_BACKTEST = base.with_master(f"""
, grouped AS (
  SELECT 'genre' AS dimension, genre AS pick, release_year, roi FROM lead1
  UNION ALL SELECT 'budget_range', {base.MARKET_BAND}, release_year, roi FROM master),
years AS (SELECT release_year AS y, {r('quantile_disc(roi, 0.5)', 3)} AS market FROM master GROUP BY release_year),
past AS (
  SELECT y, dimension, pick, count(*)::BIGINT AS n, {r('quantile_disc(roi, 0.5)', 3)} AS m
  FROM years JOIN grouped ON release_year < y GROUP BY y, dimension, pick HAVING dimension <> 'genre' OR count(*) >= 10),
best AS (SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY y, dimension ORDER BY m DESC, pick) = 1),
own AS (SELECT dimension, pick, release_year, count(*) AS n, {r('quantile_disc(roi, 0.5)', 3)} AS m FROM grouped GROUP BY ALL)
SELECT y AS release_year, b.dimension, b.pick, b.n AS past_films, b.m AS past_roi_mediano, coalesce(o.n, 0)::BIGINT AS films,
  o.m AS roi_mediano, market AS market_roi_mediano, o.m > market AS beats_market
FROM best b JOIN years USING (y) LEFT JOIN own o ON o.dimension = b.dimension AND o.pick = b.pick AND o.release_year = y
ORDER BY 1, 2""")

GENRE_PAIR_PERFORMANCE = base.with_master(f"""
, pairs AS (
  SELECT roi, genre_a, genre_b FROM (SELECT roi, list_distinct(names) AS names, unnest(list_distinct(names)) AS genre_a FROM named),
    LATERAL (SELECT unnest(names) AS genre_b) WHERE genre_a < genre_b),
alone AS (SELECT genre, {r('avg(roi)', 3)} AS own FROM allg GROUP BY genre),
paired AS (
  SELECT genre_a, genre_b, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
    {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano, {r('stddev_samp(roi)', 3)} AS roi_stddev
  FROM pairs GROUP BY genre_a, genre_b HAVING count(*) >= 5)
SELECT p.*, a.own AS roi_promedio_a, b.own AS roi_promedio_b, roi_promedio > greatest(a.own, b.own) AS beats_both
FROM paired p JOIN alone a ON a.genre = genre_a JOIN alone b ON b.genre = genre_b ORDER BY roi_promedio DESC, genre_a, genre_b""")

_ID = r"regexp_extract(rec, '''id'':\s*(-?[0-9]+)\s*[,}]', 1)"
STUDIO_BENCHMARK = with_register(f"""
, placed AS (SELECT *, {base.MARKET_BAND} AS budget_range, release_year // 10 AS ten, row_number() OVER () AS place FROM register),
markets AS (SELECT ten, budget_range, quantile_disc(roi, 0.5) AS market FROM placed GROUP BY ALL),
listed AS (
  SELECT place, roi, roi - market AS excess, unnest({base._records('production_companies')}) AS rec
  FROM placed JOIN markets USING (ten, budget_range)),
made AS (
  SELECT place, TRY_CAST(nullif({_ID}, '') AS BIGINT) AS company_id, min({base._decode(base._NAME)}) AS company, any_value(roi) AS roi, any_value(excess) AS excess
  FROM listed GROUP BY 1, 2)
SELECT company_id, min(nullif(company, '')) AS company, count(*)::BIGINT AS numero_peliculas, {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano,
  {r('quantile_disc(excess, 0.5)', 3)} AS exceso_mediano, {r('count_if(excess > 0) / count(*)', 3)} AS beat_market_rate
FROM made WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 3 ORDER BY exceso_mediano DESC, company_id""")

CONSTANT_DOLLAR_TRENDS = with_register(f"""
, levels AS (SELECT year, level FROM price_index WHERE level > 0 AND isfinite(level)),
restated AS (
  SELECT release_year // 10 * 10 AS ten, roi, {base.MARKET_BAND} AS old_band, {r('budget * (SELECT arg_max(level, year) FROM levels) / level', 2)} AS real_budget,
    {r('revenue * (SELECT arg_max(level, year) FROM levels) / level', 2)} AS real_revenue
  FROM register JOIN levels ON year = release_year),
moved AS (SELECT *, {base.MARKET_BAND} AS budget_range FROM (SELECT * RENAME (real_budget AS budget) FROM restated))
SELECT ten || '-' || (ten + 9) AS decade, budget_range, count(*)::BIGINT AS numero_peliculas,
  count_if(old_band <> budget_range)::BIGINT AS moved_films, {r('avg(budget)', 2)} AS presupuesto_promedio, {r('sum(real_revenue)', 2)} AS recaudacion_total,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano, {r('count_if(roi > 0) / count(*)', 3)} AS success_rate
FROM moved GROUP BY 1, 2 ORDER BY 1, 2""")

_REPORT_COUNTS = f"""
SELECT 'genre_opportunities' AS product, least((SELECT count(*) FROM gp), 10)::BIGINT AS rows
UNION ALL SELECT 'genre_roi_spread', count(DISTINCT genre)::BIGINT FROM ({base.ROI_OF_TOP})
UNION ALL SELECT 'genre_risk_tiers', count(*)::BIGINT FROM gsr
UNION ALL SELECT 'market_series', count(*)::BIGINT FROM yt
UNION ALL SELECT 'genre_budget_matrix', least((SELECT count(*) FROM gp), 12)::BIGINT
UNION ALL SELECT 'budget_strategy', count(*)::BIGINT FROM bra
UNION ALL SELECT 'genre_performance_all', count(*)::BIGINT FROM gpa
UNION ALL SELECT 'genre_decade_analysis', count(*)::BIGINT FROM gda
UNION ALL SELECT 'genre_budget_analysis', count(*)::BIGINT FROM (SELECT DISTINCT genre, {base.GENRE_BAND} FROM allg)"""

QUERIES: dict[str, str] = {
    "film_register": with_register("SELECT * FROM register"),
    "cast_performance": CAST_PERFORMANCE,
    "project_outlook": PROJECT_OUTLOOK,
    "strategy_backtest": STRATEGY_BACKTEST,
    "genre_pair_performance": GENRE_PAIR_PERFORMANCE,
    "studio_benchmark": STUDIO_BENCHMARK,
    "constant_dollar_trends": CONSTANT_DOLLAR_TRENDS,
    "analyze_lake": base.with_products(_REPORT_COUNTS, "gp", "gsr", "yt", "bra", "gpa", "gda"),
}
#: A refreshed lake holds what one build of both deliveries would, and a lake without a withdrawn load what one build of the rest would.
REFRESHED_LAKE = base.QUERIES["build_lake"]
REFINED_CSV_DELIVERY = base.with_master("SELECT *, imdb_id AS delivery_code FROM master", genres=False)
