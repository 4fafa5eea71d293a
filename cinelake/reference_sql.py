"""DuckDB SQL stating what each query returns, over views named after the
delivered tables (``movies_metadata``, ``credits``, ``genre_catalog``).

This is an independent statement of the rules, used by the tests: nested text
is read with regular expressions over the record text instead of Spark's JSON
reader, medians use DuckDB's ``quantile_disc`` / ``quantile_cont``, and
rounding goes through DECIMAL so that halves round away from zero on the
shortest decimal form of each double, as Spark's ``round`` does.
"""

from __future__ import annotations


def r(x: str, places: int) -> str:
    """Round half away from zero on the decimal form, as a double."""
    return f"round(({x})::VARCHAR::DECIMAL(38,20), {places})::DOUBLE"


NUMBER = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*|\s*[+-]?(?:NaN|Infinity)\s*"


def _amount(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{NUMBER}') THEN TRY_CAST({col} AS DOUBLE) END"


def _decode(x: str) -> str:
    # Python escapes that occur in names: \xa0, \' and \\ .
    return f"replace(replace(replace({x}, '\\xa0', chr(160)), '\\''', ''''), '\\\\', '\\')"


# Name of one record: single- or double-quoted; '' when None or absent.
_NAME = (
    "coalesce(nullif(regexp_extract(rec, '''name'':\\s*''((?:[^''\\\\]|\\\\.)*)''', 1), ''),"
    " nullif(regexp_extract(rec, '''name'':\\s*\"((?:[^\"\\\\]|\\\\.)*)\"', 1), ''))"
)


def _records(col: str) -> str:
    """Record texts of a bracketed list; NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*\\[[\\s\\S]*\\]\\s*') "
        f"THEN regexp_extract_all({col}, '\\{{[^{{}}]*\\}}') END"
    )


def _names(col: str) -> str:
    named = f"list_transform({_records(col)}, lambda rec: {_decode(_NAME)})"
    return f"coalesce(list_filter({named}, lambda x: x IS NOT NULL AND x <> ''), [])"


MOVIES_TYPED = f"""
movies_typed AS (
  SELECT * REPLACE (
    TRY_CAST(id AS BIGINT) AS id,
    {_amount('budget')} AS budget,
    {_amount('revenue')} AS revenue,
    CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(release_date AS DATE) END AS release_date)
  FROM movies_metadata
  WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9]+')
)"""

VALID_FILMS = """
valid_films AS (
  SELECT * FROM movies_typed
  WHERE budget > 1000 AND revenue > 1000 AND isfinite(budget) AND isfinite(revenue)
)"""

_DIRECTOR_RECORD = "regexp_matches(rec, '''job'':\\s*''Director''\\s*[,}]')"
DIRECTORS = f"""
directors AS (
  SELECT id, director FROM (
    SELECT CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
           list_filter(
             list_transform(list_filter({_records('crew')}, lambda rec: {_DIRECTOR_RECORD}),
                            lambda rec: {_decode(_NAME)}),
             lambda x: x IS NOT NULL AND x <> '')[1] AS director
    FROM credits)
  WHERE id IS NOT NULL AND director IS NOT NULL
)"""

LEGACY_DIRECTORS = """
directors AS (
  SELECT id, director FROM (
    SELECT CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
           regexp_extract(crew, '''job'':\\s*''Director''[^}]*''name'':\\s*''([^'']+)''', 1) AS director
    FROM credits)
  WHERE id IS NOT NULL AND director IS NOT NULL AND director <> ''
)"""

MASTER = """
master AS (
  SELECT f.*, d.director, f.revenue - f.budget AS profit,
         CASE WHEN f.budget > 0 THEN (f.revenue - f.budget) / f.budget ELSE 0.0 END AS roi,
         CAST(year(f.release_date) AS INTEGER) AS release_year
  FROM valid_films f JOIN directors d ON f.id = d.id
  WHERE f.release_date IS NOT NULL
)"""

GENRE_COLS = "id, title, director, budget, revenue, profit, roi, release_year, release_date"
GENRE_ROWS = f"""
named AS (SELECT *, {_names('genres')} AS names FROM master),
lead1 AS (SELECT {GENRE_COLS}, unnest(list_slice(names, 1, 1)) AS genre FROM named),
lead3 AS (SELECT {GENRE_COLS}, unnest(list_slice(names, 1, 3)) AS genre FROM named),
allg AS (SELECT {GENRE_COLS}, unnest(names) AS genre FROM named)"""

_LEGACY_N = "''name'':\\s*''"
_LEGACY_Q = "[^'']+"
_LEGACY_NEXT = "'',\\s*[^}]+},\\s*\\{[^}]*"
_LEGACY_PATTERNS = (
    f"{_LEGACY_N}({_LEGACY_Q})''",
    f"{_LEGACY_N}{_LEGACY_Q}{_LEGACY_NEXT}{_LEGACY_N}({_LEGACY_Q})''",
    f"{_LEGACY_N}{_LEGACY_Q}{_LEGACY_NEXT}{_LEGACY_N}{_LEGACY_Q}{_LEGACY_NEXT}{_LEGACY_N}({_LEGACY_Q})''",
)
LEGACY_GENRE_ROWS = "legacy_rows AS (" + " UNION ALL ".join(
    f"SELECT {GENRE_COLS}, g AS genre FROM (SELECT *, regexp_extract(genres, '{p}', 1) AS g FROM master) WHERE g <> ''"
    for p in _LEGACY_PATTERNS
) + ")"


def with_master(body: str, legacy: bool = False, genres: bool = True) -> str:
    ctes = [MOVIES_TYPED, VALID_FILMS, LEGACY_DIRECTORS if legacy else DIRECTORS, MASTER]
    if genres:
        ctes.append(LEGACY_GENRE_ROWS if legacy else GENRE_ROWS)
    return "WITH " + ",".join(ctes) + "\n" + body


def _profile(rows: str, key: str, min_films: int) -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS numero_peliculas,
  {r('avg(roi)', 3)} AS roi_promedio,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano,
  {r('stddev_samp(roi)', 3)} AS roi_stddev,
  {r('sum(profit)', 2)} AS ganancia_total,
  {r('avg(budget)', 2)} AS presupuesto_promedio,
  {r('avg(revenue)', 2)} AS recaudacion_promedio
FROM {rows} GROUP BY {key} HAVING count(*) >= {min_films}
ORDER BY roi_mediano DESC, {key}"""


MARKET_BAND = (
    "CASE WHEN budget < 1000000 THEN 'Bajo: <$1M' WHEN budget < 10000000 THEN 'Medio: $1M-$10M' "
    "WHEN budget < 50000000 THEN 'Alto: $10M-$50M' ELSE 'Blockbuster: >$50M' END"
)
GENRE_BAND = (
    "CASE WHEN budget < 10000000 THEN 'Bajo (<$10M)' WHEN budget < 50000000 THEN 'Medio ($10M-$50M)' "
    "WHEN budget < 100000000 THEN 'Alto ($50M-$100M)' ELSE 'Muy Alto (>$100M)' END"
)
DECADE = "format('{}-{}', (floor(release_year / 10) * 10)::INTEGER, (floor(release_year / 10) * 10)::INTEGER + 9)"

DIRECTOR_PERFORMANCE = with_master(_profile("master", "director", 3), genres=False)
GENRE_PERFORMANCE = with_master(_profile("lead1", "genre", 10))
GENRE_PERFORMANCE_FIRST_THREE = with_master(_profile("lead3", "genre", 10))
GENRE_PERFORMANCE_LEGACY = with_master(_profile("legacy_rows", "genre", 10), legacy=True)

YEARLY_TRENDS = with_master(f"""
SELECT release_year, count(*)::BIGINT AS numero_peliculas,
  {r('avg(budget)', 2)} AS presupuesto_promedio,
  {r('sum(revenue)', 2)} AS recaudacion_total,
  {r('avg(roi)', 3)} AS roi_promedio_anual,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano_anual,
  {r('stddev_samp(roi)', 3)} AS roi_stddev_anual,
  {r('sum(profit)', 2)} AS ganancia_total_anual,
  {r('avg(profit)', 2)} AS ganancia_promedio
FROM master GROUP BY release_year ORDER BY release_year""", genres=False)


def _success(rows: str) -> str:
    return f"""
SELECT genre, count(*)::BIGINT AS total_movies, count_if(roi > 0)::BIGINT AS profitable_movies,
  {r('count_if(roi > 0) / count(*)', 3)} AS success_rate
FROM {rows} GROUP BY genre HAVING count(*) >= 10 ORDER BY success_rate DESC, genre"""


GENRE_SUCCESS_RATE = with_master(_success("lead1"))
GENRE_SUCCESS_RATE_FIRST_THREE = with_master(_success("lead3"))

BUDGET_RANGE_ANALYSIS = with_master(f"""
SELECT budget_range, {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano, count(*)::BIGINT AS numero_peliculas,
  count_if(roi > 0)::BIGINT AS profitable_movies, {r('count_if(roi > 0) / count(*)', 3)} AS success_rate
FROM (SELECT {MARKET_BAND} AS budget_range, roi FROM master)
GROUP BY budget_range ORDER BY numero_peliculas, budget_range""", genres=False)

GENRE_PERFORMANCE_ALL = with_master(f"""
SELECT genre, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('sum(profit)', 2)} AS ganancia_total, {r('avg(budget)', 2)} AS presupuesto_promedio,
  {r('avg(revenue)', 2)} AS recaudacion_promedio, {r('sum(revenue)', 2)} AS recaudacion_total,
  {r('avg(profit)', 2)} AS ganancia_promedio
FROM allg GROUP BY genre HAVING count(*) >= 5 ORDER BY roi_promedio DESC, genre""")

GENRE_DECADE_ANALYSIS = with_master(f"""
SELECT genre, decade, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('sum(profit)', 2)} AS ganancia_total, {r('avg(budget)', 2)} AS presupuesto_promedio,
  {r('sum(revenue)', 2)} AS recaudacion_total
FROM (SELECT *, {DECADE} AS decade FROM allg)
GROUP BY genre, decade ORDER BY decade, roi_promedio DESC, genre""")

GENRE_BUDGET_ANALYSIS = with_master(f"""
SELECT genre, budget_range, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('avg(budget)', 2)} AS presupuesto_promedio, {r('sum(profit)', 2)} AS ganancia_total
FROM (SELECT *, {GENRE_BAND} AS budget_range FROM allg)
GROUP BY genre, budget_range ORDER BY genre, budget_range""")

QUERIES: dict[str, str] = {
    "keep_numeric_ids": "SELECT * FROM movies_metadata WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9]+')",
    "coerce_types": f"WITH {MOVIES_TYPED} SELECT * FROM movies_typed",
    "keep_valid_financials": f"WITH {MOVIES_TYPED},{VALID_FILMS} SELECT * FROM valid_films",
    "extract_director": f"WITH {DIRECTORS} SELECT id, director FROM directors",
    "extract_director_legacy": f"WITH {LEGACY_DIRECTORS} SELECT id, director FROM directors",
    "with_returns": f"""WITH {MOVIES_TYPED},{VALID_FILMS}
        SELECT *, revenue - budget AS profit,
               CASE WHEN budget > 0 THEN (revenue - budget) / budget ELSE 0.0 END AS roi FROM valid_films""",
    "with_release_year": f"""WITH {MOVIES_TYPED},{VALID_FILMS}
        SELECT *, CAST(year(release_date) AS INTEGER) AS release_year FROM valid_films WHERE release_date IS NOT NULL""",
    "attach_director": f"WITH {MOVIES_TYPED},{VALID_FILMS},{DIRECTORS} SELECT f.*, d.director FROM valid_films f JOIN directors d ON f.id = d.id",
    "refine_master": with_master("SELECT * FROM master", genres=False),
    "with_profitable_flag": with_master("SELECT *, CASE WHEN roi > 0 THEN 1 ELSE 0 END AS is_profitable FROM master", genres=False),
    "with_market_band": with_master(f"SELECT *, {MARKET_BAND} AS budget_range FROM master", genres=False),
    "with_genre_band": with_master(f"SELECT *, {GENRE_BAND} AS budget_range FROM master", genres=False),
    "with_decade": with_master(f"SELECT *, {DECADE} AS decade FROM master", genres=False),
    "leading_genres": with_master("SELECT * FROM lead1"),
    "leading_three_genres": with_master("SELECT * FROM lead3"),
    "all_genres": with_master("SELECT * FROM allg"),
    "leading_genres_legacy": with_master("SELECT * FROM legacy_rows", legacy=True),
    "genre_roi_distribution": with_master("SELECT id, roi, genre FROM lead1 WHERE roi IS NOT NULL"),
    "director_performance": DIRECTOR_PERFORMANCE,
    "genre_performance": GENRE_PERFORMANCE,
    "genre_performance_first_three": GENRE_PERFORMANCE_FIRST_THREE,
    "genre_performance_legacy": GENRE_PERFORMANCE_LEGACY,
    "yearly_trends": YEARLY_TRENDS,
    "genre_success_rate": GENRE_SUCCESS_RATE,
    "genre_success_rate_first_three": GENRE_SUCCESS_RATE_FIRST_THREE,
    "budget_range_analysis": BUDGET_RANGE_ANALYSIS,
    "genre_performance_all": GENRE_PERFORMANCE_ALL,
    "genre_decade_analysis": GENRE_DECADE_ANALYSIS,
    "genre_budget_analysis": GENRE_BUDGET_ANALYSIS,
}


def with_products(body: str, *products: str) -> str:
    """Master plus named product CTEs (``name AS (select)``), then ``body``."""
    ctes = [MOVIES_TYPED, VALID_FILMS, DIRECTORS, MASTER, GENRE_ROWS]
    ctes += [f"\n{name} AS ({_PRODUCT_BODIES[name]})" for name in products]
    return "WITH " + ",".join(ctes) + "\n" + body


_PRODUCT_BODIES = {
    "dp": _profile("master", "director", 3),
    "gp": _profile("lead1", "genre", 10),
    "gsr": _success("lead1"),
    "yt": YEARLY_TRENDS[YEARLY_TRENDS.index("\nSELECT release_year"):],
    "bra": BUDGET_RANGE_ANALYSIS[BUDGET_RANGE_ANALYSIS.index("\nSELECT budget_range"):],
    "gpa": GENRE_PERFORMANCE_ALL[GENRE_PERFORMANCE_ALL.index("\nSELECT genre"):],
    "gda": GENRE_DECADE_ANALYSIS[GENRE_DECADE_ANALYSIS.index("\nSELECT genre"):],
}


def _top(src: str, order: str, k: int, cols: str) -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols} FROM {src} ORDER BY {order} LIMIT {k}"


def _leader(src: str, metric: str, key: str, value: str, key_text: str | None = None) -> str:
    shown = key_text or key
    return (
        f"SELECT '{metric}' AS metric, {shown} AS winner, CAST({value} AS DOUBLE) AS value FROM "
        f"(SELECT * FROM {src} WHERE {value} IS NOT NULL ORDER BY {value} DESC, {key} LIMIT 1)"
    )


BUDGET_STRATEGY_BODY = """
SELECT budget_range, roi_mediano, success_rate * 100.0 AS success_pct,
       budget_range = (SELECT budget_range FROM bra ORDER BY roi_mediano DESC, budget_range LIMIT 1) AS is_best
FROM bra"""

TOP_GENRES_BY_VOLUME = "(SELECT genre FROM gp ORDER BY numero_peliculas DESC, genre LIMIT 10)"
ROI_OF_TOP = f"SELECT id, roi, genre FROM lead1 WHERE roi IS NOT NULL AND genre IN {TOP_GENRES_BY_VOLUME}"

GENRE_ROI_SPREAD_BODY = f"""
, top_rows AS ({ROI_OF_TOP}),
q AS (SELECT genre, count(*)::BIGINT AS films, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.5) AS median,
             quantile_cont(roi, 0.75) AS q3 FROM top_rows GROUP BY genre),
fq AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT fq.genre, films, q1, median, q3,
       min(roi) FILTER (WHERE roi >= lo) AS whisker_low, max(roi) FILTER (WHERE roi <= hi) AS whisker_high,
       count_if(roi < lo OR roi > hi)::BIGINT AS outliers
FROM fq JOIN top_rows t ON t.genre = fq.genre
GROUP BY fq.genre, films, q1, median, q3 ORDER BY fq.genre"""

GENRE_BUDGET_MATRIX_BODY = f"""
, top12 AS (SELECT CAST(row_number() OVER (ORDER BY roi_mediano DESC, genre) AS INTEGER) AS rank, genre
            FROM gp ORDER BY roi_mediano DESC, genre LIMIT 12),
cells AS (SELECT genre, {GENRE_BAND} AS budget_range, {r('quantile_disc(roi, 0.5)', 3)} AS cell
          FROM lead1 WHERE genre IN (SELECT genre FROM top12) GROUP BY ALL)
SELECT rank, t.genre,
  coalesce(max(cell) FILTER (WHERE budget_range = 'Bajo (<$10M)'), 0.0) AS bajo,
  coalesce(max(cell) FILTER (WHERE budget_range = 'Medio ($10M-$50M)'), 0.0) AS medio,
  coalesce(max(cell) FILTER (WHERE budget_range = 'Alto ($50M-$100M)'), 0.0) AS alto,
  coalesce(max(cell) FILTER (WHERE budget_range = 'Muy Alto (>$100M)'), 0.0) AS muy_alto
FROM top12 t LEFT JOIN cells c ON c.genre = t.genre GROUP BY rank, t.genre ORDER BY rank"""

EXECUTIVE_SUMMARY_BODY = " UNION ALL ".join(
    [
        _leader("dp", "most_prolific_director", "director", "numero_peliculas"),
        _leader("dp", "most_profitable_director", "director", "ganancia_total"),
        _leader("yt", "best_median_roi_year", "release_year", "roi_mediano_anual", "CAST(release_year AS VARCHAR)"),
        _leader("yt", "highest_revenue_year", "release_year", "recaudacion_total", "CAST(release_year AS VARCHAR)"),
        _leader("yt", "peak_production_year", "release_year", "numero_peliculas", "CAST(release_year AS VARCHAR)"),
        _leader("gp", "golden_genre", "genre", "roi_promedio"),
        _leader("gsr", "safest_genre", "genre", "success_rate"),
        "SELECT 'riskiest_genre' AS metric, genre AS winner, success_rate AS value FROM "
        "(SELECT * FROM gsr ORDER BY success_rate, genre LIMIT 1)",
        "SELECT 'best_budget_band' AS metric, budget_range AS winner, roi_mediano AS value FROM "
        "(SELECT * FROM bra ORDER BY roi_mediano DESC, budget_range LIMIT 1)",
    ]
)

_FUNNEL = f"""
SELECT 'raw_movies' AS step, (SELECT count(*) FROM movies_metadata)::BIGINT AS rows
UNION ALL SELECT 'raw_credits', (SELECT count(*) FROM credits)::BIGINT
UNION ALL SELECT 'valid_ids', (SELECT count(*) FROM movies_metadata WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9]+'))::BIGINT
UNION ALL SELECT 'valid_financials', (SELECT count(*) FROM movies_metadata WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9]+')
    AND isfinite({_amount('budget')}) AND isfinite({_amount('revenue')}) AND {_amount('budget')} > 1000 AND {_amount('revenue')} > 1000)::BIGINT
UNION ALL SELECT 'directors_found', (SELECT count(*) FROM directors)::BIGINT
UNION ALL SELECT 'joined', (SELECT count(*) FROM valid_films f JOIN directors d ON f.id = d.id)::BIGINT
UNION ALL SELECT 'dated', (SELECT count(*) FROM master)::BIGINT"""

_PRODUCT_COUNTS = """
SELECT 'movies_master' AS product, (SELECT count(*) FROM master)::BIGINT AS rows
UNION ALL SELECT 'director_performance', (SELECT count(*) FROM dp)::BIGINT
UNION ALL SELECT 'genre_performance', (SELECT count(*) FROM gp)::BIGINT
UNION ALL SELECT 'yearly_trends', (SELECT count(*) FROM yt)::BIGINT
UNION ALL SELECT 'genre_success_rate', (SELECT count(*) FROM gsr)::BIGINT
UNION ALL SELECT 'budget_range_analysis', (SELECT count(*) FROM bra)::BIGINT
UNION ALL SELECT 'genre_roi_distribution', (SELECT count(*) FROM lead1 WHERE roi IS NOT NULL)::BIGINT
UNION ALL SELECT 'genre_performance_all', (SELECT count(*) FROM gpa)::BIGINT
UNION ALL SELECT 'genre_decade_analysis', (SELECT count(*) FROM gda)::BIGINT
UNION ALL SELECT 'genre_budget_analysis', (SELECT count(*) FROM (SELECT DISTINCT genre, """ + GENRE_BAND + """ FROM allg))::BIGINT"""

_ALL_PRODUCTS = ("dp", "gp", "gsr", "yt", "bra", "gpa", "gda")

QUERIES.update(
    {
        "top_directors": with_products(_top("dp", "roi_mediano DESC, director", 5, "director, roi_mediano, roi_stddev, numero_peliculas"), "dp"),
        "top_genres_by_median": with_products(_top("gp", "roi_mediano DESC, genre", 5, "genre, roi_mediano, roi_stddev, numero_peliculas"), "gp"),
        "top_genres_by_mean": with_products(_top("gpa", "roi_promedio DESC, genre", 5, "genre, roi_promedio, numero_peliculas"), "gpa"),
        "top_genres_by_volume": with_products(_top("gp", "numero_peliculas DESC, genre", 10, "genre, numero_peliculas"), "gp"),
        "genre_opportunities": with_products(
            "SELECT *, CASE WHEN roi_promedio > 5 THEN 'gold' WHEN roi_promedio > 2 THEN 'lightcoral' ELSE 'lightblue' END AS tier FROM ("
            + _top("gp", "roi_promedio DESC, genre", 10, "genre, roi_promedio") + ")",
            "gp",
        ),
        "genre_risk_tiers": with_products(
            "SELECT CAST(row_number() OVER (ORDER BY success_rate, genre) AS INTEGER) AS rank, genre, success_rate * 100.0 AS success_pct, "
            "CASE WHEN success_rate > 0.7 THEN 'darkgreen' WHEN success_rate > 0.5 THEN 'orange' ELSE 'red' END AS tier FROM gsr ORDER BY rank",
            "gsr",
        ),
        "director_leaders": with_products(
            _leader("dp", "most_films", "director", "numero_peliculas") + " UNION ALL "
            + _leader("dp", "highest_total_profit", "director", "ganancia_total"),
            "dp",
        ),
        "year_leaders": with_products(
            " UNION ALL ".join(
                _leader("yt", m, "release_year", v, "CAST(release_year AS VARCHAR)")
                for m, v in (("best_median_roi", "roi_mediano_anual"), ("highest_revenue", "recaudacion_total"), ("most_films", "numero_peliculas"))
            ),
            "yt",
        ),
        "genre_leaders": with_products(
            " UNION ALL ".join(
                _leader("gpa", m, "genre", v)
                for m, v in (("most_films", "numero_peliculas"), ("highest_total_profit", "ganancia_total"), ("highest_mean_budget", "presupuesto_promedio"))
            ),
            "gpa",
        ),
        "budget_strategy": with_products(BUDGET_STRATEGY_BODY, "bra"),
        "market_series": with_products(
            "SELECT release_year, numero_peliculas, presupuesto_promedio, recaudacion_total, roi_mediano_anual FROM yt ORDER BY release_year", "yt"
        ),
        "roi_of_top_genres": with_products(ROI_OF_TOP, "gp"),
        "genre_roi_spread": with_products(GENRE_ROI_SPREAD_BODY, "gp"),
        "genre_budget_matrix": with_products(GENRE_BUDGET_MATRIX_BODY, "gp"),
        "top_genre_per_decade": with_products(
            "SELECT decade, genre, roi_promedio, numero_peliculas, ganancia_total FROM "
            "(SELECT *, row_number() OVER (PARTITION BY decade ORDER BY roi_promedio DESC, genre) AS rn FROM gda) WHERE rn = 1 ORDER BY decade",
            "gda",
        ),
        "executive_summary": with_products(EXECUTIVE_SUMMARY_BODY, "dp", "yt", "gp", "gsr", "bra"),
        "quality_funnel": with_master(_FUNNEL, genres=False),
        "master_profile": with_master(
            "SELECT count(*)::BIGINT AS films, count(DISTINCT director)::BIGINT AS directors, min(release_year) AS first_year, "
            "max(release_year) AS last_year, avg(roi) AS mean_roi FROM master",
            genres=False,
        ),
        "genre_coverage": with_master("SELECT count(*)::BIGINT AS genre_rows, count(DISTINCT genre)::BIGINT AS genres FROM allg"),
        "product_row_counts": with_products(_PRODUCT_COUNTS, *_ALL_PRODUCTS),
        "headline_metrics": with_products(
            "SELECT (SELECT count(*) FROM lead1 WHERE roi IS NOT NULL)::BIGINT AS records, (SELECT count(*) FROM dp)::BIGINT AS directors, "
            f"(SELECT count(*) FROM yt)::BIGINT AS years, (SELECT {r('quantile_disc(roi, 0.5)', 3)} FROM master) AS median_roi",
            "dp", "yt",
        ),
    }
)

_GENRE_ID = "TRY_CAST(nullif(regexp_extract(rec, '''id'':\\s*(-?[0-9]+)\\s*[,}]', 1), '') AS BIGINT)"
GENRE_NAME_AUDIT = with_master(f"""
, recs AS (SELECT unnest({_records('genres')}) AS rec FROM master),
usable AS (SELECT {_GENRE_ID} AS genre_id, {_decode(_NAME)} AS genre FROM recs)
SELECT genre_id, genre, count(*)::BIGINT AS films,
       EXISTS (SELECT 1 FROM genre_catalog c WHERE c.genre_id = u.genre_id AND c.name = u.genre) AS in_catalog
FROM usable u WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre_id, genre""", genres=False)

_FIN_OK = (
    f"(isfinite({_amount('budget')}) AND isfinite({_amount('revenue')}) "
    f"AND {_amount('budget')} > 1000 AND {_amount('revenue')} > 1000)"
)
REJECTED_MOVIES = f"""WITH {DIRECTORS}
SELECT * FROM (
  SELECT m.*, CASE
    WHEN m.id IS NULL OR NOT regexp_full_match(m.id, '[0-9]+') OR TRY_CAST(m.id AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT coalesce({_FIN_OK}, false) THEN 'bad_financials'
    WHEN NOT EXISTS (SELECT 1 FROM directors d WHERE d.id = TRY_CAST(m.id AS BIGINT)) THEN 'no_director'
    WHEN NOT regexp_full_match(coalesce(m.release_date, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR TRY_CAST(m.release_date AS DATE) IS NULL THEN 'bad_date'
  END AS reason
  FROM movies_metadata m)
WHERE reason IS NOT NULL"""

LOAD_TIME_LITERAL = "TIMESTAMP '2025-01-01 00:00:00'"
_CURATED_COUNTS = _PRODUCT_COUNTS[_PRODUCT_COUNTS.index("SELECT 'director_performance'"):].replace(
    "SELECT 'director_performance', (SELECT count(*) FROM dp)::BIGINT",
    "SELECT 'director_performance' AS product, (SELECT count(*) FROM dp)::BIGINT AS rows",
)
_LAKE_COUNTS = (
    f"SELECT 'funnel' AS stage, step AS name, rows FROM ({_FUNNEL})"
    f" UNION ALL SELECT 'product' AS stage, product AS name, rows FROM ({_PRODUCT_COUNTS})"
)
_RAW_COUNTS = (
    "SELECT 'movies_metadata' AS table_name, count(*)::BIGINT AS rows FROM movies_metadata "
    "UNION ALL SELECT 'credits', count(*)::BIGINT FROM credits"
)

QUERIES.update(
    {
        "genre_name_audit": GENRE_NAME_AUDIT,
        "rejected_movies": REJECTED_MOVIES,
        "stamp_ingestion": f"SELECT *, {LOAD_TIME_LITERAL} AS ingestion_date FROM movies_metadata",
        "zone_table_roundtrip": "SELECT * FROM credits",
        "ingest_raw": f"SELECT table_name, rows, {LOAD_TIME_LITERAL} AS ingestion_date FROM ({_RAW_COUNTS})",
        "stream_ingest_raw": _RAW_COUNTS,
        "publish_curated": with_products(_CURATED_COUNTS, *_ALL_PRODUCTS),
        "run_genre_analysis": with_products(
            "SELECT product, rows FROM (" + _CURATED_COUNTS + ") WHERE product IN "
            "('genre_performance_all', 'genre_decade_analysis', 'genre_budget_analysis')",
            *_ALL_PRODUCTS,
        ),
        "build_lake": with_products(_LAKE_COUNTS, *_ALL_PRODUCTS),
        "rebuild_after_stop": with_products(_LAKE_COUNTS, *_ALL_PRODUCTS),
        "investment_report": with_products(EXECUTIVE_SUMMARY_BODY, "dp", "yt", "gp", "gsr", "bra"),
        "scan_movies_csv": "SELECT * FROM movies_metadata",
        "scan_credits_csv": "SELECT * FROM credits",
    }
)

QUERIES.update(
    {
        "genre_year_trends": with_master(f"""
SELECT genre, release_year, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano
FROM lead1 GROUP BY genre, release_year ORDER BY genre, release_year"""),
        "language_performance": with_master(
            _profile("(SELECT * FROM master WHERE original_language IS NOT NULL)", "original_language", 10), genres=False
        ),
    }
)

QUERIES.update(
    {
        "director_consistency": with_master(f"""
SELECT director, count(*)::BIGINT AS numero_peliculas, count_if(roi > 0)::BIGINT AS profitable_movies,
  {r('count_if(roi > 0) / count(*)', 3)} AS success_rate, {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano
FROM master GROUP BY director HAVING count(*) >= 5
ORDER BY success_rate DESC, numero_peliculas DESC, director""", genres=False),
        "collection_performance": with_master(f"""
SELECT film_group, count(*)::BIGINT AS numero_peliculas, {r('avg(roi)', 3)} AS roi_promedio,
  {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano, count_if(roi > 0)::BIGINT AS profitable_movies,
  {r('count_if(roi > 0) / count(*)', 3)} AS success_rate
FROM (SELECT CASE WHEN trim(belongs_to_collection) LIKE '{{%}}' THEN 'collection' ELSE 'stand_alone' END AS film_group, roi
      FROM master)
GROUP BY film_group ORDER BY film_group""", genres=False),
    }
)

QUERIES.update(
    {
        "release_month_performance": with_master(f"""
SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(*)::BIGINT AS numero_peliculas,
  {r('avg(roi)', 3)} AS roi_promedio, {r('quantile_disc(roi, 0.5)', 3)} AS roi_mediano,
  count_if(roi > 0)::BIGINT AS profitable_movies, {r('count_if(roi > 0) / count(*)', 3)} AS success_rate
FROM master GROUP BY release_month ORDER BY release_month""", genres=False),
    }
)
