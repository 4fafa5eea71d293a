"""Films against their market and against the value of money: studios, and amounts in constant dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import bands, literals, parsing
from cinelake.functions.bands import money, ratio
from cinelake.operators import master_columns, order_stats

#: Films of one decade and budget band compete in one market.
MARKET = ["decade", "budget_range"]


def _companies(text: Column) -> Column:
    """Each company of a film once, as ``(company_id, company)``; the name is null if it has none."""
    # An id written as a string is no integer.
    read = literals.parse_record_list(literals.without_values(text, "id", literals.TEXT), literals.GENRE_RECORD)
    records = F.transform(read, lambda r: F.struct(parsing.as_signed_long(r["id"]).alias("id"), F.nullif(r["name"], F.lit("")).alias("name")))
    named = lambda i: F.transform(F.filter(records, lambda r: r["id"] == i), lambda r: r["name"])
    ids = F.array_distinct(F.filter(F.transform(records, lambda r: r["id"]), lambda i: i.isNotNull()))
    return F.transform(ids, lambda i: F.struct(i.alias("company_id"), F.array_min(named(i)).alias("company")))


def studio_benchmark(register: DataFrame, min_films: int = 3) -> DataFrame:
    """Returns of every company with at least ``min_films`` films, beside those of their markets.

    A film's excess is its ROI minus the lower median ROI of all films of its
    market, itself included.  Ordered by median excess descending, then
    company_id.
    """
    films = master_columns.with_decade(master_columns.with_market_band(register))
    markets = order_stats.lower_median(films, MARKET, "roi", "_market")
    made = films.select(*MARKET, "roi", F.explode(_companies(F.col("production_companies"))).alias("made")).join(markets, MARKET)
    # Company lists are read once for the three uses below.
    session.checkpoint_dir(register.sparkSession)
    rows = made.select("made.*", "roi", (F.col("roi") - F.col("_market")).alias("_excess")).checkpoint()
    companies = rows.groupBy("company_id").agg(
        F.min("company").alias("company"),
        F.count(F.lit(1)).alias("numero_peliculas"),
        (F.count_if(F.col("_excess") > 0) / F.count(F.lit(1))).alias("beat_market_rate"),
    ).where(F.col("numero_peliculas") >= F.lit(min_films))
    ranked = rows.join(companies.select("company_id"), "company_id", "left_semi")
    for value, name in (("roi", "roi_mediano"), ("_excess", "exceso_mediano")):
        companies = companies.join(order_stats.lower_median(ranked, ["company_id"], value, name), "company_id")
    measures = [ratio(name).alias(name) for name in ("roi_mediano", "exceso_mediano", "beat_market_rate")]
    return companies.select("company_id", "company", "numero_peliculas", *measures).orderBy(F.desc("exceso_mediano"), "company_id")


def in_constant_dollars(register: DataFrame, prices: DataFrame, base_year: int | None = None) -> DataFrame:
    """The films with ``real_budget``, ``real_revenue`` and ``real_profit`` in dollars of ``base_year``.

    ``prices`` has one price ``level`` per ``year``; ``base_year`` is the latest
    of them unless given.  A level must be finite and above 0 to count.  Films
    of years without a level are left out, and so are all films when the base
    year has none.
    """
    known = prices.where(parsing.is_real_amount_above(F.col("level"), 0)).select(F.col("year").alias("release_year"), F.col("level").alias("_level"))
    of_base = known if base_year is None else known.where(F.col("release_year") == F.lit(base_year))
    # One row, so it can be sent everywhere.
    base = of_base.agg(F.max_by("_level", "release_year").alias("_base"))
    priced = register.join(known, "release_year").crossJoin(F.broadcast(base)).where(F.col("_base").isNotNull())
    real = lambda name: F.round(F.col(name) * F.col("_base") / F.col("_level"), 2)
    restated = priced.withColumns({"real_budget": real("budget"), "real_revenue": real("revenue")})
    return restated.select(*register.columns, "real_budget", "real_revenue", F.round(F.col("real_revenue") - F.col("real_budget"), 2).alias("real_profit"))


def constant_dollar_trends(restated: DataFrame) -> DataFrame:
    """Budgets, revenue and returns per decade and band of the constant-dollar budget.

    ``moved_films`` counts the films whose budget as delivered lies in another band.
    """
    band = bands.market_band(F.col("real_budget"))
    films = master_columns.with_decade(restated).withColumns({"budget_range": band, "_moved": band != bands.market_band(F.col("budget"))})
    stats = films.groupBy(*MARKET).agg(
        F.count(F.lit(1)).alias("numero_peliculas"),
        F.count_if("_moved").alias("moved_films"),
        F.avg("real_budget").alias("presupuesto_promedio"),
        F.sum("real_revenue").alias("recaudacion_total"),
        (F.count_if(F.col("roi") > 0) / F.count(F.lit(1))).alias("success_rate"),
    )
    return stats.join(order_stats.lower_median(films, MARKET, "roi", "roi_mediano"), MARKET).select(
        *MARKET, "numero_peliculas", "moved_films", money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_total").alias("recaudacion_total"), ratio("roi_mediano").alias("roi_mediano"), ratio("success_rate").alias("success_rate"),
    ).orderBy(*MARKET)
