"""Data-quality audits: funnel counts, profiles, coverage and quarantine.

Counts are aggregates with one ``count_if`` per rule.  One-row results are
assembled with a union and a global aggregate, never with a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import bands, literals, parsing
from cinelake.operators import genres, order_stats, products, refine


def _stack(frames: Mapping[str, DataFrame], label: str, value: str = "rows") -> DataFrame:
    """Union of one-row ``value`` frames into ``(label, value)`` rows, in the given order."""
    out = None
    for name, frame in frames.items():
        part = frame.select(F.lit(name).alias(label), F.col(value).cast("bigint").alias(value))
        out = part if out is None else out.unionByName(part)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


FUNNEL_STEPS = ("raw_movies", "raw_credits", "valid_ids", "valid_financials", "directors_found", "joined", "dated")


def quality_funnel(
    movies: DataFrame, credits: DataFrame, minimum: float = refine.DEFAULT_MINIMUM, directors: DataFrame | None = None
) -> DataFrame:
    """Seven ``(step, rows)`` counts from the raw deliveries to the master table.

    ``directors`` may hold the ``(id, director)`` rows of ``credits`` if they
    are known already; else the crew text is read for them.
    """
    typed = refine.coerce_types(movies.withColumn("_raw_id", F.col("id")))
    valid = parsing.is_digit_id(F.col("_raw_id"))
    sound = valid & parsing.is_real_amount_above(F.col("budget"), minimum) & parsing.is_real_amount_above(F.col("revenue"), minimum)
    # Join sizes from per-id counts: k film rows and m director rows sharing an
    # id make k·m pairs, so the pairs themselves (a hot id could make billions)
    # are never produced.
    films = typed.groupBy("id").agg(
        F.count(F.lit(1)).alias("raw_movies"), F.count_if(valid).alias("valid_ids"), F.count_if(sound).alias("valid_financials"),
        F.count_if(sound & F.col("release_date").isNotNull()).alias("_dated"),
    )
    named = (refine.extract_director(credits) if directors is None else directors).groupBy("id").agg(F.count(F.lit(1)).alias("directors_found"))
    counts = films.join(named, "id", "full").select(
        "raw_movies", "valid_ids", "valid_financials", "directors_found",
        (F.col("valid_financials") * F.col("directors_found")).alias("joined"), (F.col("_dated") * F.col("directors_found")).alias("dated"),
    )
    counts = counts.unionByName(credits.agg(F.count(F.lit(1)).alias("raw_credits")), allowMissingColumns=True)
    totals = counts.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STEPS])
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("rows")) for s in FUNNEL_STEPS])
    return totals.select(F.explode(steps).alias("s")).select("s.*")


def master_profile(master: DataFrame) -> DataFrame:
    """Films, exact distinct directors, year range and mean ROI, in one row."""
    return master.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_distinct("director").alias("directors"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
        F.avg("roi").alias("mean_roi"),
    )


def genre_coverage(all_genre_rows: DataFrame) -> DataFrame:
    """All-genre row count and exact count of distinct genre strings."""
    return all_genre_rows.agg(
        F.count(F.lit(1)).alias("genre_rows"), F.count_distinct("genre").alias("genres")
    )


def curated_products(master: DataFrame) -> dict[str, DataFrame]:
    """The nine curated products, by table name, from one master.

    Their counts, means and sums come from two passes over the master: one over
    its films, one over all their genres.
    """
    P = products
    leading = genres.leading_genres(master, 1)
    amounts = ("roi", "profit", "budget", "revenue")
    # A film without genres counts for its director, year and budget all the same.
    first_genre = F.get(literals.genre_names(F.col("genres")), 0).alias("genre")
    films = master.select("director", "release_year", bands.market_band(F.col("budget")).alias("budget_range"), first_genre, *amounts)
    by_director, by_year, by_budget, by_leading = P.measures_by(films, ["director"], ["release_year"], ["budget_range"], ["genre"])
    by_leading = by_leading.where(F.col("genre").isNotNull())
    decade, band = bands.decade_label(F.col("release_year")).alias("decade"), bands.genre_band(F.col("budget")).alias("budget_range")
    listed = genres.all_genres(master).select("genre", decade, band, *amounts)
    by_genre, by_decade, by_band = P.measures_by(listed, ["genre"], ["genre", "decade"], ["genre", "budget_range"])
    return {
        "director_performance": P.director_performance(master, measured=by_director),
        "genre_performance": P.genre_performance(master, measured=by_leading),
        "yearly_trends": P.yearly_trends(master, measured=by_year),
        "genre_success_rate": P.genre_success_rate(master, measured=by_leading),
        "budget_range_analysis": P.budget_range_analysis(master, measured=by_budget),
        "genre_roi_distribution": genres.genre_roi_distribution(leading),
        "genre_performance_all": P.genre_performance_all(master, measured=by_genre),
        "genre_decade_analysis": P.genre_decade_analysis(master, measured=by_decade),
        "genre_budget_analysis": P.genre_budget_analysis(master, measured=by_band),
    }


def product_row_sets(master: DataFrame) -> dict[str, DataFrame]:
    """Plans with the same rows as each curated product, for counting.

    A product's median is joined one row per group, so its row set does not
    depend on it; the median-free plans skip the order-statistic passes.
    """
    sets = curated_products(master)
    sets.update(
        {
            "director_performance": products.director_totals(master),
            "genre_performance": products.genre_totals(master),
            "yearly_trends": master.select("release_year").distinct(),
            "budget_range_analysis": master.select(bands.market_band(F.col("budget")).alias("b")).distinct(),
        }
    )
    return sets


def product_row_counts(master: DataFrame) -> DataFrame:
    """``(product, rows)`` for the master table and each curated product."""
    frames = {"movies_master": _count(master)}
    frames.update({name: _count(df) for name, df in product_row_sets(master).items()})
    return _stack(frames, "product")


def headline_metrics(master: DataFrame, exact: bool = True) -> DataFrame:
    """Records, directors and years analysed, and the global lower-median ROI.

    Directors and years are the row counts of the director and yearly
    products, counted from plans with the same rows and no median pass.
    """
    leading = genres.leading_genres(master, 1)
    if exact:
        median = order_stats.lower_median(master, [], "roi", "m")
    else:
        median = master.agg(F.percentile_approx("roi", 0.5, products.APPROX_ACCURACY).alias("m"))
    parts = [
        _count(genres.genre_roi_distribution(leading)).select(F.lit("records").alias("k"), F.col("rows").cast("double").alias("v")),
        _count(products.director_totals(master)).select(F.lit("directors").alias("k"), F.col("rows").cast("double").alias("v")),
        _count(master.select("release_year").distinct()).select(F.lit("years").alias("k"), F.col("rows").cast("double").alias("v")),
        median.select(F.lit("median_roi").alias("k"), F.col("m").alias("v")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

    def pick(name: str):
        return F.max(F.when(F.col("k") == F.lit(name), F.col("v")))

    return stacked.agg(
        pick("records").cast("bigint").alias("records"),
        pick("directors").cast("bigint").alias("directors"),
        pick("years").cast("bigint").alias("years"),
        F.round(pick("median_roi"), 3).alias("median_roi"),
    )


def genre_name_audit(master: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``(genre_id, genre)`` pairs of usable genre records, with their
    record count and whether the catalog holds exactly that pair."""
    # An id written as a string is no integer.
    text = literals.without_values(F.col("genres"), "id", literals.TEXT)
    records = master.select(F.explode(literals.parse_record_list(text, literals.GENRE_RECORD)).alias("r"))
    usable = records.where(F.col("r.name").isNotNull() & (F.col("r.name") != "")).select(
        F.when(F.col("r.id").rlike(r"^-?[0-9]+$"), F.col("r.id").try_cast("bigint")).alias("genre_id"),
        F.col("r.name").alias("genre"),
    )
    counted = usable.groupBy("genre_id", "genre").agg(F.count(F.lit(1)).alias("films"))
    # The catalog is a fixed list of a few dozen genres, so it is broadcast.
    known = F.broadcast(
        catalog.select(F.col("genre_id").alias("_cid"), F.col("name").alias("_cname")).withColumn("_hit", F.lit(True))
    )
    joined = counted.join(
        known, (F.col("genre_id") == F.col("_cid")) & (F.col("genre") == F.col("_cname")), "left"
    )
    return joined.select(
        "genre_id", "genre", "films", F.coalesce(F.col("_hit"), F.lit(False)).alias("in_catalog")
    ).orderBy(F.desc("films"), "genre_id", "genre")


REJECT_REASONS = ("bad_id", "bad_financials", "no_director", "bad_date")


def rejected_movies(movies: DataFrame, credits: DataFrame, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """Raw movie rows that yield no master row, with the first rule each fails.

    Director presence is looked up in the distinct ids that have a director, so
    repeated credits rows never multiply the quarantined rows.
    """
    original = list(movies.columns)
    director_ids = refine.extract_director(credits).select(F.col("id").alias("_did")).distinct()
    keyed = movies.withColumn("_key", parsing.as_long_id(F.col("id")))
    budget = parsing.as_amount(F.col("budget"))
    revenue = parsing.as_amount(F.col("revenue"))
    fin_ok = parsing.is_real_amount_above(budget, minimum) & parsing.is_real_amount_above(revenue, minimum)
    date_ok = parsing.as_release_date(F.col("release_date")).isNotNull()
    joined = keyed.join(director_ids, F.col("_key") == F.col("_did"), "left")
    reason = (
        F.when(F.col("_key").isNull(), F.lit("bad_id"))
        .when(~fin_ok, F.lit("bad_financials"))
        .when(F.col("_did").isNull(), F.lit("no_director"))
        .when(~date_ok, F.lit("bad_date"))
    )
    return joined.select(*original, reason.alias("reason")).where(F.col("reason").isNotNull())
