"""Labour-market reports over the offer history.

Most reports read *current offers*: the latest history row of each offer, so
an offer loaded again after the lookback counts once. Each report passes the
columns it needs to :func:`current_offers`, so the scan reads only those
columns and the one shuffle keyed by ``offer_id`` carries only them. A
dashboard running many reports can instead pass ``current=`` a table written
once by :func:`materialize_current_offers`; the reports then read its columns
and skip that shuffle.

Each report has a DuckDB statement (``*_SQL``) beside it that states the same
result over the ``offer_history`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import normalise_phrase
from jobtide.functions.vocab import POSITION_RANKS
from jobtide.operators.current import current_offers, loads
from jobtide.operators.ranking import exact_quantiles, global_row_number

CURRENT_SQL = (
    "WITH cur AS (SELECT * FROM offer_history WHERE offer_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date DESC) = 1)\n"
)
LOADS_SQL = (
    "WITH lds AS (SELECT * FROM offer_history WHERE offer_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1)\n"
)


def tech_set(col: Column) -> Column:
    """Distinct non-NULL, non-empty elements of a string list (exact strings), in first-seen order.

    One built-in set operation, so it stays in generated code.
    """
    return F.array_except(col, F.array(F.lit(""), F.lit(None).cast("string")))


def _share(part: Column, whole: Column) -> Column:
    return (part / whole).cast("double")


def _total(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery, evaluated once."""
    return df.select(F.count(F.lit(1))).scalar()


def _current(history: DataFrame, columns: list[str], current: DataFrame | None) -> DataFrame:
    """Current offers with ``columns``: from a materialised table when given, else computed."""
    if current is not None:
        return current.select("offer_id", "scrap_date", *[c for c in columns if c not in ("offer_id", "scrap_date")])
    return current_offers(history, columns)


# ---------------------------------------------------------------- counts

def offers_by_region(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_region"], current)
    region = F.when(F.col("location_region").isNull() | (F.col("location_region") == ""), "unknown") \
        .otherwise(F.col("location_region"))
    return cur.groupBy(region.alias("location_region")).agg(F.count(F.lit(1)).alias("n_offers"))


OFFERS_BY_REGION_SQL = CURRENT_SQL + """
SELECT CASE WHEN location_region IS NULL OR location_region = '' THEN 'unknown' ELSE location_region END
         AS location_region, count(*) AS n_offers
FROM cur GROUP BY 1"""


def offers_by_city(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_city"], current)
    city = F.when(F.col("location_city").isNull() | (F.col("location_city") == ""), "unknown") \
        .otherwise(F.col("location_city"))
    counts = cur.groupBy(city.alias("location_city")).agg(F.count(F.lit(1)).alias("n_offers"))
    total = F.sum("n_offers").over(Window.partitionBy())  # over a row per city, not over offers
    return counts.withColumn("share", _share(F.col("n_offers"), total))


OFFERS_BY_CITY_SQL = CURRENT_SQL + """
SELECT CASE WHEN location_city IS NULL OR location_city = '' THEN 'unknown' ELSE location_city END
         AS location_city, count(*) AS n_offers,
       count(*)::DOUBLE / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY 1"""


def technology_demand(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["technologies_required", "technologies_optional"], current)
    req = cur.select(F.explode(tech_set(F.col("technologies_required"))).alias("technology"),
                     F.lit(1).alias("r"), F.lit(0).alias("o"))
    opt = cur.select(F.explode(tech_set(F.col("technologies_optional"))).alias("technology"),
                     F.lit(0).alias("r"), F.lit(1).alias("o"))
    return req.unionByName(opt).groupBy("technology").agg(
        F.sum("r").cast("long").alias("n_required"), F.sum("o").cast("long").alias("n_optional"))


TECHNOLOGY_DEMAND_SQL = CURRENT_SQL + """,
r AS (SELECT unnest(list_distinct(list_filter(technologies_required, lambda x: x <> ''))) AS technology FROM cur),
o AS (SELECT unnest(list_distinct(list_filter(technologies_optional, lambda x: x <> ''))) AS technology FROM cur),
u AS (SELECT technology, 1 AS r, 0 AS o FROM r UNION ALL SELECT technology, 0, 1 FROM o)
SELECT technology, sum(r)::BIGINT AS n_required, sum(o)::BIGINT AS n_optional FROM u GROUP BY 1"""


def avg_salary_by_city_technology(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["technologies_required", "salary_equiv_monthly", "location_city"], current)
    paid = cur.where(
        F.col("salary_equiv_monthly").isNotNull()
        & F.col("location_city").isNotNull() & (F.col("location_city") != "")
    )
    per_tech = paid.select("location_city", "salary_equiv_monthly",
                           F.explode(tech_set(F.col("technologies_required"))).alias("technology"))
    return per_tech.groupBy("location_city", "technology").agg(
        F.count(F.lit(1)).alias("n_offers"), F.avg("salary_equiv_monthly").alias("avg_salary"))


AVG_SALARY_BY_CITY_TECHNOLOGY_SQL = CURRENT_SQL + """,
t AS (SELECT location_city, salary_equiv_monthly,
             unnest(list_distinct(list_filter(technologies_required, lambda x: x <> ''))) AS technology
      FROM cur WHERE salary_equiv_monthly IS NOT NULL AND location_city IS NOT NULL AND location_city <> '')
SELECT location_city, technology, count(*) AS n_offers, avg(salary_equiv_monthly) AS avg_salary
FROM t GROUP BY 1, 2"""


def offers_per_company(history: DataFrame, k: int | None = None, current: DataFrame | None = None) -> DataFrame:
    """Current offers per company, ranked by count then name; ``k`` keeps the top k.

    With ``k`` the ranking is a top-k (bounded); without it every company is
    ranked by a distributed sort.
    """
    cur = _current(history, ["company_name"], current)
    counts = cur.where(F.col("company_name").isNotNull()).groupBy("company_name") \
        .agg(F.count(F.lit(1)).alias("n_offers"))
    order = [F.col("n_offers").desc(), F.col("company_name").asc()]
    if k is not None:
        top = counts.orderBy(*order).limit(int(k))
        # At most k rows reach this window.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_row_number(counts, order, "rank").select("company_name", "n_offers", "rank")


OFFERS_PER_COMPANY_SQL = CURRENT_SQL + """
SELECT company_name, count(*) AS n_offers,
       (row_number() OVER (ORDER BY count(*) DESC, company_name ASC))::INTEGER AS rank
FROM cur WHERE company_name IS NOT NULL GROUP BY 1"""


def posting_trend(history: DataFrame, grain: str = "week", current: DataFrame | None = None) -> DataFrame:
    if grain not in ("day", "week", "month"):
        raise ValueError("grain must be day, week or month")
    cur = _current(history, ["date_added"], current)
    period = F.date_trunc(grain, F.col("date_added")).cast("date")
    return cur.where(F.col("date_added").isNotNull()).groupBy(period.alias("period")) \
        .agg(F.count(F.lit(1)).alias("n_offers"))


POSTING_TREND_SQL = CURRENT_SQL + """
SELECT date_trunc('week', date_added)::DATE AS period, count(*) AS n_offers
FROM cur WHERE date_added IS NOT NULL GROUP BY 1"""


def salary_distribution(history: DataFrame, width: float = 2000.0, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["salary_equiv_monthly"], current)
    bucket = (F.floor(F.col("salary_equiv_monthly") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return cur.where(F.col("salary_equiv_monthly").isNotNull()).groupBy(bucket.alias("bucket_start")) \
        .agg(F.count(F.lit(1)).alias("n_offers"))


SALARY_DISTRIBUTION_SQL = CURRENT_SQL + """
SELECT (floor(salary_equiv_monthly / 2000.0) * 2000.0)::DOUBLE AS bucket_start, count(*) AS n_offers
FROM cur WHERE salary_equiv_monthly IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- salary statistics

def _salary_stats(history: DataFrame, key: str, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, [key, "salary_equiv_monthly"], current)
    paid = cur.where(F.col("salary_equiv_monthly").isNotNull())
    return paid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg("salary_equiv_monthly").alias("avg_salary"),
        F.min("salary_equiv_monthly").alias("min_salary"),
        F.max("salary_equiv_monthly").alias("max_salary"),
    )


def _salary_stats_sql(key: str) -> str:
    return CURRENT_SQL + f"""
SELECT {key}, count(*) AS n_offers, avg(salary_equiv_monthly) AS avg_salary,
       min(salary_equiv_monthly) AS min_salary, max(salary_equiv_monthly) AS max_salary
FROM cur WHERE salary_equiv_monthly IS NOT NULL GROUP BY 1"""


def salary_by_position_level(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    stats = _salary_stats(history, "position_level", current)
    rank = None
    for label, r in POSITION_RANKS.items():
        cond = F.col("position_level") == label
        rank = F.when(cond, F.lit(r)) if rank is None else rank.when(cond, F.lit(r))
    return stats.select("position_level", rank.cast("int").alias("position_rank"),
                        "n_offers", "avg_salary", "min_salary", "max_salary")


SALARY_BY_POSITION_LEVEL_SQL = CURRENT_SQL + """
SELECT position_level,
       (CASE position_level WHEN 'intern' THEN 1 WHEN 'junior' THEN 2 WHEN 'mid' THEN 3
        WHEN 'senior' THEN 4 WHEN 'expert' THEN 5 WHEN 'manager' THEN 6 WHEN 'director' THEN 7 END)::INTEGER
         AS position_rank,
       count(*) AS n_offers, avg(salary_equiv_monthly) AS avg_salary,
       min(salary_equiv_monthly) AS min_salary, max(salary_equiv_monthly) AS max_salary
FROM cur WHERE salary_equiv_monthly IS NOT NULL GROUP BY 1"""


def salary_by_contract_type(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _salary_stats(history, "contract_type", current)


SALARY_BY_CONTRACT_TYPE_SQL = _salary_stats_sql("contract_type")


def salary_by_specialization(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _salary_stats(history, "specialization_general", current)


SALARY_BY_SPECIALIZATION_SQL = _salary_stats_sql("specialization_general")


def salary_by_work_mode(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _salary_stats(history, "work_mode", current)


SALARY_BY_WORK_MODE_SQL = _salary_stats_sql("work_mode")


def salary_percentiles_by_city(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_city", "salary_equiv_monthly"], current)
    paid = cur.where(F.col("salary_equiv_monthly").isNotNull()
                     & F.col("location_city").isNotNull() & (F.col("location_city") != ""))
    return exact_quantiles(paid, ["location_city"], "salary_equiv_monthly",
                           {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_name="n_offers")


SALARY_PERCENTILES_BY_CITY_SQL = CURRENT_SQL + """
SELECT location_city, count(*) AS n_offers,
       quantile_cont(salary_equiv_monthly, 0.25) AS p25,
       quantile_cont(salary_equiv_monthly, 0.5) AS p50,
       quantile_cont(salary_equiv_monthly, 0.75) AS p75
FROM cur WHERE salary_equiv_monthly IS NOT NULL AND location_city IS NOT NULL AND location_city <> ''
GROUP BY 1"""


def salary_outliers(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Offers outside q1 - 1.5 IQR .. q3 + 1.5 IQR of their seniority level."""
    cur = _current(history, ["position_level", "salary_equiv_monthly"], current)
    paid = cur.where(F.col("salary_equiv_monthly").isNotNull())
    q = exact_quantiles(paid, ["position_level"], "salary_equiv_monthly", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("position_level",
                      (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    # One row per seniority label: at most eight rows.
    joined = paid.join(F.broadcast(fences), "position_level")
    return joined.where(
        (F.col("salary_equiv_monthly") < F.col("lower_fence"))
        | (F.col("salary_equiv_monthly") > F.col("upper_fence"))
    ).select("offer_id", "position_level", "salary_equiv_monthly", "lower_fence", "upper_fence")


SALARY_OUTLIERS_SQL = CURRENT_SQL + """,
p AS (SELECT * FROM cur WHERE salary_equiv_monthly IS NOT NULL),
q AS (SELECT position_level, quantile_cont(salary_equiv_monthly, 0.25) AS q1,
             quantile_cont(salary_equiv_monthly, 0.75) AS q3 FROM p GROUP BY 1),
f AS (SELECT position_level, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT p.offer_id, p.position_level, p.salary_equiv_monthly, f.lower_fence, f.upper_fence
FROM p JOIN f USING (position_level)
WHERE p.salary_equiv_monthly < f.lower_fence OR p.salary_equiv_monthly > f.upper_fence"""


def salary_range_width(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["position_level", "salary_type", "salary_min", "salary_max"], current)
    ok = cur.where((F.col("salary_type") == "range") & F.col("salary_min").isNotNull()
                   & F.col("salary_max").isNotNull() & (F.col("salary_min") > 0))
    ratio = (F.col("salary_max") - F.col("salary_min")) / F.col("salary_min")
    return ok.groupBy("position_level").agg(
        F.count(F.lit(1)).alias("n_offers"), F.avg(ratio).alias("avg_ratio"), F.max(ratio).alias("max_ratio"))


SALARY_RANGE_WIDTH_SQL = CURRENT_SQL + """
SELECT position_level, count(*) AS n_offers,
       avg((salary_max - salary_min) / salary_min) AS avg_ratio,
       max((salary_max - salary_min) / salary_min) AS max_ratio
FROM cur WHERE salary_type = 'range' AND salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > 0
GROUP BY 1"""


def technology_salary_premium(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Mean salary of offers requiring a technology against the other paid offers.

    The 'without' side is derived from totals (sum and count over all paid
    offers minus the 'with' side), so no offer is compared with every other.
    """
    cur = _current(history, ["technologies_required", "salary_equiv_monthly"], current)
    paid = cur.where(F.col("salary_equiv_monthly").isNotNull())
    totals = paid.agg(F.count(F.lit(1)).alias("n"), F.sum("salary_equiv_monthly").alias("s"))
    per = paid.select("salary_equiv_monthly", F.explode(tech_set(F.col("technologies_required"))).alias("technology")) \
        .groupBy("technology").agg(F.count(F.lit(1)).alias("n_with"),
                                   F.sum("salary_equiv_monthly").alias("s_with"),
                                   F.avg("salary_equiv_monthly").alias("avg_with"))
    n_all = totals.select("n").scalar()
    s_all = totals.select("s").scalar()
    n_without = (n_all - F.col("n_with")).cast("long")
    avg_without = F.when(n_without > 0, (s_all - F.col("s_with")) / n_without)
    out = per.select("technology", "n_with", "avg_with", n_without.alias("n_without"),
                     avg_without.alias("avg_without"))
    premium = F.when(F.col("avg_without").isNotNull() & (F.col("avg_without") != 0),
                     F.col("avg_with") / F.col("avg_without") - 1)
    return out.withColumn("premium", premium)


TECHNOLOGY_SALARY_PREMIUM_SQL = CURRENT_SQL + """,
s AS (SELECT * FROM cur WHERE salary_equiv_monthly IS NOT NULL),
t AS (SELECT offer_id, salary_equiv_monthly,
             unnest(list_distinct(list_filter(technologies_required, lambda x: x <> ''))) AS technology FROM s),
techs AS (SELECT DISTINCT technology FROM t),
w AS (SELECT technology, count(*) AS n_with, avg(salary_equiv_monthly) AS avg_with FROM t GROUP BY 1),
wo AS (SELECT techs.technology, count(s.offer_id) AS n_without, avg(s.salary_equiv_monthly) AS avg_without
       FROM techs LEFT JOIN s ON NOT list_contains(coalesce(s.technologies_required, []), techs.technology)
       GROUP BY 1)
SELECT w.technology, n_with, avg_with, n_without, avg_without,
       CASE WHEN avg_without IS NULL OR avg_without = 0 THEN NULL ELSE avg_with / avg_without - 1 END AS premium
FROM w JOIN wo USING (technology)"""


# ---------------------------------------------------------------- shares and mixes

def _mix(cur: DataFrame, group: Column, group_name: str, item: Column, item_name: str) -> DataFrame:
    counts = cur.groupBy(group.alias(group_name), item.alias(item_name)).agg(F.count(F.lit(1)).alias("n_offers"))
    # The window runs over the aggregated (group, item) rows only.
    total = F.sum("n_offers").over(Window.partitionBy(group_name))
    return counts.withColumn("share", _share(F.col("n_offers"), total))


def work_mode_share_by_region(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_region", "work_mode"], current)
    region = F.when(F.col("location_region").isNull() | (F.col("location_region") == ""), "unknown") \
        .otherwise(F.col("location_region"))
    return _mix(cur, region, "location_region", F.col("work_mode"), "work_mode")


WORK_MODE_SHARE_BY_REGION_SQL = CURRENT_SQL + """,
c AS (SELECT CASE WHEN location_region IS NULL OR location_region = '' THEN 'unknown' ELSE location_region END
               AS location_region, work_mode, count(*) AS n_offers FROM cur GROUP BY 1, 2)
SELECT location_region, work_mode, n_offers,
       n_offers::DOUBLE / sum(n_offers) OVER (PARTITION BY location_region) AS share FROM c"""


def contract_mix_by_specialization(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["specialization_general", "contract_type"], current)
    cur = cur.where(F.col("specialization_general").isNotNull())
    return _mix(cur, F.col("specialization_general"), "specialization_general",
                F.col("contract_type"), "contract_type")


CONTRACT_MIX_BY_SPECIALIZATION_SQL = CURRENT_SQL + """,
c AS (SELECT specialization_general, contract_type, count(*) AS n_offers FROM cur
      WHERE specialization_general IS NOT NULL GROUP BY 1, 2)
SELECT specialization_general, contract_type, n_offers,
       n_offers::DOUBLE / sum(n_offers) OVER (PARTITION BY specialization_general) AS share FROM c"""


def salary_transparency_by_company(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["company_name", "salary_type"], current)
    counts = cur.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count(F.when(F.col("salary_type") != "none", 1)).alias("n_with_salary"),
    )
    return counts.withColumn("share", _share(F.col("n_with_salary"), F.col("n_offers")))


SALARY_TRANSPARENCY_BY_COMPANY_SQL = CURRENT_SQL + """
SELECT company_name, count(*) AS n_offers, count(*) FILTER (WHERE salary_type <> 'none') AS n_with_salary,
       (count(*) FILTER (WHERE salary_type <> 'none'))::DOUBLE / count(*) AS share
FROM cur WHERE company_name IS NOT NULL GROUP BY 1"""


def city_region_pairs(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_city", "location_region"], current)
    pairs = cur.groupBy("location_city", "location_region").agg(F.count(F.lit(1)).alias("n_offers"))
    # Each pair row is one distinct region of its city, NULL included.
    per_city = F.count(F.lit(1)).over(Window.partitionBy("location_city"))
    return pairs.withColumn("n_regions_for_city", per_city)


CITY_REGION_PAIRS_SQL = CURRENT_SQL + """,
p AS (SELECT location_city, location_region, count(*) AS n_offers FROM cur GROUP BY 1, 2)
SELECT location_city, location_region, n_offers,
       count(*) OVER (PARTITION BY location_city) AS n_regions_for_city FROM p"""


def offer_validity_days(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["valid_until", "date_added"], current)
    days = F.datediff(F.col("valid_until"), F.col("date_added")).cast("int")
    return cur.where(F.col("valid_until").isNotNull() & F.col("date_added").isNotNull()) \
        .groupBy(days.alias("validity_days")).agg(F.count(F.lit(1)).alias("n_offers"))


OFFER_VALIDITY_DAYS_SQL = CURRENT_SQL + """
SELECT (valid_until - date_added)::INTEGER AS validity_days, count(*) AS n_offers
FROM cur WHERE valid_until IS NOT NULL AND date_added IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- technologies

def technology_cooccurrence(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Pairs of required technologies in the same current offer, with lift.

    Pairs are generated inside each offer's own (small, page-bounded) set of
    tags, never across offers, so the work grows with offers x tags per offer.
    """
    cur = _current(history, ["technologies_required"], current)
    sets = cur.select(F.array_sort(tech_set(F.col("technologies_required"))).alias("s")) \
        .where(F.size("s") > 0)
    # Two explodes, so that pairs stream and an offer's pairs never stand in one array.
    pairs = sets.select("s", F.posexplode("s").alias("i", "tech_a")) \
        .select("tech_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("tech_b"))
    n_pairs = pairs.groupBy("tech_a", "tech_b").agg(F.count(F.lit(1)).alias("n_offers"))
    singles = sets.select(F.explode("s").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n_t"))
    n_sets = sets.select(F.count(F.lit(1))).scalar()
    a = singles.select(F.col("t").alias("tech_a"), F.col("n_t").alias("n_a"))
    b = singles.select(F.col("t").alias("tech_b"), F.col("n_t").alias("n_b"))
    out = n_pairs.join(a, "tech_a").join(b, "tech_b")
    lift = (F.col("n_offers") * n_sets).cast("double") / (F.col("n_a") * F.col("n_b"))
    return out.select("tech_a", "tech_b", "n_offers", lift.alias("lift"))


TECHNOLOGY_COOCCURRENCE_SQL = CURRENT_SQL + """,
s AS (SELECT offer_id, list_distinct(list_filter(technologies_required, lambda x: x <> '')) AS s FROM cur),
ne AS (SELECT * FROM s WHERE len(s) > 0),
t AS (SELECT offer_id, unnest(s) AS t FROM ne),
nt AS (SELECT t, count(*) AS n FROM t GROUP BY 1),
pr AS (SELECT x.t AS tech_a, y.t AS tech_b, count(*) AS n_offers FROM t x JOIN t y
       ON x.offer_id = y.offer_id AND x.t < y.t GROUP BY 1, 2)
SELECT tech_a, tech_b, n_offers,
       n_offers::DOUBLE * (SELECT count(*) FROM ne) / (na.n * nb.n) AS lift
FROM pr JOIN nt na ON na.t = pr.tech_a JOIN nt nb ON nb.t = pr.tech_b"""


def top_technologies_per_specialization(history: DataFrame, k: int = 5, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["specialization_general", "technologies_required"], current)
    per = cur.where(F.col("specialization_general").isNotNull()).select(
        "specialization_general", F.explode(tech_set(F.col("technologies_required"))).alias("technology"))
    counts = per.groupBy("specialization_general", "technology").agg(F.count(F.lit(1)).alias("n_offers"))
    w = Window.partitionBy("specialization_general").orderBy(F.col("n_offers").desc(), F.col("technology").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("specialization_general", "rank", "technology", "n_offers")


TOP_TECHNOLOGIES_PER_SPECIALIZATION_SQL = CURRENT_SQL + """,
t AS (SELECT specialization_general, unnest(list_distinct(list_filter(technologies_required, lambda x: x <> '')))
             AS technology FROM cur WHERE specialization_general IS NOT NULL),
c AS (SELECT specialization_general, technology, count(*) AS n_offers FROM t GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY specialization_general
                 ORDER BY n_offers DESC, technology ASC))::INTEGER AS rank FROM c)
SELECT specialization_general, rank, technology, n_offers FROM r WHERE rank <= 5"""


def top_companies_per_city(history: DataFrame, k: int = 3, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["location_city", "company_name"], current)
    ok = cur.where(F.col("location_city").isNotNull() & (F.col("location_city") != "")
                   & F.col("company_name").isNotNull() & (F.col("company_name") != ""))
    counts = ok.groupBy("location_city", "company_name").agg(F.count(F.lit(1)).alias("n_offers"))
    w = Window.partitionBy("location_city").orderBy(F.col("n_offers").desc(), F.col("company_name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("location_city", "rank", "company_name", "n_offers")


TOP_COMPANIES_PER_CITY_SQL = CURRENT_SQL + """,
c AS (SELECT location_city, company_name, count(*) AS n_offers FROM cur
      WHERE location_city IS NOT NULL AND location_city <> '' AND company_name IS NOT NULL AND company_name <> ''
      GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY location_city ORDER BY n_offers DESC, company_name ASC))::INTEGER
             AS rank FROM c)
SELECT location_city, rank, company_name, n_offers FROM r WHERE rank <= 3"""


def common_requirements(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cur = _current(history, ["requirements_mandatory"], current)
    norm = F.transform(F.col("requirements_mandatory"), normalise_phrase)
    phrases = F.array_distinct(F.filter(norm, lambda x: x.isNotNull() & (x != "")))
    return cur.select(F.explode(phrases).alias("requirement")).groupBy("requirement") \
        .agg(F.count(F.lit(1)).alias("n_offers"))


COMMON_REQUIREMENTS_SQL = CURRENT_SQL + """,
r AS (SELECT DISTINCT offer_id,
             trim(regexp_replace(lower(x), '[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{2000}-\\x{200A}\\x{3000}]+', ' ', 'g')) AS requirement
      FROM (SELECT offer_id, unnest(requirements_mandatory) AS x FROM cur))
SELECT requirement, count(*) AS n_offers FROM r WHERE requirement IS NOT NULL AND requirement <> '' GROUP BY 1"""


def repeated_postings(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Groups of different offer ids sharing company, title and city (case/spacing-insensitive).

    Groups are counted first, so that only ids of groups with two or more are
    gathered; such a list is the report's output. NULL city is a grouping
    value of its own.
    """
    cur = _current(history, ["company_name", "job_title", "location_city"], current)
    ok = cur.where(F.col("company_name").isNotNull() & F.col("job_title").isNotNull())

    keyed = ok.select(normalise_phrase(F.col("company_name")).alias("company_key"),
                      normalise_phrase(F.col("job_title")).alias("title_key"),
                      "location_city", "offer_id")
    grp = keyed.groupBy("company_key", "title_key", "location_city").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("offer_id")).alias("offer_ids"))
    return grp.where(F.col("n_ids") >= 2)


REPEATED_POSTINGS_SQL = CURRENT_SQL + """,
k AS (SELECT trim(regexp_replace(lower(company_name), '\\s+', ' ', 'g')) AS company_key,
             trim(regexp_replace(lower(job_title), '\\s+', ' ', 'g')) AS title_key, location_city, offer_id
      FROM cur WHERE company_name IS NOT NULL AND job_title IS NOT NULL)
SELECT company_key, title_key, location_city, count(*) AS n_ids, list_sort(list(offer_id)) AS offer_ids
FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


# ---------------------------------------------------------------- loads over time

def remote_share_trend(history: DataFrame) -> DataFrame:
    ld = loads(history, ["work_mode"])
    week = F.date_trunc("week", F.col("scrap_date")).cast("date")
    out = ld.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count(F.when(F.col("work_mode") == "remote", 1)).alias("n_remote"))
    return out.withColumn("remote_share", _share(F.col("n_remote"), F.col("n_offers")))


REMOTE_SHARE_TREND_SQL = LOADS_SQL + """
SELECT date_trunc('week', scrap_date)::DATE AS week, count(*) AS n_offers,
       count(*) FILTER (WHERE work_mode = 'remote') AS n_remote,
       (count(*) FILTER (WHERE work_mode = 'remote'))::DOUBLE / count(*) AS remote_share
FROM lds GROUP BY 1"""


def technology_trend_weekly(history: DataFrame) -> DataFrame:
    ld = loads(history, ["technologies_required"])
    week = F.date_trunc("week", F.col("scrap_date")).cast("date")
    wk = ld.select(week.alias("week"), tech_set(F.col("technologies_required")).alias("s"))
    per = wk.select("week", F.explode("s").alias("technology")).groupBy("week", "technology") \
        .agg(F.count(F.lit(1)).alias("n_offers"))
    totals = wk.groupBy("week").agg(F.count(F.lit(1)).alias("_n"))
    # One row per week: bounded by the number of weeks in the history.
    return per.join(F.broadcast(totals), "week").select(
        "week", "technology", "n_offers", _share(F.col("n_offers"), F.col("_n")).alias("share"))


TECHNOLOGY_TREND_WEEKLY_SQL = LOADS_SQL + """,
w AS (SELECT date_trunc('week', scrap_date)::DATE AS week,
             list_distinct(list_filter(technologies_required, lambda x: x <> '')) AS s FROM lds),
tot AS (SELECT week, count(*) AS n FROM w GROUP BY 1),
t AS (SELECT week, unnest(s) AS technology FROM w)
SELECT week, technology, count(*) AS n_offers, count(*)::DOUBLE / max(tot.n) AS share
FROM t JOIN tot USING (week) GROUP BY 1, 2"""


def posting_lag(history: DataFrame) -> DataFrame:
    ld = loads(history, ["date_added"])
    lag = F.datediff(F.col("scrap_date"), F.col("date_added"))
    return ld.groupBy("scrap_date").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count("date_added").alias("n_dated"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).cast("int").alias("max_lag"),
        F.count(F.when(lag > 30, 1)).alias("n_late"),
    )


POSTING_LAG_SQL = LOADS_SQL + """
SELECT scrap_date, count(*) AS n_loads, count(date_added) AS n_dated,
       avg(scrap_date - date_added) AS avg_lag, max(scrap_date - date_added)::INTEGER AS max_lag,
       count(*) FILTER (WHERE scrap_date - date_added > 30) AS n_late
FROM lds GROUP BY 1"""


def company_hiring_trend(history: DataFrame) -> DataFrame:
    ld = loads(history, ["company_name"])
    month = F.date_trunc("month", F.col("scrap_date")).cast("date")
    first = ld.groupBy("offer_id").agg(
        F.min_by(F.struct("company_name"), F.col("scrap_date")).getField("company_name").alias("first_company"),
        F.min("scrap_date").alias("first_day"))
    new = first.where(F.col("first_company").isNotNull()).groupBy(
        F.col("first_company").alias("company_name"),
        F.date_trunc("month", F.col("first_day")).cast("date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_new"))
    monthly = ld.where(F.col("company_name").isNotNull()).groupBy("company_name", month.alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_loads"))
    return monthly.join(new, ["company_name", "month"], "left").select(
        "company_name", "month", "n_loads", F.coalesce(F.col("n_new"), F.lit(0)).cast("long").alias("n_new"))


COMPANY_HIRING_TREND_SQL = LOADS_SQL + """,
f AS (SELECT offer_id, arg_min(company_name, scrap_date) AS first_company, min(scrap_date) AS first_day
      FROM lds GROUP BY 1),
n AS (SELECT first_company AS company_name, date_trunc('month', first_day)::DATE AS month, count(*) AS n_new
      FROM f WHERE first_company IS NOT NULL GROUP BY 1, 2),
m AS (SELECT company_name, date_trunc('month', scrap_date)::DATE AS month, count(*) AS n_loads
      FROM lds WHERE company_name IS NOT NULL GROUP BY 1, 2)
SELECT m.company_name, m.month, m.n_loads, coalesce(n.n_new, 0)::BIGINT AS n_new
FROM m LEFT JOIN n USING (company_name, month)"""


def new_offers_per_day(history: DataFrame) -> DataFrame:
    ld = loads(history, [])
    first = ld.groupBy("offer_id").agg(F.min("scrap_date").alias("_first"))
    tagged = ld.join(first, "offer_id")
    out = tagged.groupBy("scrap_date").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count(F.when(F.col("_first") == F.col("scrap_date"), 1)).alias("n_first"))
    return out.withColumn("n_again", F.col("n_loaded") - F.col("n_first"))


NEW_OFFERS_PER_DAY_SQL = LOADS_SQL + """,
f AS (SELECT offer_id, min(scrap_date) AS first_day FROM lds GROUP BY 1),
d AS (SELECT DISTINCT scrap_date FROM offer_history)
SELECT d.scrap_date, count(l.offer_id) AS n_loaded,
       count(l.offer_id) FILTER (WHERE f.first_day = l.scrap_date) AS n_first,
       count(l.offer_id) - count(l.offer_id) FILTER (WHERE f.first_day = l.scrap_date) AS n_again
FROM d LEFT JOIN lds l ON l.scrap_date = d.scrap_date LEFT JOIN f ON f.offer_id = l.offer_id
GROUP BY 1"""


def daily_partition_counts(history: DataFrame) -> DataFrame:
    per_key = history.groupBy("scrap_date", "offer_id").agg(F.count(F.lit(1)).alias("_c"))
    out = per_key.groupBy("scrap_date").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count("offer_id").alias("n_offers"))
    return out.withColumn("n_duplicate_rows", F.col("n_rows") - F.col("n_offers"))


DAILY_PARTITION_COUNTS_SQL = """
SELECT scrap_date, count(*) AS n_rows, count(DISTINCT offer_id) AS n_offers,
       count(*) - count(DISTINCT offer_id) AS n_duplicate_rows
FROM offer_history GROUP BY 1"""


def reingested_offers(history: DataFrame) -> DataFrame:
    days = history.where(F.col("offer_id").isNotNull()).select("offer_id", "scrap_date").distinct()
    prev = F.lag("scrap_date").over(Window.partitionBy("offer_id").orderBy("scrap_date"))
    gaps = days.withColumn("_gap", F.datediff(F.col("scrap_date"), prev))
    out = gaps.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("scrap_date").alias("first_scrap_date"),
        F.max("scrap_date").alias("last_scrap_date"),
        F.min("_gap").cast("int").alias("min_gap_days"))
    return out.where(F.col("n_loads") >= 2)


REINGESTED_OFFERS_SQL = """
WITH d AS (SELECT DISTINCT offer_id, scrap_date FROM offer_history WHERE offer_id IS NOT NULL),
g AS (SELECT *, scrap_date - lag(scrap_date) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS gap FROM d)
SELECT offer_id, count(*) AS n_loads, min(scrap_date) AS first_scrap_date, max(scrap_date) AS last_scrap_date,
       min(gap)::INTEGER AS min_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""


def open_offers_sql(as_of: str = "2025-10-23") -> str:
    return f"""
WITH k AS (SELECT * FROM offer_history WHERE offer_id IS NOT NULL AND scrap_date <= DATE '{as_of}'
           QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date DESC) = 1)
SELECT *, (valid_until - DATE '{as_of}')::INTEGER AS days_left FROM k WHERE valid_until >= DATE '{as_of}'"""


OPEN_OFFERS_AS_OF_SQL = open_offers_sql()

CURRENT_OFFERS_SQL = CURRENT_SQL + "SELECT * EXCLUDE (rn) FROM (SELECT *, 1 AS rn FROM cur)"


# ---------------------------------------------------------------- further views

def offers_by_contract_and_mode(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Contract types against work modes of current offers, with the share within each contract type."""
    cur = _current(history, ["contract_type", "work_mode"], current)
    return _mix(cur, F.col("contract_type"), "contract_type", F.col("work_mode"), "work_mode")


OFFERS_BY_CONTRACT_AND_MODE_SQL = CURRENT_SQL + """,
c AS (SELECT contract_type, work_mode, count(*) AS n_offers FROM cur GROUP BY 1, 2)
SELECT contract_type, work_mode, n_offers,
       n_offers::DOUBLE / sum(n_offers) OVER (PARTITION BY contract_type) AS share FROM c"""


def deadline_changes(history: DataFrame) -> DataFrame:
    """Loads of an offer whose application deadline differs from its previous load's deadline.

    A window per offer id over its own loads (a few rows each) gives the
    previous load; only loads with a previous load whose deadline differs,
    NULL included as a value, are reported.
    """
    ld = loads(history, ["valid_until"])
    w = Window.partitionBy("offer_id").orderBy("scrap_date")
    prev = ld.select(
        "offer_id", "scrap_date", "valid_until",
        F.lag("scrap_date").over(w).alias("previous_scrap_date"),
        F.lag("valid_until").over(w).alias("previous_valid_until"),
    )
    changed = prev.where(F.col("previous_scrap_date").isNotNull()
                         & ~F.col("valid_until").eqNullSafe(F.col("previous_valid_until")))
    return changed.select("offer_id", "previous_scrap_date", "scrap_date", "previous_valid_until", "valid_until",
                          F.datediff("valid_until", "previous_valid_until").cast("int").alias("shift_days"))


DEADLINE_CHANGES_SQL = LOADS_SQL + """,
p AS (SELECT offer_id, scrap_date, valid_until,
             lag(scrap_date) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS previous_scrap_date,
             lag(valid_until) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS previous_valid_until FROM lds)
SELECT offer_id, previous_scrap_date, scrap_date, previous_valid_until, valid_until,
       (valid_until - previous_valid_until)::INTEGER AS shift_days
FROM p WHERE previous_scrap_date IS NOT NULL AND valid_until IS DISTINCT FROM previous_valid_until"""


def company_salary_bands(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Exact quartiles of monthly salary per company with a paid current offer."""
    cur = _current(history, ["company_name", "salary_equiv_monthly"], current)
    named = cur.where(F.col("company_name").isNotNull())
    counts = named.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_offers"), F.count("salary_equiv_monthly").alias("n_paid"))
    q = exact_quantiles(named, ["company_name"], "salary_equiv_monthly",
                        {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_name="_n")
    out = counts.where("n_paid > 0").join(q, "company_name")
    return out.select("company_name", "n_offers", "n_paid",
                      _share(F.col("n_paid"), F.col("n_offers")).alias("paid_share"), "p25", "p50", "p75")


COMPANY_SALARY_BANDS_SQL = CURRENT_SQL + """
SELECT company_name, count(*) AS n_offers, count(salary_equiv_monthly) AS n_paid,
       count(salary_equiv_monthly)::DOUBLE / count(*) AS paid_share,
       quantile_cont(salary_equiv_monthly, 0.25) AS p25, quantile_cont(salary_equiv_monthly, 0.5) AS p50,
       quantile_cont(salary_equiv_monthly, 0.75) AS p75
FROM cur WHERE company_name IS NOT NULL GROUP BY 1 HAVING count(salary_equiv_monthly) > 0"""


def materialize_current_offers(history: DataFrame, path: str) -> None:
    """Write the current offers once (Snappy Parquet) for reports to share via ``current=``."""
    current_offers(history).write.mode("overwrite").option("compression", "snappy").parquet(path)


def salary_changes_on_reingest(history: DataFrame) -> DataFrame:
    """Loads of an offer whose salary bounds or pay period differ from its previous load.

    Like :func:`deadline_changes`, one window per offer id over its own few
    loads; NULL compares as a value, so a salary appearing or disappearing
    counts as a change.
    """
    ld = loads(history, ["salary_min", "salary_max", "salary_period"])
    w = Window.partitionBy("offer_id").orderBy("scrap_date")
    prev = ld.select(
        "offer_id", "scrap_date", "salary_min", "salary_max", "salary_period",
        F.lag("scrap_date").over(w).alias("previous_scrap_date"),
        F.lag("salary_min").over(w).alias("previous_salary_min"),
        F.lag("salary_max").over(w).alias("previous_salary_max"),
        F.lag("salary_period").over(w).alias("previous_salary_period"),
    )
    changed = prev.where(
        F.col("previous_scrap_date").isNotNull()
        & ~(F.col("salary_min").eqNullSafe(F.col("previous_salary_min"))
            & F.col("salary_max").eqNullSafe(F.col("previous_salary_max"))
            & F.col("salary_period").eqNullSafe(F.col("previous_salary_period")))
    )
    return changed.select("offer_id", "previous_scrap_date", "scrap_date", "previous_salary_min", "salary_min",
                          "previous_salary_max", "salary_max", "previous_salary_period", "salary_period")


SALARY_CHANGES_ON_REINGEST_SQL = LOADS_SQL + """,
p AS (SELECT offer_id, scrap_date, salary_min, salary_max, salary_period,
             lag(scrap_date) OVER w AS previous_scrap_date, lag(salary_min) OVER w AS previous_salary_min,
             lag(salary_max) OVER w AS previous_salary_max, lag(salary_period) OVER w AS previous_salary_period
      FROM lds WINDOW w AS (PARTITION BY offer_id ORDER BY scrap_date))
SELECT offer_id, previous_scrap_date, scrap_date, previous_salary_min, salary_min, previous_salary_max, salary_max,
       previous_salary_period, salary_period
FROM p WHERE previous_scrap_date IS NOT NULL
  AND (salary_min IS DISTINCT FROM previous_salary_min OR salary_max IS DISTINCT FROM previous_salary_max
       OR salary_period IS DISTINCT FROM previous_salary_period)"""
