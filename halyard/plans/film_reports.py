"""Reports on film money: gaps filled from a second source, what the top companies make, and profit by season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.plans.film import names_of
from halyard.session import output_path
from halyard.sources.tables import read_table, write_table

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
KEPT_GENRES = ["Action", "Adventure", "Comedy", "Animation", "Drama"]


def known(amount: Column) -> Column:
    """The amount, or null where 0 stands for unknown."""
    return F.when(amount != 0, amount)


def backfilled(table: DataFrame, second: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``table`` with unknown values of the columns taken from ``second``, and ``<column>_source`` telling where each came from.

    Known values are never replaced. ``second`` has at most one row for each key; rows that only it has are left out.
    """
    other = second.select(key, *[known(F.col(c)).alias(f"_{c}") for c in columns])
    both = table.join(other, key, "left")
    filled = {c: F.coalesce(known(F.col(c)), F.col(f"_{c}")) for c in columns}
    source = {f"{c}_source": F.when(known(F.col(c)).isNotNull(), "catalogue").when(F.col(f"_{c}").isNotNull(), "lookup") for c in columns}
    return both.select(*[filled.get(c, F.col(c)).alias(c) for c in table.columns], *[s.alias(n) for n, s in source.items()])


def money_complete(spark: SparkSession, folder: str, base_year: int = 2022, out_dir: str | None = None) -> DataFrame:
    """Films with budget, revenue and runtime completed and money restated in ``base_year`` prices.

    Written as the table ``film_money``; films that stay incomplete are listed in ``film_money_missing``.
    """
    films = read_table(spark, folder, "films").select("id", F.year("release_date").alias("release_year"), "budget", "revenue", "runtime")
    done = backfilled(films, read_table(spark, folder, "film_lookup"), "id", ["budget", "revenue", "runtime"])
    prices = read_table(spark, folder, "price_index").select(F.col("year").alias("release_year"), "cpi")
    base = prices.where(F.col("release_year") == base_year).select(F.col("cpi").alias("base"))
    factor = F.broadcast(prices.join(base, how="left").select("release_year", (F.col("base") / F.col("cpi")).alias("factor")))  # one row a year
    done = done.join(factor, "release_year", "left").select(
        "id", "release_year", "budget", "budget_source", "revenue", "revenue_source", "runtime",
        (F.col("budget") * F.col("factor")).alias("adj_budget"), (F.col("revenue") * F.col("factor")).alias("adj_revenue"))
    path = output_path(spark, "film_money", out_dir)
    write_table(done, path)
    written = spark.read.parquet(path)
    gaps = written.where("budget is null or revenue is null or runtime is null").select("id", "release_year", "budget", "revenue", "runtime")
    write_table(gaps, output_path(spark, "film_money_missing", out_dir))
    return written


def top_company_genres(spark: SparkSession, folder: str, companies: int = 10) -> DataFrame:
    """Films and revenue of the companies that earn most, by primary genre with minor genres folded into 'Other'."""
    genre = F.get(names_of("genres"), 0)
    films = read_table(spark, folder, "films").select(
        F.get(names_of("production_companies"), 0).alias("company"), "revenue",
        F.when(genre.isin(KEPT_GENRES), genre).otherwise("Other").alias("genre_group")).where("company is not null")
    top = films.groupBy("company").agg(F.sum("revenue").alias("total")).orderBy(F.desc("total"), "company").limit(companies)
    top = top.withColumn("company_rank", F.row_number().over(Window.orderBy(F.desc("total"), "company")))  # ten rows
    found = films.join(F.broadcast(top), "company").groupBy("company", "genre_group", "company_rank", "total").agg(
        F.count("*").alias("n_films"), F.sum("revenue").alias("revenue"))
    return found.select("company", "genre_group", "company_rank", "n_films", "revenue", F.try_divide("revenue", "total").alias("revenue_share"))


def genre_month_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean profit in millions by primary genre, with a column for each release month."""
    films = read_table(spark, folder, "films").where("release_date is not null and budget != 0 and revenue != 0")
    rows = films.select(F.get(names_of("genres"), 0).alias("primary_genre"), F.month("release_date").alias("month"),
                        ((F.col("revenue") - F.col("budget")) / 1e6).alias("profit"))
    rows = rows.where(F.col("primary_genre").isNotNull() & ~F.col("primary_genre").isin("Foreign", "Music", "TV Movie"))
    return rows.groupBy("primary_genre").agg(*[F.avg(F.when(F.col("month") == i + 1, F.col("profit"))).alias(m) for i, m in enumerate(MONTHS)])


MONEY_COMPLETE_SQL = """
WITH m AS (SELECT f.id, CAST(year(f.release_date) AS INTEGER) AS release_year, nullif(f.budget, 0) AS b, nullif(l.budget, 0) AS lb,
                  nullif(f.revenue, 0) AS r, nullif(l.revenue, 0) AS lr, coalesce(nullif(f.runtime, 0), nullif(l.runtime, 0)) AS runtime
           FROM films f LEFT JOIN film_lookup l USING (id)),
k AS (SELECT year AS release_year, (SELECT cpi FROM price_index WHERE year = 2022) / cpi AS factor FROM price_index)
SELECT id, release_year, coalesce(b, lb) AS budget, CASE WHEN b IS NOT NULL THEN 'catalogue' WHEN lb IS NOT NULL THEN 'lookup' END AS budget_source,
       coalesce(r, lr) AS revenue, CASE WHEN r IS NOT NULL THEN 'catalogue' WHEN lr IS NOT NULL THEN 'lookup' END AS revenue_source,
       runtime, coalesce(b, lb) * factor AS adj_budget, coalesce(r, lr) * factor AS adj_revenue
FROM m LEFT JOIN k USING (release_year)
"""

TOP_COMPANY_GENRES_SQL = """
WITH f AS (SELECT json_extract_string(production_companies, '$[0].name') AS company, revenue,
                  json_extract_string(genres, '$[0].name') AS g FROM films),
t AS (SELECT company, sum(revenue) AS total, row_number() OVER (ORDER BY sum(revenue) DESC, company) AS company_rank
      FROM f WHERE company IS NOT NULL GROUP BY 1 QUALIFY company_rank <= 10)
SELECT company, CASE WHEN g IN ('Action', 'Adventure', 'Comedy', 'Animation', 'Drama') THEN g ELSE 'Other' END AS genre_group,
       company_rank, count(*) AS n_films, CAST(sum(revenue) AS BIGINT) AS revenue, sum(revenue) / nullif(any_value(total), 0) AS revenue_share
FROM f JOIN t USING (company) GROUP BY 1, 2, 3
"""

GENRE_MONTH_PROFIT_SQL = """
SELECT primary_genre, """ + ", ".join(f"avg(p) FILTER (WHERE m = {i + 1}) AS {name}" for i, name in enumerate(MONTHS)) + """
FROM (SELECT json_extract_string(genres, '$[0].name') AS primary_genre, month(release_date) AS m, (revenue - budget) / 1e6 AS p
      FROM films WHERE release_date IS NOT NULL AND budget <> 0 AND revenue <> 0)
WHERE primary_genre NOT IN ('Foreign', 'Music', 'TV Movie') GROUP BY 1
"""
