"""Chart data preparation jobs: the spell heat map, the city growth chart, the district map,
the film scatter plot and the routine standings.

``*_SQL`` constants state the same results in plain SQL over the raw tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import cleaning, reshape
from quarry.sources import tables
from quarry.sources.tables import not_blank

BOOKS = tuple(range(1, 8))
BOOK_COLUMNS = tuple(f"book_{b}" for b in BOOKS)


def _tallies(spark, data_dir):
    return tables.read_table(spark, data_dir, "spell_tallies")


def unpivot_spell_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tallies(spark, data_dir)
    return reshape.unpivot_measures(t, ["tally_id", "spell_type", "house"], BOOK_COLUMNS, "book", "count",
                                    labels=BOOKS)


def spell_totals(tallies: DataFrame) -> DataFrame:
    """Totals per (house, spell_type, book) over rows with a house and a spell type."""
    clean = tallies.filter(not_blank("spell_type") & not_blank("house"))
    long = reshape.unpivot_measures(clean, ["house", "spell_type"], BOOK_COLUMNS, "book", "count", labels=BOOKS)
    return (long.groupBy("house", "spell_type", "book")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total")))


def nest_tallies_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = spell_totals(_tallies(spark, data_dir))
    return reshape.nest_by_key(totals, "house", ["book", "spell_type", "total"]).select(
        "house", F.transform("entries", lambda e: F.struct(
            e["spell_type"].alias("spell_type"), e["book"].alias("book"), e["total"].alias("total")))
        .alias("entries"))


def ordinal_index_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.ordinal_index(_tallies(spark, data_dir), "spell_type", "tally_id")


def bin_tallies_by_anchor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_spell_tallies(spark, data_dir).filter(not_blank("house"))
    return reshape.anchor_bins(long, "count", "house").select("tally_id", "book", "house", "count", "bin")


def spell_heatmap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, total by house/spell/book, bin per house and attach the spell's ordinal index."""
    tallies = _tallies(spark, data_dir)
    binned = reshape.anchor_bins(spell_totals(tallies), "total", "house")
    index = reshape.ordinal_index(tallies, "spell_type", "tally_id").select("spell_type", F.col("index").alias("spell_index"))
    return binned.join(index, "spell_type", "left").select(
        "house", "spell_type", "spell_index", "book", "total", "bin")


def _cities(spark, data_dir):
    return tables.read_table(spark, data_dir, "city_growth")


def explode_growth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.explode_periods(_cities(spark, data_dir), "city_id", "growth")


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.growth_rates(_cities(spark, data_dir), "city_id", "population_2012", "growth")


def _city_totals(cities: DataFrame) -> DataFrame:
    totals = reshape.total_with_deltas(cities.select("city_id", "city", "population_2012", "growth"),
                                       "population_2012", "growth").select("city_id", "city", "total")
    return reshape.global_rank(totals, [F.col("total").desc_nulls_last(), F.col("city_id")], "rank")


def city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _city_totals(_cities(spark, data_dir))


def city_growth_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = _cities(spark, data_dir)
    rates = reshape.growth_rates(cities, "city_id", "population_2012", "growth")
    totals = _city_totals(cities)
    return rates.join(totals, "city_id").select(
        "city_id", "city", "year", "growth_rate", C.percent_label("growth_rate").alias("rate_label"),
        "total", C.thousands_label("total").alias("total_label"), "rank")


def _districts(spark, data_dir):
    return tables.read_table(spark, data_dir, "district_stats")


DETAIL_COLUMNS = ("qualified_professionals", "high_school", "middle_school_or_lower")


def drop_blank_district_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_blank_keys(_districts(spark, data_dir), "district_id").select("line_no", "district_id")


def _enrich(districts: DataFrame) -> DataFrame:
    kept = cleaning.drop_blank_keys(districts, "district_id")
    return cleaning.first_and_last_by(kept, "district_id", "line_no", ["percent_educated"], DETAIL_COLUMNS)


def enrich_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(_districts(spark, data_dir))


def bin_education_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _districts(spark, data_dir).select("line_no", "percent_educated")
    return cleaning.bin_by_thresholds(d, "percent_educated")


def district_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = cleaning.bin_by_thresholds(_enrich(_districts(spark, data_dir)), "percent_educated")
    return enriched.select("district_id", "percent_educated", "bin", "lower", "upper", *DETAIL_COLUMNS)


def scatter_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.scatter_scales(tables.films(spark, data_dir))


def apparatus_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.standings(tables.routine_scores(spark, data_dir))


_BOOKS_LONG = " UNION ALL ".join(
    f"SELECT tally_id, spell_type, house, {b} AS book, book_{b} AS count FROM spell_tallies" for b in BOOKS)

UNPIVOT_SPELL_TALLIES_SQL = f"SELECT tally_id, spell_type, house, CAST(book AS INTEGER) AS book, count FROM ({_BOOKS_LONG})"

_TOTALS = f"""
SELECT house, spell_type, CAST(book AS INTEGER) AS book, CAST(coalesce(sum(count), 0) AS BIGINT) AS total
FROM ({_BOOKS_LONG}) WHERE spell_type IS NOT NULL AND spell_type <> '' AND house IS NOT NULL AND house <> ''
GROUP BY 1, 2, 3
"""

NEST_TALLIES_BY_HOUSE_SQL = f"""
SELECT house, list({{'spell_type': spell_type, 'book': book, 'total': total}} ORDER BY book, spell_type) AS entries
FROM ({_TOTALS}) GROUP BY house
"""

ORDINAL_INDEX_SPELLS_SQL = """
SELECT spell_type, first_tally_id,
       CAST(row_number() OVER (ORDER BY first_tally_id, spell_type) - 1 AS INTEGER) AS index
FROM (SELECT spell_type, min(tally_id) AS first_tally_id FROM spell_tallies
      WHERE spell_type IS NOT NULL AND spell_type <> '' GROUP BY spell_type)
"""


def _cuts_sql(mx: str) -> str:
    v = f"list_sort([0.0, 8.0, CAST({mx} AS DOUBLE)])"
    parts = []
    for k in range(1, 9):
        h = f"(2.0 * ({k}.0 / 9.0))"
        i = f"CAST(floor({h}) AS INTEGER)"
        parts.append(f"({v}[{i} + 1] + ({v}[least({i} + 2, 3)] - {v}[{i} + 1]) * ({h} - {i}))")
    return "[" + ", ".join(parts) + "]"


def _bin_sql(value: str, mx: str) -> str:
    return (f"CASE WHEN {value} IS NOT NULL THEN "
            f"CAST(len(list_filter({_cuts_sql(mx)}, lambda t: t <= {value})) AS INTEGER) END")


BIN_TALLIES_BY_ANCHOR_QUANTILES_SQL = f"""
WITH l AS (SELECT * FROM ({UNPIVOT_SPELL_TALLIES_SQL}) WHERE house IS NOT NULL AND house <> ''),
m AS (SELECT house, max(count) AS mx FROM l GROUP BY house)
SELECT tally_id, book, house, count, {_bin_sql('count', 'mx')} AS bin FROM l JOIN m USING (house)
"""

SPELL_HEATMAP_DATA_SQL = f"""
WITH t AS ({_TOTALS}), m AS (SELECT house, max(total) AS mx FROM t GROUP BY house),
o AS ({ORDINAL_INDEX_SPELLS_SQL})
SELECT house, spell_type, o.index AS spell_index, book, total, {_bin_sql('total', 'mx')} AS bin
FROM t JOIN m USING (house) LEFT JOIN o USING (spell_type)
"""

_YEARS = """
SELECT city_id, population_2012, CAST(substr(e.key, 6) AS INTEGER) AS year, e.value AS delta
FROM (SELECT city_id, population_2012, unnest(map_entries(growth)) AS e FROM city_growth)
WHERE regexp_full_match(e.key, 'year_[0-9]+')
"""

EXPLODE_GROWTH_YEARS_SQL = f"SELECT city_id, year, delta FROM ({_YEARS})"

GROWTH_RATES_SQL = f"""
WITH y AS ({_YEARS}),
l AS (SELECT *, population_2012 + coalesce(sum(coalesce(delta, 0)) OVER (PARTITION BY city_id ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous_level FROM y)
SELECT city_id, year, delta, CAST(previous_level AS BIGINT) AS previous_level,
       CASE WHEN previous_level <> 0 THEN delta / previous_level END AS growth_rate FROM l
"""

CITY_TOTALS_SQL = """
WITH t AS (SELECT city_id, city, population_2012 + coalesce(list_sum(list_filter(map_values(growth), lambda x: x IS NOT NULL)), 0) AS total
           FROM city_growth)
SELECT city_id, city, CAST(total AS BIGINT) AS total,
       row_number() OVER (ORDER BY total DESC NULLS LAST, city_id) AS rank FROM t
"""

CITY_GROWTH_CHART_DATA_SQL = f"""
SELECT g.city_id, t.city, g.year, g.growth_rate,
       CASE WHEN g.growth_rate IS NOT NULL THEN printf('%.2f%%', round(g.growth_rate * 100, 2)) END AS rate_label,
       t.total, CASE WHEN t.total IS NOT NULL THEN format('{{:,}}', t.total) END AS total_label, t.rank
FROM ({GROWTH_RATES_SQL}) g JOIN ({CITY_TOTALS_SQL}) t USING (city_id)
"""

DROP_BLANK_DISTRICT_IDS_SQL = "SELECT line_no, district_id FROM district_stats WHERE district_id <> ''"

ENRICH_DISTRICTS_SQL = """
SELECT district_id,
       arg_max_null(percent_educated, line_no) AS percent_educated,
       arg_min_null(qualified_professionals, line_no) AS qualified_professionals,
       arg_min_null(high_school, line_no) AS high_school,
       arg_min_null(middle_school_or_lower, line_no) AS middle_school_or_lower
FROM district_stats WHERE district_id <> '' GROUP BY district_id
"""

_RATE_BIN = "CASE WHEN percent_educated IS NOT NULL THEN CAST(least(greatest(floor(percent_educated / 10), 0), 9) AS INTEGER) END"

BIN_EDUCATION_RATES_SQL = f"""
SELECT line_no, percent_educated, bin, CAST(bin * 10 AS DOUBLE) AS lower, CAST(bin * 10 + 10 AS DOUBLE) AS upper
FROM (SELECT line_no, percent_educated, {_RATE_BIN} AS bin FROM district_stats)
"""

DISTRICT_MAP_DATA_SQL = f"""
SELECT district_id, percent_educated, bin, CAST(bin * 10 AS DOUBLE) AS lower, CAST(bin * 10 + 10 AS DOUBLE) AS upper,
       qualified_professionals, high_school, middle_school_or_lower
FROM (SELECT *, {_RATE_BIN} AS bin FROM ({ENRICH_DISTRICTS_SQL}))
"""

SCATTER_SCALES_SQL = """
WITH f AS (SELECT DISTINCT ON (film_id) * FROM films WHERE score IS NOT NULL AND popularity IS NOT NULL ORDER BY film_id),
d AS (SELECT max(score) AS s, max(vote_count) AS v, min(popularity) AS p0, max(popularity) AS p1 FROM f)
SELECT film_id,
       CASE WHEN s = 0 THEN 80.0 ELSE 80 + 620 * (score / s) END AS x,
       CASE WHEN v = 0 THEN 570.0 ELSE 570 - 550 * (vote_count / v) END AS y_linear,
       CASE WHEN v = 0 THEN 570.0 ELSE 570 - 550 * sqrt(vote_count / v) END AS y_sqrt,
       CASE WHEN v <= 0.1 THEN 570.0 ELSE 570 - 550 * ((ln(least(greatest(vote_count, 0.1), v)) - ln(0.1)) / (ln(v) - ln(0.1))) END AS y_log,
       CASE WHEN p1 = p0 THEN 30.0 ELSE 30 + 50 * ((popularity - p0) / (p1 - p0)) END AS size
FROM f, d
"""

APPARATUS_STANDINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (score_id) * FROM routine_scores WHERE total_score IS NOT NULL ORDER BY score_id),
o AS (SELECT meet_id, athlete_id, round(sum(total_score), 3) AS overall_total FROM r GROUP BY 1, 2),
orank AS (SELECT *, CAST(rank() OVER (PARTITION BY meet_id ORDER BY overall_total DESC) AS INTEGER) AS overall_rank FROM o)
SELECT score_id, r.meet_id, r.athlete_id, apparatus, total_score,
       CAST(rank() OVER (PARTITION BY r.meet_id, apparatus ORDER BY round(total_score, 3) DESC) AS INTEGER) AS rank,
       overall_total, overall_rank
FROM r JOIN orank USING (meet_id, athlete_id)
"""
