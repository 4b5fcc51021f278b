import pytest
from pyspark.sql import Row

from quarry.functions import columns as C
from quarry.ml.prep import fold_column
from quarry.operators import cleaning, reshape
from quarry.plans import charts, records
from tests.conftest import assert_same, data_root, sf_dir

CASES = [(getattr(m, n), getattr(m, n.upper() + "_SQL")) for m, names in [
    (charts, ["unpivot_spell_tallies", "nest_tallies_by_house", "ordinal_index_spells",
              "bin_tallies_by_anchor_quantiles", "spell_heatmap_data", "explode_growth_years",
              "growth_rates", "city_totals", "city_growth_chart_data", "drop_blank_district_ids",
              "enrich_districts", "bin_education_rates", "district_map_data", "scatter_scales",
              "apparatus_standings"]),
    (records, ["recode_gender", "fill_missing_categories", "replace_age_band", "flag_large_purchase",
               "parse_purchase_amounts", "clean_purchases", "validate_signups"]),
] for n in names]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def test_anchor_cuts(spark):
    row = spark.range(1).select(C.anchor_quantile_cuts(C.F.lit(105)).alias("c")).first()
    assert [round(v, 3) for v in row.c] == [1.778, 3.556, 5.333, 7.111, 18.778, 40.333, 61.889, 83.444]


def test_rate_bins(spark):
    df = spark.createDataFrame([(1, 9.9), (2, 10.0), (3, 90.0), (4, 120.0), (5, None)], "id int, r double")
    got = {r.id: (r.bin, r.lower, r.upper) for r in cleaning.bin_by_thresholds(df, "r").collect()}
    assert got == {1: (0, 0.0, 10.0), 2: (1, 10.0, 20.0), 3: (9, 90.0, 100.0), 4: (9, 90.0, 100.0),
                   5: (None, None, None)}


def test_threshold_flag(spark):
    df = spark.createDataFrame([("1000",), ("1001",), ("x",), (None,), (" 1000.5 ",), ("1,012",)], "p string")
    got = [r.h for r in df.select(C.above_threshold("p", 1000).alias("h")).collect()]
    assert got == [0, 1, None, None, 1, None]


def test_password_codes(spark):
    # Passwords made up for the test.
    df = spark.createDataFrame([("abc",), ("abcdefg1",), ("Abcdefg1",), ("Ébcdefg1",)], "p string")
    got = [r.c for r in df.select(C.password_rule_codes("p").alias("c")).collect()]
    assert got == [[1, 2, 3], [2], [], [2]]


def test_growth_small(spark):
    df = spark.createDataFrame([Row(city_id=1, population_2012=100, growth={"year_2014": -11, "year_2013": 10, "x": 5})])
    got = reshape.growth_rates(df, "city_id", "population_2012", "growth").orderBy("year").collect()
    assert [(r.year, r.previous_level, round(r.growth_rate, 9)) for r in got] == [(2013, 100, 0.1), (2014, 110, -0.1)]
    total = reshape.total_with_deltas(df, "population_2012", "growth").first().total
    assert total == 104


def test_unescape(spark):
    df = spark.createDataFrame([("Caf\\u00e9 \\ud83d\\ude00 a\\b \\u00",), (None,), ("plain",)], "t string")
    got = [r.u for r in df.select(C.unescape_u4("t").alias("u")).collect()]
    assert got == ["Café \U0001F600 a\\b \\u00", None, "plain"]


def test_half_a_surrogate_pair_stays_text(spark):
    texts = ["\\ud83d", "a\\udE00\\u00e9", "\\ud83d\\ud83d\\ude00", "\\ud83d x \\ude00"]
    got = [r.u for r in spark.createDataFrame([(t,) for t in texts], "t string").select(C.unescape_u4("t").alias("u")).collect()]
    assert got == ["\\ud83d", "a\\udE00é", "\\ud83d\U0001F600", "\\ud83d x \\ude00"]


def test_folds_share_every_stratum_evenly(spark):
    df = spark.range(103).selectExpr("id", "cast(id % 10 = 0 as int) AS label")
    sizes = fold_column(df, "id", 5, strata=["label"]).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        of = [r["count"] for r in sizes if r.label == label]
        assert len(of) == 5 and max(of) - min(of) <= 1


def test_standings_ties(spark):
    rows = [Row(score_id=i, meet_id=1, athlete_id=i, apparatus="a", total_score=t)
            for i, t in enumerate([9.0, 8.0, 8.0, 8.0, 7.0])]
    got = sorted((r.score_id, r.rank) for r in reshape.standings(spark.createDataFrame(rows)).collect())
    assert [g[1] for g in got] == [1, 2, 2, 2, 5]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_large_houses_are_spread_over_tasks(spark, monkeypatch, where):
    monkeypatch.setattr(reshape, "KEY_ROWS", 5)
    d = f"{data_root()}/{where}"
    assert_same(charts.bin_tallies_by_anchor_quantiles(spark, d), charts.BIN_TALLIES_BY_ANCHOR_QUANTILES_SQL, d)
