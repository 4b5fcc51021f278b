import pytest

from quarry.operators import corpus
from quarry.plans import corpus as plan
from tests.conftest import assert_same, data_root, sf_dir


@pytest.mark.parametrize("job,sql", [(plan.bigram_ratio_top, plan.BIGRAM_RATIO_TOP_SQL),
                                     (plan.load_film_catalog, plan.LOAD_FILM_CATALOG_SQL),
                                     (plan.films_csv_round_trip, plan.FILMS_CSV_ROUND_TRIP_SQL)],
                         ids=["bigram_ratio_top", "load_film_catalog", "films_csv_round_trip"])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def test_ratio_of_sums(spark):
    df = spark.createDataFrame([("a b", 1, 300, 12), ("a b", 2, 900, 18), ("a b", 3, 299, 50)],
                               "bigram string, year int, occurrences long, books long")
    assert corpus.bigram_ratio_top(df).first().occur_per_book == 40.0


def test_catalog_load_replaces(spark, tmp_path):
    d = sf_dir("0.001")
    first = sorted(plan.load_film_catalog(spark, d, out=str(tmp_path)).collect())
    again = sorted(plan.load_film_catalog(spark, d, out=str(tmp_path)).collect())
    assert first == again
    assert spark.table("films").count() == first[1].rows_kept
    assert spark.table("film_cast").count() == first[0].rows_kept
