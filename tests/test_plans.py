"""Plan shape: pushed filters, broadcast of the small side, no Python in the hot path."""

from pyspark.sql import functions as F

from tripflow.operators.landing import loaded_lines
from tripflow.plans import marts
from tripflow.sources import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_filters_to_the_scan(spark, sf001):
    text = plan_text(marts.region_week_stats_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(week_number), IsNotNull(year), EqualTo(region,Valmora)" in text


def test_enriched_weekly_broadcasts_the_dimension(spark, sf001):
    df = marts.weekly_stats_enriched(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_choosing_the_lines_to_load_reads_none_of_them(spark, sf001):
    lines = read_table(spark, sf001, "trip_lines").where(F.raise_error(F.lit("a line was read")).isNull())
    assert "line_no" in loaded_lines(read_table(spark, sf001, "landing_files"), lines).columns
