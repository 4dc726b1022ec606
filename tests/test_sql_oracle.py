"""Spark jobs against independent DuckDB statements of the same result."""

import pytest

from conftest import assert_rows_close, duck
from gridlake.plans import climate, daily, hierarchy, quality, select

CASES = [
    (climate.harmonise_climate, climate.HARMONISE_CLIMATE_SQL),
    (climate.harmonise_population, climate.HARMONISE_POPULATION_SQL),
    (select.period_select, select.PERIOD_SELECT_SQL),
    (select.ordered_preview, select.ORDERED_PREVIEW_SQL),
    (select.bbox_select, select.BBOX_SELECT_SQL),
    (select.coord_match, select.COORD_MATCH_SQL),
    (select.temporal_stats, select.TEMPORAL_STATS_SQL),
    (select.seasonal_mean, select.SEASONAL_MEAN_SQL),
    (select.request_subset, select.REQUEST_SUBSET_SQL),
    (select.nearest_time, select.NEAREST_TIME_SQL),
    (select.merge_variable_grids, select.MERGE_VARIABLE_GRIDS_SQL),
    (quality.monthly_key_audit, quality.MONTHLY_KEY_AUDIT_SQL),
    (quality.month_start_check, quality.MONTH_START_CHECK_SQL),
    (quality.missing_profile, quality.MISSING_PROFILE_SQL),
    (hierarchy.region_select, hierarchy.REGION_SELECT_SQL),
    (hierarchy.region_tree, hierarchy.REGION_TREE_SQL),
    (hierarchy.region_leaves, hierarchy.REGION_LEAVES_SQL),
    (hierarchy.region_subtree, hierarchy.REGION_SUBTREE_SQL),
    (hierarchy.region_bounds, hierarchy.REGION_BOUNDS_SQL),
    (daily.daily_precip_from_accumulated, daily.DAILY_PRECIP_SQL),
    (daily.hourly_precip_amounts, daily.HOURLY_AMOUNTS_SQL),
    (quality.preliminary_accuracy, quality.PRELIMINARY_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    got = [tuple(r) for r in job(spark, sf01).collect()]
    want = duck(sf01, sql)
    assert_rows_close(got, want)
