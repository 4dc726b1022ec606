"""Inputs that must stop a job instead of giving a partial result."""

import pytest
from pyspark.errors import PySparkException

from gridlake.operators.regions import load_regions
from gridlake.plans.climate import harmonise_climate
from gridlake.sources.tables import SCHEMAS

SQUARE = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]]


def test_missing_and_empty_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="land_monthly"):
        harmonise_climate(spark, str(tmp_path))
    spark.createDataFrame([], SCHEMAS["land_monthly"]).write.parquet(f"{tmp_path}/land_monthly.parquet")
    with pytest.raises(ValueError, match="empty"):
        harmonise_climate(spark, str(tmp_path))


@pytest.mark.parametrize("rows, message", [
    ([("A", SQUARE), ("A", SQUARE)], "repeated NUTS_ID A"),
    ([("A", SQUARE), (None, SQUARE)], "null NUTS_ID"),
    ([("A", None)], "null or empty geometry for A"),
    ([("A", [])], "null or empty geometry for A"),
])
def test_bad_regions(spark, rows, message):
    schema = SCHEMAS["nuts_regions"]
    values = [{"NUTS_ID": name, "LEVL_CODE": 0, "CNTR_CODE": "A", "NAME_LATN": "A", "geometry": shape} for name, shape in rows]
    regions = spark.createDataFrame([tuple(v.get(f) for f in schema.fieldNames()) for v in values], schema)
    with pytest.raises(PySparkException, match=message):
        load_regions(regions).select("NUTS_ID").collect()
