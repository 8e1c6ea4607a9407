"""Temperatures and groups here are made up for the tests."""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflux.operators.quantiles import exact_quantiles
from thermoflux.plans.ingest import env_unit_decisions

POINTS = (0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0)


def test_quantiles_equal_those_of_the_sorted_values(spark):
    draw = random.Random(2)
    values = {"one": [4.5], "two": [1.0, 2.0], None: [7.0, 7.0, 8.0], "large": [round(draw.gauss(0, 1), 2) for _ in range(4000)], "empty": []}
    rows = [(group, x) for group, own in values.items() for x in [*own, None]]
    found = {x.g: x.quantiles for x in exact_quantiles(spark.createDataFrame(rows, "g string, x double").repartition(5), "g", "x", POINTS).collect()}
    assert found == {group: pytest.approx(np.quantile(own, POINTS).tolist(), abs=1e-12) for group, own in values.items() if own}


def test_unit_decision_is_that_of_the_median(spark):
    draw = random.Random(3)
    rows = [(str(k), draw.choice([20.0, 49.0, 50.0, 50.5, 51.0, 70.0])) for k in range(300) for _ in range(draw.randrange(1, 7))] + [("none", None)]
    temps = spark.createDataFrame(rows, "user_id string, temp double")
    median = temps.groupBy("user_id").agg(F.median("temp").alias("m")).select("user_id", F.coalesce(F.col("m") > 50, F.lit(False)).alias("expected"))
    assert env_unit_decisions(temps).join(median, "user_id").where("fahrenheit != expected").count() == 0
