"""Jobs that combine sales with the merged catalog, against SQL over the same catalog."""

import os

import pytest
from tillcast.plans import requests


def test_requests_are_written(spark, sf_small, tmp_path):
    assert requests.run(spark, sf_small, str(tmp_path)) == spark.read.parquet(f"{sf_small}/forecast_requests.parquet").count()
