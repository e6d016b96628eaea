"""Every job that has a ``*_SQL`` statement beside it must match DuckDB on the test tables."""

import importlib
import pkgutil

import pytest

import tillcast.plans
import tillcast.streaming
from tests.oracle import assert_same, duck_frame, spark_frame


def _pairs():
    found = []
    modules = [f"tillcast.plans.{i.name}" for i in pkgutil.iter_modules(tillcast.plans.__path__)]
    modules += [f"tillcast.streaming.{i.name}" for i in pkgutil.iter_modules(tillcast.streaming.__path__)]
    for name in modules:
        mod = importlib.import_module(name)
        info = type("info", (), {"name": name.rsplit(".", 1)[1]})
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return found


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    import os
    root = os.path.join(data_root, scale)
    assert_same(spark_frame(job(spark, root)), duck_frame(sql, root))
