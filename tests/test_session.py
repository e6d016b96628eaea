"""The checkpoint folder is the one that the session names, and nothing else."""

import pytest

from tillcast.session import checkpoint_dir


class Unset:
    """A session without the setting."""

    class conf:
        @staticmethod
        def get(name, default=None):
            return default


def test_missing_folder_is_an_error_that_names_the_setting():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(Unset())


def test_configured_folder_is_used(spark):
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
