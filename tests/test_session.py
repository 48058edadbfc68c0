"""Session settings that reading the inputs brings along."""

from __future__ import annotations

from merchwatch.session import METHOD_LIMIT
from merchwatch.sources.readers import read_inputs


def test_code_for_wide_rows_is_compiled_unless_the_session_says_otherwise(spark, small_dir):
    name, limit = METHOD_LIMIT
    spark.conf.unset(name)
    read_inputs(spark, small_dir)
    assert spark.conf.get(name) == limit
    spark.conf.set(name, "60000")
    try:
        read_inputs(spark, small_dir)
        assert spark.conf.get(name) == "60000"
    finally:
        spark.conf.unset(name)
