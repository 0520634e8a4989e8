"""Run a named query and validate its result."""

from functools import partial

from pyspark.sql import SparkSession

from tallygrove.cli import named_queries
from tallygrove.statements import list_statement_names
from tests import brute_force
from tests.helpers import assert_matches_statement, stated, to_pandas


def verify(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate the query against its reference SQL, falling back to a brute-force check if it has none."""
    result_df = named_queries()[name](spark, data_dir)
    if name in list_statement_names():
        assert_matches_statement(result_df, data_dir, name)
    else:
        getattr(brute_force, name)(
            to_pandas(result_df.toArrow()), partial(stated, data_dir)
        )
