"""JDBC reader and writer options (no database is contacted)."""

import pytest

from demandflow.sources.jdbc import jdbc_read_options, jdbc_write_options


def test_plain_query_is_passed_as_query():
    opts = jdbc_read_options("jdbc:x", query="SELECT 1")
    assert opts["query"] == "SELECT 1" and "dbtable" not in opts


def test_partitioned_query_becomes_a_split_derived_table():
    opts = jdbc_read_options("jdbc:x", query="SELECT * FROM f", partition_column="id",
                             lower_bound=0, upper_bound=100, num_partitions=4)
    assert opts["dbtable"] == "(SELECT * FROM f) demand_src"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("id", "0", "100", "4")


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:x", table="t", partition_column="id")


def test_writer_options():
    opts = jdbc_write_options("jdbc:x", "t", truncate=True, properties={"user": "u"})
    assert opts == {"url": "jdbc:x", "dbtable": "t", "batchsize": "10000", "truncate": "true", "user": "u"}
