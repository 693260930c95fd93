"""Replies that run in a circle; the messages are made up for the test."""

from floorflow.llm.chat import root_paths


def test_circular_replies_have_no_path(spark):
    rows = [("a", 1, None), ("a", 2, 1), ("a", 3, 2), ("a", 10, 11), ("a", 11, 10), ("a", 12, 11), ("b", 1, 2), ("b", 2, 1), ("c", 1, 1), ("d", 5, 4)]
    found = {tuple(r) for r in root_paths(spark.createDataFrame(rows, "tree string, message long, parent long")).collect()}
    assert found == {("a", 3, 3, 0), ("a", 3, 2, 1), ("a", 3, 1, 2), ("d", 5, 5, 0)}
