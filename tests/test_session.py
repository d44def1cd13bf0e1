"""The shared folder stays the same however often it is asked for."""

from tillsight.session import shared_dir


def test_shared_dir_does_not_nest(spark):
    first = shared_dir(spark)
    assert {shared_dir(spark) for _ in range(120)} == {first}
