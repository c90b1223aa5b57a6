"""Only one run holds a lease."""

import pytest

from martkit.sources.lease import AlreadyRunning, lease


def test_one_run_at_a_time(spark, tmp_path):
    folder = str(tmp_path / "lease")
    with lease(spark, folder, 60):
        with pytest.raises(AlreadyRunning), lease(spark, folder, 60):
            pytest.fail("two runs at once")
    with pytest.raises(ZeroDivisionError), lease(spark, folder, 60):
        1 / 0
    with lease(spark, folder, -1):  # expired at once, as if its owner had died
        with lease(spark, folder, 60):
            pass
