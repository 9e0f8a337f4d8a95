"""Steps that run at the same time."""

import threading

import pytest

from tenderlake.plans.context import together


def test_steps_run_at_the_same_time_and_errors_come_out(spark):
    meeting = threading.Barrier(3, timeout=30)
    together(spark, *[meeting.wait] * 3)
    done = []
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: done.append(1))
    assert done == [1]
