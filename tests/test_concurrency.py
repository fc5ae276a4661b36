"""Tests for concurrent job execution."""

import time

import pytest

from hearthline.concurrency import computed_once, map_concurrently


def test_shared_property_is_computed_once_and_result_order_is_preserved(spark):
    class SharedResource:
        computations = 0

        @computed_once
        def shared(self):
            self.computations += 1
            time.sleep(0.1)
            return 100

    resource = SharedResource()
    assert map_concurrently(spark, lambda n: resource.shared + n, range(9)) == list(
        range(100, 109)
    )
    assert resource.computations == 1


def test_failure_propagates_and_cancels_pending_tasks(spark):
    started = []

    def run_task(number):
        started.append(number)
        time.sleep(0.2)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_task, range(100))
    assert len(started) < 100
