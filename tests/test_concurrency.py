from threading import Barrier

import pytest

from starsift.operators.concurrency import run_concurrently


def test_runs_actions_concurrently_and_preserves_result_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def count_rows(n_rows: int) -> int:
        start_barrier.wait()
        return spark.range(n_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_raises_failure_after_other_actions_complete(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: spark.range(3).write.parquet(f"{tmp_path}/out"),
        )
    assert (tmp_path / "out" / "_SUCCESS").exists()
