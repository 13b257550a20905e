import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpusmeter.plans.history import incremental_profile, merge_profile_runs, merged_runs, read_profile_table
from corpusmeter.plans.profile import SizeGateError, run_profiling_job
from corpusmeter.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profile_merge_run_by_run_equals_one_pass(spark, sf001, work_dir):
    downloads = read_table(spark, sf001, "downloads")
    runs = sorted(r.run_id for r in downloads.select("run_id").distinct().collect())
    middle = runs[len(runs) // 2]
    first = merge_profile_runs(downloads, work_dir, up_to_run=middle)
    assert first and max(first) <= middle
    rest = merge_profile_runs(downloads, work_dir)
    assert min(rest) > middle
    assert merged_runs(spark, work_dir) == sorted(first + rest)
    table = read_profile_table(spark, work_dir)
    assert _rows(table) == _rows(incremental_profile(downloads).select(*table.columns))
    before = _rows(table)
    assert merge_profile_runs(downloads, work_dir) == []
    assert _rows(read_profile_table(spark, work_dir)) == before


def test_profiling_job_gate_and_ordered_outputs(spark, sf001, work_dir):
    downloads = read_table(spark, sf001, "downloads")
    run_steps = read_table(spark, sf001, "run_steps")
    with pytest.raises(SizeGateError):
        run_profiling_job(spark, downloads, run_steps, os.path.join(work_dir, "fail"))
    assert not os.path.exists(os.path.join(work_dir, "fail"))
    out = run_profiling_job(spark, downloads, run_steps, os.path.join(work_dir, "ok"), min_bytes=1)
    hashes = pq.read_table(glob.glob(os.path.join(out["hashes"], "part-*.parquet"))[0])
    data = pq.read_table(glob.glob(os.path.join(out["data"], "part-*.parquet"))[0])
    assert hashes.column_names == ["sha256_hexdigest"]
    assert data.column_names == ["file_name", "file_size", "word_count", "unique_word", "today_date"]
    names = data.column("file_name").to_pylist()
    nums = spark.createDataFrame([(n,) for n in names], "n string").select(
        F.regexp_extract("n", "([0-9]+)", 1).try_cast("int").alias("k")
    ).collect()
    keys = [(r.k is not None, r.k or 0, n) for r, n in zip(nums, names)]
    assert keys == sorted(keys)
    assert hashes.num_rows == data.num_rows == len(set(names))


def test_history_merge_run_by_run_equals_one_pass(spark, sf001, work_dir):
    from corpusmeter.plans.history import merge_history_runs, profile_history, read_history_table

    downloads = read_table(spark, sf001, "downloads")
    runs = sorted(r.run_id for r in downloads.select("run_id").distinct().collect())
    merge_history_runs(downloads, work_dir, up_to_run=runs[len(runs) // 2])
    merge_history_runs(downloads, work_dir)
    table = read_history_table(spark, work_dir)
    assert _rows(table) == _rows(profile_history(downloads).select(*table.columns))
    before = _rows(table)
    assert merge_history_runs(downloads, work_dir) == []
    assert _rows(read_history_table(spark, work_dir)) == before


def test_an_older_run_may_arrive_late_and_a_merge_be_repeated(spark, sf001, work_dir):
    from corpusmeter.plans.history import merge_history_runs, profile_history, read_history_table
    from corpusmeter.sources.tables import read_table

    downloads = read_table(spark, sf001, "downloads")
    runs = sorted(r.run_id for r in downloads.select("run_id").distinct().collect())
    merge_history_runs(downloads.where(downloads.run_id != runs[3]), work_dir)
    assert merge_history_runs(downloads, work_dir) == [runs[3]]
    # A job that stops before it notes its runs merges them again.
    spark.createDataFrame([(r,) for r in runs[:-5]], "run_id long").write.mode("overwrite").parquet(f"{work_dir}/_merged_runs")
    merge_history_runs(downloads, work_dir)
    want = sorted(map(tuple, profile_history(downloads).collect()), key=str)
    assert sorted(map(tuple, read_history_table(spark, work_dir).collect()), key=str) == want
