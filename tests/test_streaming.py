"""Streams cut into several batches and stopped between them end with the
same table as the batch job over the whole source, very late rows included."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from telegrid.plans import feature_jobs
from telegrid.plans.features import to_output
from telegrid.sources.telemetry import TIME_COLUMN
from telegrid.streaming import buckets
from telegrid.streaming.buckets import current_buckets, current_frame, run_to_end, start_bucket_stream

from .compare import assert_same_rows

BATCH = {
    "saaf": feature_jobs.angle_means_15min,
    "dmop": feature_jobs.command_group_counts_15min,
    "evtf": feature_jobs.event_keyword_counts_15min,
    "ftl": feature_jobs.pointing_start_counts_15min,
    "ltdata": feature_jobs.context_asof_15min,
    "power": feature_jobs.power_target_15min,
}


@pytest.mark.parametrize("name", sorted(BATCH))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stream_with_restart_equals_batch(spark, request, folder, scratch_dir, name):
    odd_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
    # The first file holds a row 60 days after all others: they arrive late.
    time = table.column_names.index(TIME_COLUMN[name])
    ahead = table.slice(0, 1)
    ahead = ahead.set_column(time, table.column_names[time], pa.array([pc.max(table[time]).as_py() + 60 * 86_400_000]))
    table = pa.concat_tables([ahead.cast(table.schema), table])
    pq.write_table(table, os.path.join(scratch_dir, f"{name}.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    folder = os.path.join(scratch_dir, "state")

    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(landing, f"part-{i}.parquet"))
    run_to_end(start_bucket_stream(spark, name, landing, folder, max_files_per_trigger=1))
    # Stopped; more files arrive; the job restarts from its saved progress.
    for i in (2, 3):
        pq.write_table(parts[i], os.path.join(landing, f"part-{i}.parquet"))
    run_to_end(start_bucket_stream(spark, name, landing, folder, max_files_per_trigger=1))
    run_to_end(start_bucket_stream(spark, name, landing, folder, max_files_per_trigger=1))

    got = to_output(current_frame(spark, name, folder))
    expected = BATCH[name](spark, scratch_dir).toPandas()
    assert_same_rows(got, expected, key=["craft_id", "bucket_start"])


@pytest.mark.parametrize("name", ["dmop", "ltdata", "power"])
def test_history_is_folded_and_survives_a_stop_while_folding(spark, sf001, scratch_dir, monkeypatch, name):
    table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
    pq.write_table(table, os.path.join(scratch_dir, f"{name}.parquet"))
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)
    size = table.num_rows // 10 + 1
    start = lambda: run_to_end(start_bucket_stream(spark, name, landing, state, max_files_per_trigger=1, fold_every=3))
    files = []
    for i in range(10):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        if i == 5:
            # The job stops after the snapshot is written and before its mark.
            with monkeypatch.context() as m:
                m.setattr(buckets, "mark_snapshot", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    start()
            before = current_buckets(spark, name, state).count()
        start()
        files.append(len({os.path.dirname(f) for f in current_buckets(spark, name, state).inputFiles()}))
    # At most one snapshot and the two batches after it are read.
    assert files == [1, 2, 1, 2, 3, 1, 2, 3, 1, 2] and before > 0
    assert_same_rows(to_output(current_frame(spark, name, state)), BATCH[name](spark, scratch_dir).toPandas(), key=["craft_id", "bucket_start"])
