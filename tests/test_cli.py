"""The command line runs batch jobs and stops streaming jobs on a marker."""

import os
import subprocess
import sys

from data_folders import data_root

from msgflow.__main__ import batch_jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_lists_batch_jobs():
    names = set(batch_jobs())
    assert {"raw_parity_counts", "enrich_parity", "offset_ranges", "payload_validation", "late_records"} <= names


def _run(args, timeout=300):
    return subprocess.run([sys.executable, "-m", "msgflow", *args], cwd=ROOT, capture_output=True, text=True, timeout=timeout)


def test_batch_job_to_parquet(spark, scratch):
    data = f"{data_root()}/sf0.001"
    out = f"{scratch}/ranges"
    done = _run(["batch", "offset_ranges", "--data", data, "--out", out, "--master", "local[2]"])
    assert done.returncode == 0, done.stderr[-2000:]
    from msgflow.plans import batch

    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, batch.offset_ranges(spark, data).collect()))


def test_stream_job_stops_on_marker(spark, scratch):
    marker = f"{scratch}/stop"
    src = f"{scratch}/raw"
    spark.read.parquet(f"{data_root()}/sf0.001/raw_messages.parquet").write.parquet(src)
    open(marker, "w").close()
    done = _run(
        ["stream", "relay", "--source-path", src, "--sink-path", f"{scratch}/out", "--checkpoint", f"{scratch}/ck",
         "--marker", marker, "--master", "local[2]", "--trigger", "1 second"]
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.exists(marker)


def test_quarantine_stream_from_text_dump(spark, scratch):
    dump = f"{scratch}/dump"
    os.makedirs(dump)
    with open(f"{dump}/part-0.txt", "w") as f:
        f.write('{"message_id": 1}\nnot json\n{"message_id": "2"}\n')
    marker = f"{scratch}/stop"
    # The marker is made only once the first batch has run, so the run has output.
    script = (
        "import sys, threading, time, os\n"
        f"sys.argv = ['msgflow', 'stream', 'quarantine', '--source-path', {dump!r}, '--source-format', 'text',\n"
        f"            '--folder', {scratch + '/q'!r}, '--checkpoint', {scratch + '/ck'!r}, '--marker', {marker!r},\n"
        "            '--master', 'local[2]', '--trigger', '1 second']\n"
        "def later():\n"
        f"    while not os.path.exists({scratch + '/q/batch_id=0/_SUCCESS'!r}):\n"
        "        time.sleep(0.5)\n"
        f"    open({marker!r}, 'w').close()\n"
        "threading.Thread(target=later, daemon=True).start()\n"
        "from msgflow.__main__ import main\n"
        "main(sys.argv[1:])\n"
    )
    done = subprocess.run([sys.executable, "-c", script], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    statuses = sorted(r.status for r in spark.read.parquet(f"{scratch}/q").collect())
    assert statuses == ["bad_message_id", "not_json"]


def test_streams_need_somewhere_to_write(scratch):
    for job in ("enrich", "quarantine"):
        done = _run(["stream", job, "--source-path", f"{data_root()}/sf0.001", "--checkpoint", scratch, "--master", "local[1]"])
        assert done.returncode != 0 and "needs --" in done.stderr
