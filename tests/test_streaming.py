"""Streams fed in pieces, stopped and resumed, end equal to the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from stayframe import jobs, spec
from stayframe.streaming import jobs as stream


def _split(table_path: str, folder: str, pieces: int, order: str | None = None) -> list[str]:
    """Write the table as `pieces` files (optionally in another row order)."""
    table = pq.read_table(table_path)
    if order:
        table = table.sort_by([(order, "descending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str, take: slice) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in paths[take]:
        os.link(path, os.path.join(folder, os.path.basename(path)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lab_stream_resumes_without_loss_or_doubles(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    pieces = _split(os.path.join(source, "lab.parquet"), os.path.join(scratch_dir, "pieces"), 5)
    arriving = os.path.join(scratch_dir, "arriving")
    out = os.path.join(scratch_dir, "out")
    _stage(pieces, arriving, slice(0, 2))
    first = stream.lab_events_stream(spark, source, out, source_path=arriving)
    _stage(pieces, arriving, slice(2, 5))
    second = stream.lab_events_stream(spark, source, out, source_path=arriving)
    assert first.count() < second.count()
    assert _rows(second) == _rows(jobs.lab_events(spark, source))


def test_feature_stream_with_late_rows(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    # Charting arrives in entry order, so rows entered late come in later files.
    nurse = _split(os.path.join(source, "nursecharting.parquet"),
                   os.path.join(scratch_dir, "nurse_pieces"), 4, order=None)
    lab = _split(os.path.join(source, "lab.parquet"), os.path.join(scratch_dir, "lab_pieces"),
                 2, order="labresultoffset")
    nurse_in, lab_in = os.path.join(scratch_dir, "nurse_in"), os.path.join(scratch_dir, "lab_in")
    root = os.path.join(scratch_dir, "features")
    patient = os.path.join(source, "patient.parquet")
    _stage(nurse, nurse_in, slice(0, 2))
    _stage(lab, lab_in, slice(0, 1))
    partial = stream.run_feature_stream(spark, patient, lab_in, nurse_in, root, buckets=4,
                                        max_files_per_trigger=1)
    partial_rows = _rows(partial)
    _stage(nurse, nurse_in, slice(2, 4))
    _stage(lab, lab_in, slice(1, 2))
    final = stream.run_feature_stream(spark, patient, lab_in, nurse_in, root, buckets=4,
                                      max_files_per_trigger=1)
    expected = _rows(jobs.hourly_features(spark, source))
    assert _rows(final) == expected
    assert partial_rows != expected
    assert final.columns == list(spec.FEATURE_COLUMNS)


def test_feature_stream_after_a_first_run_without_stored_statics(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    root, patient = os.path.join(scratch_dir, "features"), os.path.join(scratch_dir, "patient.parquet")
    whole = pq.read_table(os.path.join(source, "patient.parquet"))
    run = lambda: stream.run_feature_stream(
        spark, patient, os.path.join(source, "lab.parquet"), os.path.join(source, "nursecharting.parquet"), root, buckets=4)
    pq.write_table(whole.slice(0, whole.num_rows // 2), patient)
    some = run().count()
    # As if the run had stopped before it stored the statics; then more patients arrive.
    os.rename(os.path.join(root, "stays"), os.path.join(scratch_dir, "stays-away"))
    pq.write_table(whole, patient)
    expected = _rows(jobs.hourly_features(spark, source))
    assert some < len(expected) and _rows(run()) == expected
    assert _rows(run()) == expected
