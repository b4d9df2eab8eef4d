import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speechframe.operators import evaluate, segment
from speechframe.streaming import jobs


def _pieces(src: str, n: int, seed: int, by=None):
    """The table's rows shuffled into ``n`` Arrow tables (whole groups of
    ``by`` kept together when given)."""
    t = pq.read_table(src)
    rng = np.random.default_rng(seed)
    if by is None:
        idx = rng.permutation(t.num_rows)
        return [t.take(pa.array(part)) for part in np.array_split(idx, n)]
    keys = t.select(by).to_pandas().astype(str).agg("|".join, axis=1)
    groups = keys.unique()
    rng.shuffle(groups)
    out = []
    for part in np.array_split(groups, n):
        mask = keys.isin(set(part)).to_numpy()
        out.append(t.filter(pa.array(mask)))
    return out


def _write(folder, pieces, start=0):
    for j, p in enumerate(pieces, start):
        pq.write_table(p, os.path.join(folder, f"part-{j:03d}.parquet"))


def _rows(df, cols):
    pdf = df.toPandas()[cols]
    return sorted(tuple(None if (isinstance(v, float) and np.isnan(v)) else (round(v, 9) if isinstance(v, float) else v)
                        for v in r) for r in pdf.itertuples(index=False))


def test_vad_regions_stream_matches_batch_after_restart(spark, sf001):
    src = os.path.join(sf001, "frame_scores.parquet")
    pieces = _pieces(src, 4, seed=1)
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    _write(folder, pieces[:2])
    jobs.stream_vad_regions(spark, folder, state, files_per_batch=1).count()
    _write(folder, pieces[2:], start=2)
    got = jobs.stream_vad_regions(spark, folder, state, files_per_batch=1)
    want = segment.binarize_scores(spark.read.parquet(src))
    cols = ["recording_id", "start_frame", "end_frame", "start_s", "end_s"]
    assert _rows(got, cols) == _rows(want, cols)
    again = jobs.stream_vad_regions(spark, folder, state, files_per_batch=1)
    assert _rows(again, cols) == _rows(want, cols)


def test_early_stopping_stream_matches_batch(spark, sf001):
    src = os.path.join(sf001, "checkpoint_metrics.parquet")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    t = pq.read_table(src).to_pandas().sort_values("logged_at")
    for j, part in enumerate(np.array_split(np.arange(len(t)), 3)):
        pq.write_table(pa.Table.from_pandas(t.iloc[part], preserve_index=False), os.path.join(folder, f"p{j}.parquet"))
    got = jobs.stream_early_stopping(spark, folder, state, files_per_batch=1)
    want = evaluate.best_checkpoint(spark.read.parquet(src))
    cols = ["run_id", "n_evals", "stop_step", "best_step", "best_wer"]
    assert _rows(got, cols) == _rows(want, cols)


def test_intake_by_week_stream(spark, sf001):
    src = os.path.join(sf001, "recordings.parquet")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    _write(folder, _pieces(src, 3, seed=2))
    got = jobs.stream_intake_by_week(spark, folder, state, files_per_batch=1).toPandas()
    r = pd.read_parquet(src)
    r = r[r.recorded_at.notna()]
    late = (r.uploaded_at - r.recorded_at).dt.total_seconds() > 30 * 24 * 3600
    ok = r[~late].copy()
    ok["week_start"] = (ok.recorded_at - pd.to_timedelta(ok.recorded_at.dt.weekday, unit="D")).dt.normalize()
    ok["h"] = (ok.n_samples / ok.sample_rate / 3600).fillna(0.0)
    want = ok.groupby(["site", "week_start"]).agg(n=("h", "size"), h=("h", "sum")).reset_index()
    g = got.set_index(["site", "week_start"])
    assert len(got) == len(want)
    for w in want.itertuples():
        assert g.loc[(w.site, w.week_start)].n_recordings == w.n
        assert g.loc[(w.site, w.week_start)].hours == pytest.approx(w.h)
    assert jobs.late_uploads(spark, state).count() == int(late.sum())


def test_kshot_progress_counts_retries_once(spark, sf001):
    src = os.path.join(sf001, "kshot_runs.parquet")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    pieces = _pieces(src, 3, seed=3)
    _write(folder, pieces + [pieces[0]], start=0)
    got = {(r.experiment, r.k): r for r in jobs.stream_kshot_progress(spark, folder, state, files_per_batch=1).collect()}
    t = pd.read_parquet(src).drop_duplicates()
    for (e, k), g in t.groupby(["experiment", "k"]):
        r = got[(e, k)]
        assert r.n_repeats == g.i.nunique() and r.mean_f1 == pytest.approx(g.f1.mean())
        assert (r.min_f1, r.max_f1) == (g.f1.min(), g.f1.max())


def test_tier_merge_stream_replaces_groups(spark, sf001):
    src = os.path.join(sf001, "annotations.parquet")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    pieces = _pieces(src, 3, seed=4)
    _write(folder, pieces)
    cols = ["recording_id", "tier", "annotation_id", "start_ms", "end_ms", "value"]
    got = jobs.stream_tier_merge(spark, folder, state, files_per_batch=1)
    want = spark.read.parquet(src).distinct()
    assert _rows(got, cols) == _rows(want, cols)
    # Files that arrive again change nothing.
    shutil.copy(os.path.join(folder, "part-000.parquet"), os.path.join(folder, "part-009.parquet"))
    shutil.copy(os.path.join(folder, "part-001.parquet"), os.path.join(folder, "part-010.parquet"))
    shutil.copy(os.path.join(folder, "part-002.parquet"), os.path.join(folder, "part-011.parquet"))
    assert _rows(jobs.stream_tier_merge(spark, folder, state, files_per_batch=1), cols) == _rows(want, cols)
    # A later result replaces its recording's tier and nothing else.
    first = want.orderBy("recording_id", "tier").first()
    newer = pa.table({c: [v] for c, v in zip(cols, [first.recording_id, first.tier, "new", 1, 2, "x"])}, pieces[0].select(cols).schema)
    pq.write_table(newer, os.path.join(folder, "part-012.parquet"))
    after = jobs.stream_tier_merge(spark, folder, state, files_per_batch=1)
    group = (after.recording_id == first.recording_id) & (after.tier == first.tier)
    assert [r.annotation_id for r in after.where(group).collect()] == ["new"]
    assert after.where(~group).count() == want.where(~((want.recording_id == first.recording_id) & (want.tier == first.tier))).count()


def test_weeks_start_on_monday_in_any_session_zone(spark, sf001):
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="st-")
    _write(folder, _pieces(os.path.join(sf001, "recordings.parquet"), 2, seed=2))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        weeks = jobs.stream_intake_by_week(spark, folder, state, files_per_batch=1).toPandas().week_start
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (weeks.dt.weekday == 0).all() and (weeks == weeks.dt.normalize()).all()


def test_files_that_have_arrived_form_one_batch(spark, sf001):
    """The fixed cost of a batch must not be paid once per file."""
    folder, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.read.parquet(f"{sf001}/checkpoint_metrics.parquet").repartition(5).write.mode("overwrite").parquet(folder)
    assert jobs.stream_early_stopping(spark, folder, state).count() > 0
    assert len(os.listdir(os.path.join(state, "runs"))) == 1
