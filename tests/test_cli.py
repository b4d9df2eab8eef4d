import os

import pytest

from speechframe.__main__ import job_options, main
from speechframe.plans.catalog import JOBS


def test_list_and_run(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "speech_summary" in listed and "tier_inventory" in listed
    out = tmp_path / "tiers"
    assert main(["tier_inventory", sf001, str(out)]) == 0
    back = spark.read.parquet(str(out))
    assert set(back.columns) == {"tier", "n_recordings", "n_empty", "n_annotations"} and back.count() > 0
    assert os.path.exists(out / "_SUCCESS")


def test_settings_take_the_type_of_the_parameter():
    got = job_options(JOBS["annotate_vad_threshold"], ["tier=speech", "overwrite=true", "state=/a=b"])
    assert got == {"tier": "speech", "overwrite": True, "state": "/a=b"}
    assert job_options(JOBS["annotate_corpus"], ["stages=vad,sli"]) == {"stages": ("vad", "sli")}
    assert job_options(JOBS["sli_kshot_experiment"], ["n=3", "ks=1,-1"]) == {"n": 3, "ks": (1, -1)}
    for wrong in ("overwrite=maybe", "colour=red"):
        with pytest.raises(ValueError):
            job_options(JOBS["annotate_vad_threshold"], [wrong])


def test_a_run_continues_from_the_state_it_names(spark, sf001, tmp_path):
    def run(out):
        main(["annotate_vad_threshold", sf001, str(tmp_path / out), "--set", f"state={tmp_path / 'state'}",
              "--set", f"sidecars={tmp_path / 'sidecars'}", "--set", "tier=speech"])
        return spark.read.parquet(str(tmp_path / out))

    first = run("first")
    assert {r.tier for r in first.select("tier").distinct().collect()} == {"speech"}
    assert run("second").count() == 0
    assert any(f.endswith(".eaf") for _, _, files in os.walk(tmp_path / "sidecars") for f in files)
