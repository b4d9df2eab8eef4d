"""Exchange-format jobs: ELAN sidecars, result tables, and the readers for
WAV, TSV and ELAN folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.schemas import CHECKPOINT_METRICS, KSHOT_RUNS
from speechframe.session import output_path, scratch_path
from speechframe.sources import eaf, manifests, results, wav
from speechframe.sources.tables import read_table

#: Folder prefix of the paths stored in the recording listing.
CORPUS_ROOT = "/corpus"


def scan_audio_folder(spark: SparkSession, folder: str, chunk_s: float = 1.0) -> DataFrame:
    """WAV files under ``folder`` as chunked sample rows."""
    return wav.scan_audio(spark, folder, chunk_s)


def scan_manifest_folder(spark: SparkSession, folder: str | dict[str, str]) -> DataFrame:
    """Headed TSV manifests under ``folder``, one split per file, or of a folder named for each split."""
    return manifests.scan_manifests(spark, folder)


def scan_eaf_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """ELAN files under ``folder`` (laid out like the corpus) as annotations and tiers."""
    return eaf.read_eaf(spark, folder, folder)


def write_annotations_eaf(spark: SparkSession, root: str, out: str | None = None,
                          sidecars: str | None = None) -> DataFrame:
    """Write one ELAN file per recording from the annotation table and each
    recording's tier listing; returns what the written files hold.  The files
    are written once, by this call; its report is stored."""
    target, report = output_path(spark, out, "eaf"), scratch_path(spark, "eaf-report")
    eaf.write_eaf(read_table(spark, root, "annotations"), read_table(spark, root, "recordings"),
                  CORPUS_ROOT, target, source_root=sidecars).write.parquet(report)
    return spark.read.parquet(report)


def results_round_trip(spark: SparkSession, root: str, experiment: str = "sli_exp",
                       out: str | None = None) -> DataFrame:
    """Store the k-shot scores as CSV and the checkpoint metrics as Parquet
    under experiment-prefixed names, and reload the scores with their schema."""
    folder = output_path(spark, out, "results")
    results.store_results(read_table(spark, root, "kshot_runs").select("i", "k", "f1", "experiment", "logged_at"),
                          folder, experiment, "kshot-f1s", "csv")
    results.store_results(read_table(spark, root, "checkpoint_metrics"), folder, experiment,
                          "checkpoint-metrics", "parquet")
    schema = KSHOT_RUNS
    reordered = type(schema)([schema["i"], schema["k"], schema["f1"], schema["experiment"], schema["logged_at"]])
    back = results.load_results(spark, folder, experiment, "kshot-f1s", reordered, "csv")
    results.load_results(spark, folder, experiment, "checkpoint-metrics", CHECKPOINT_METRICS, "parquet")
    return back.select("experiment", "i", "k", "f1", "logged_at")
