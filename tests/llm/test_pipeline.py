"""The stages of the document pipeline, alone and together, on made-up documents."""

import os
import tempfile
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from speechframe.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string"
LETTERS = {"en": "thewrangoi", "de": "schniedbuk", "es": "quelasdorm", "fr": "éàçoixvtre"}


def document(rng, lang, n=60):
    return " ".join("".join(rng.choice(list(LETTERS[lang]), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(30)
    out = []
    for i in range(160):
        lang = ["en", "en", "en", "en", "de", "es", "fr", "en"][i % 8]
        text = document(rng, lang)
        out.append((i, text if i % 4 else text.upper().replace(" ", "!! # "), lang if i % 5 else None))  # every fourth shouts
    same, other = out[1][1], document(rng, "de")
    out += [(200, same, "en"), (201, same + " more", None), (None, same, None), (None, other, None), (202, None, "en"), (203, "", None), (1, document(rng, "de"), "de")]
    out += [out[2], out[2]]
    return [(i, t, lang, "s", len(t or ""), "x") for i, t, lang in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = tempfile.mkdtemp(prefix="pipeline-")
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, int(i % 4 > 0), 0) for i in range(0, 160, 2)] + [(i, 1, None) for i in range(1, 160, 8)] + [(None, 1, 0), (900, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_rejected_documents_go(spark, docs, folder, rows):
    kept = pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    got = {r.doc_id for r in kept.collect()}
    assert got & set(range(160)) == {i for i in range(160) if i % 4}


def test_repeated_lines_go(spark, docs, folder):
    got = pipeline.drop_repeated_lines(spark, docs, folder).collect()
    assert len(got) == docs.count() and all(r.n_chars == len(r.text or "") for r in got if r.text is not None)
    assert {r.doc_id: r.text for r in got}[200] == ""  # its only line is that of document 1


def test_one_document_of_each_group_stays(spark, docs, folder, rows):
    got = Counter((r.doc_id, r.text) for r in pipeline.keep_one_of_each_group(spark, docs, folder).collect())
    same = rows[1][1]
    gone = {(200, same), (201, same + " more"), (None, same)}
    assert set(got) == {(i, t) for i, t, *_ in rows} - gone and max(got.values()) == 1


def test_mixing_keeps_every_document_and_reports_the_shares(spark, docs, folder, rows):
    mixed = pipeline.mix_domains(spark, docs, folder)
    got = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert mixed.columns == docs.columns and set(got) == {(i, t) for i, t, *_ in rows}
    rates, shares = pipeline.language_rates(docs)
    assert min(r.rate for r in rates.collect()) >= 1
    reached = {r.domain: (r.wanted, r.reached) for r in mixing.reached_shares(rates, shares).collect()}
    assert len(reached) == 4 and all(abs(a - b) < 0.01 for a, b in reached.values())
    words = Counter()
    for (i, t), n in got.items():
        if i is not None and i < 160 and t in {r[1] for r in rows[:160]}:
            words[["en", "en", "en", "en", "de", "es", "fr", "en"][i % 8]] += n * len((t or "").replace("#", "").split())
    assert all(abs(words[lang] / words.total() - share / 6) < 0.08 for lang, share in pipeline.LANGUAGE_SHARES.items())


def test_missed_shares_are_data(spark):
    table = spark.createDataFrame([(i, "word " * 20) for i in range(10)], "doc_id long, text string")
    rates = mixing.mixing_rates(table, table.selectExpr("doc_id", "0 AS domain"), {0: 0.5, 1: 0.5}, least=1.0)
    reached = {r.domain: r.reached for r in mixing.reached_shares(rates, {0: 0.5, 1: 0.5}).collect()}
    assert reached[0] > 0.9 and abs(sum(reached.values()) - 1) < 1e-9


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, folder, rows):
    pieces = pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert {i for i in range(2, 160) if i % 4} <= kept and not kept & set(range(0, 160, 4))
    assert all(r.length == 1 for r in pieces if r.doc_id in (200, 201))  # emptied as copies: only the end mark is left
    used = Counter()
    for r in pieces:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
