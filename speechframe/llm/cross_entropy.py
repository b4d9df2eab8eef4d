"""Score documents by the difference of two language models.

A target model, from documents marked good, and a background model, from all other
documents, share one vocabulary.  A document's score is the mean over its words of
background minus target loss: high for text like the target.  Each model scores a document by what the other
documents hold: the document's own words and pairs are taken out of the counts first.  Otherwise
the score would tell whether a document is in the target, not whether it is like it.  For the same reason the
background's counts are scaled to the size of the target: a word that neither has seen costs the same in both.
A third loss, by all documents alike, is low for text that occurs more than once.

Both models count every word and every pair of words by itself; words are told apart by
64-bit hashes.  What a word's loss needs, the counts of the word and of its pairs, meets in
the bucket of that word, so the pairs of all documents move once, packed in arrays.  The
number of buckets grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from speechframe.llm.rows import saved

#: Weight, in occurrences, of the single-word model against the counts of a pair's first word.
BACK_OFF = 2.0
#: The mark before the first word of a text.
START = 0
#: Texts are packed together up to so many words, or documents.
SLICE_WORDS, SLICE_DOCUMENTS = 1_000_000, 60_000
#: Words in a bucket, on average, at most.
BUCKET_WORDS = 2_000_000
#: Words that make up more than this share of all are dealt to the buckets by pair.
COMMON = 1e-3
#: Up to so many target ids are sent to all executors; more are joined by a shuffle.
MAX_SENT_IDS = 10_000_000


def word_ids(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two."""
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray], int]]:
    """Ids and words of documents, those of the target last, and the number of others."""
    rows: list[tuple] = []
    size = 0

    def cut() -> tuple[list, list[np.ndarray], int]:
        rows.sort(key=lambda r: r[0])
        return [r[1] for r in rows], [r[2] for r in rows], sum(not r[0] for r in rows)

    for batch in batches:
        for target, doc, text in zip(*(batch.column(c).to_pylist() for c in ("target", "doc_id", "text"))):
            words = word_ids(text)
            rows.append((target, doc, words))
            size += len(words)
            if size >= SLICE_WORDS or len(rows) >= SLICE_DOCUMENTS:
                yield cut()
                rows, size = [], 0
    if rows:
        yield cut()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of the start mark, in all documents and in the target."""
    for _, texts, others in _slices(batches):
        starts = lambda part: np.full(sum(len(t) > 0 for t in part), START, np.uint64)
        every = np.concatenate([*texts[:others], starts(texts[:others]), *texts[others:], starts(texts[others:])])
        cut = sum(len(t) + (len(t) > 0) for t in texts[:others])
        word, at = np.unique(every, return_inverse=True)
        counts = [np.bincount(at[k:], minlength=len(word)) for k in (0, cut)]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, counts)], ["word", "n", "n_target"])


def _pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Word, word before, document, count and whether the text ends here, of each document's distinct pairs."""
    sizes = np.array([len(t) for t in texts])
    word = np.concatenate(texts)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)
    before = np.concatenate([[np.uint64(START)], word[:-1]]).astype(np.uint64)
    ends = np.cumsum(sizes)[sizes > 0]
    before[ends[:-1]] = START
    _, first, at, n = np.unique(_mixed(_mixed(word, before), doc.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    last = np.zeros(len(n), np.uint32)
    last[at[ends - 1]] = 1
    return word[first], before[first], doc[first], n.astype(np.uint32), last


def with_target(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows, and whether the id is among the distinct ``ids``."""
    marked = ids.select("doc_id", F.lit(True).alias("target"))
    few = ids.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS
    return docs.select("doc_id", "text").join(F.broadcast(marked) if few else marked, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss``, ``score`` and ``corpus_loss`` of every document.

    ``target_ids`` holds the ids of the documents that the target model learns from.  Texts
    without words score 0 and have null losses.  Without any target text, the models
    differ only by what the background has seen.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts = with_target(docs, target_ids.select(F.col("doc_id").cast(kind).alias("doc_id")).filter("doc_id IS NOT NULL").distinct())
    counts = saved(texts.mapInArrow(_words, "word long, n long, n_target long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "word-counts")
    real = counts.filter(F.col("word") != START)
    size = real.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_target"), F.lit(0))).first()
    # Of the three models: target, background, all documents.
    split = lambda n, n_target: np.array([n_target, n - n_target, n], float)
    vocabulary, totals = size[0], split(*size[1:])
    start = counts.filter(F.col("word") == START).first()
    starts = split(*(start[1:] if start else (0, 0)))
    # The weight of one occurrence in each model.
    scale = np.array([1.0, totals[0] / totals[1] if totals[0] and totals[1] else 1.0, 1.0])
    often = sorted((np.uint64(r["word"] % 2**64), r["n"], r["n_target"]) for r in real.filter(F.col("n") > COMMON * totals[2]).collect())  # 1 / COMMON words at most
    common, common_counts = np.array([r[0] for r in often], np.uint64), np.array([split(*r[1:]) for r in often]).reshape(-1, 3)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(totals[2] // BUCKET_WORDS) + 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of each slice by bucket, in order of words; then the slice's ids and sizes."""
        for k, (ids, texts, others) in enumerate(_slices(batches)):
            name = (TaskContext.get().partitionId() << 32) + k
            rows = []
            if any(map(len, texts)):
                word, before, doc, n, last = _pairs(texts)
                dealt = np.isin(word, common)
                # A common word's pairs are spread, so its count in the document travels with them.
                _, same = np.unique(_mixed(word, doc.astype(np.uint64)), return_inverse=True)
                own = np.bincount(same, n)[same].astype(np.uint32)
                bucket = (np.where(dealt, _mixed(word, before), _mixed(word, np.uint64(0))) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort([word, bucket])
                word, before, doc, n, bucket = word[order], before[order], doc[order], (2 * n + last)[order], bucket[order]
                own, dealt = own[order], dealt[order]
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
                for a, b in zip(edges[:-1], edges[1:]):
                    runs = np.flatnonzero(np.concatenate([[True], word[a + 1 : b] != word[a : b - 1]]))
                    # 48 bits tell the words before one word apart.
                    short = before[a:b].view(np.uint16).reshape(-1, 4)[:, :3]
                    rows.append((int(bucket[a]), name, others, word[a:b][runs].tobytes(), np.diff(runs, append=b - a).astype(np.uint32).tobytes(),
                                 short.tobytes(), doc[a:b].tobytes(), n[a:b].tobytes(), own[a:b][dealt[a:b]].tobytes(), None, None))
            rows.append((name % buckets, name, others, *[None] * 6, ids, [len(t) for t in texts]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

    fields = ["bucket", "slice", "others", "words", "runs", "before", "docs", "n", "own", "ids", "sizes"]
    types = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 6, pa.list_(to_arrow_type(docs.schema["doc_id"].dataType)), pa.list_(pa.int64())]

    sums_fields = ["slice", "others", "docs", "losses", "ids", "sizes"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a bucket's words and pairs; add up their losses by document."""
        blocks = []
        for batch in batches:
            whole = batch.filter(batch.column("ids").is_valid())
            if whole.num_rows:
                none = pa.nulls(whole.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([*(whole.column(c) for c in ("slice", "others")), none, none, *(whole.column(c) for c in ("ids", "sizes"))], sums_fields)
            blocks += batch.filter(batch.column("ids").is_null()).select(fields[1:9]).to_pylist()
        if not blocks:
            return
        joined = lambda name, kind: np.concatenate([np.frombuffer(b[name], kind) for b in blocks])
        lengths = [len(b["docs"]) // 2 for b in blocks]
        doc, n = joined("docs", np.uint16), joined("n", np.uint32)
        n, followed = n // 2, n // 2 - n % 2
        in_target = doc >= np.repeat([b["others"] for b in blocks], lengths)
        parts = [in_target, ~in_target, np.ones(len(n), bool)]
        word, of = np.unique(joined("words", np.uint64), return_inverse=True)
        of = np.repeat(of, joined("runs", np.uint32))
        before = np.zeros((len(doc), 4), np.uint16)
        before[:, :3] = joined("before", np.uint16).reshape(-1, 3)
        _, pair = np.unique(_mixed(word[of], before.view(np.uint64).ravel()), return_inverse=True)
        known = np.isin(word, common)
        # How often each entry's document has the word, over all its pairs.
        block = np.repeat(np.arange(len(blocks), dtype=np.uint64), lengths)
        _, same = np.unique(_mixed(word[of], block << np.uint64(16) | doc), return_inverse=True)
        own = np.bincount(same, n)[same]
        own[known[of]] = joined("own", np.uint32)
        losses = []
        for m, part in enumerate(parts):
            seen = np.bincount(of, n * part, len(word))
            seen[known] = common_counts[np.searchsorted(common, word[known]), m]
            others = scale[m] * (seen[of] - own * part)
            pairs = scale[m] * (np.bincount(pair, n * part)[pair] - n * part)
            single = BACK_OFF * (others + 1) / (scale[m] * totals[m] + vocabulary)
            losses.append(followed * np.log(others + BACK_OFF) - n * np.log(pairs + single))
        rows = []
        for b, end, size in zip(blocks, np.cumsum(lengths), lengths):
            here = slice(end - size, end)
            docs_here, at = np.unique(doc[here], return_inverse=True)
            rows.append((b["slice"], b["others"], docs_here.tobytes(), np.stack([np.bincount(at, x[here]) for x in losses]).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))),
                                          *(pa.nulls(len(rows), t) for t in types[-2:])], sums_fields)

    def scored(table: pa.Table) -> pa.Table:
        """The documents of a slice."""
        rows = table.to_pylist()
        whole = next(r for r in rows if r["ids"] is not None)
        sizes = np.array(whole["sizes"])
        in_target = np.arange(len(sizes)) >= whole["others"]
        own = (sizes > 0) * np.stack([in_target, ~in_target, np.ones(len(sizes), bool)])
        sums = np.log(scale[:, None] * (starts[:, None] - own) + BACK_OFF)
        for r in rows:
            if r["ids"] is None:
                sums[:, np.frombuffer(r["docs"], np.uint16)] += np.frombuffer(r["losses"], np.float32).reshape(3, -1)
        target, background, corpus = sums / np.maximum(sizes, 1)
        none = sizes == 0
        return pa.table({"doc_id": pa.array(whole["ids"], types[-2].value_type), "n_words": pa.array(sizes, pa.int64()), "target_loss": pa.array(target, mask=none),
                         "background_loss": pa.array(background, mask=none), "score": np.where(none, 0.0, background - target), "corpus_loss": pa.array(corpus, mask=none)})

    blocks = texts.mapInArrow(packed, f"bucket int, slice long, others int, words binary, runs binary, before binary, docs binary, n binary, own binary, ids array<{kind}>, sizes array<long>")
    sums = blocks.repartitionById(buckets, F.col("bucket")).mapInArrow(summed, f"slice long, others int, docs binary, losses binary, ids array<{kind}>, sizes array<long>")
    return sums.groupBy("slice").applyInArrow(scored, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double, corpus_loss double")
