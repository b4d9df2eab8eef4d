"""Text operators against brute force on small made-up texts, odd rows included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from speechframe.llm import (cross_entropy, licenses, line_dedup, mixing, near_duplicates, neighbours, packing, preference, quality_rules,
                             repeated_passages)
from speechframe.llm.near_duplicates import shingle_set

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key string, score string"


def words(rng, n, vocabulary=400):
    """Made-up words; no real text is needed."""
    return [f"w{i}" for i in rng.integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unique ones, copies, copies with edits, shared passages, junk, empty and null."""
    rng = np.random.default_rng(1)
    out = [" ".join(words(rng, int(n))) for n in rng.integers(1, 300, 40)]
    base = words(rng, 200)
    for edits in (0, 0, 2, 5, 9, 30):
        copy = list(base)
        for i in rng.integers(0, 200, edits):
            copy[i] = "edited"
        out.append(" ".join(copy))
    passage = " ".join(words(rng, 60))
    out += [f"{' '.join(words(rng, 30))}\n{passage}\n{' '.join(words(rng, 20))}" for _ in range(4)]
    out += ["a\x1cb \x1d c\x1e\x1fd", "", None, " \n\t ", "one", "ü" * 300, "a" * 450, "the " * 200, "## $$ || " * 30, " ".join(words(rng, 30_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with extra columns whose names the operators use themselves, a repeated row and a null id."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a"][i % 2], 0, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "a text without an id", None, None, None, None, None)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(30)] + [(None, 1, 0), (5, None, None), (900, 1, 0)], "doc_id long, quality int, toxic int")


def same(got, want):
    assert Counter(got) == Counter(want)


def test_statistics_match_a_plain_count(docs, rows):
    def count(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(grams)
        covered = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(8)}
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
                len(found) < 20 or 100 * len(covered) > 30 * len(found))

    got = quality_rules.quality_rules(docs).collect()
    same([tuple(r)[:7] for r in got], [(i, *count(t)) for i, t in rows])
    assert not any(r.kept and r.base_failed for r in got)


def test_outliers_are_rejected_and_the_bulk_kept(spark):
    rng = np.random.default_rng(2)
    good = [(i, " ".join(words(rng, int(n))), "en", "a") for i, n in enumerate(rng.integers(50, 300, 150))]
    odd = [(1000 + i, " ".join(w + "|#$" for w in words(rng, 100)), "en", "a") for i in range(20)]  # made-up symbol junk
    kept = {r.doc_id for r in quality_rules.quality_rules(spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == set(range(150))


def test_some_symbols_or_mostly_repeated_lines_make_an_outlier(spark):
    rng = np.random.default_rng(13)
    good = [" ".join(words(rng, int(n))) for n in rng.integers(50, 300, 150)]
    good += ["\n".join([*(" ".join(words(rng, 20)) for _ in range(4)), "Read more", "Read more"]) for _ in range(5)]
    symbols = [" ".join(w + "#" * (i % 2) for i, w in enumerate(words(rng, 100))) for _ in range(10)]  # made-up junk, about one symbol in nine characters
    menus = ["\n".join(f"{' '.join(words(rng, 6))}\nRead more\nRead more" for _ in range(20)) for _ in range(10)]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(good + symbols + menus)], "doc_id long, text string, lang string, source string")
    got = quality_rules.quality_rules(table).collect()
    assert not any(r.base_failed for r in got) and {r.doc_id for r in got if r.kept} == set(range(155))


def test_license_phrases_match_a_plain_search(spark):
    texts = ["Released under the MIT License. The mit-LICENSE!", "permit license", "the GNU General Public License, version 3", "general public licenses",
             "Apache License", "All rights reserved.", "Licensed under CC BY-NC 4.0.", "mit", "", None, "apache\nlicense mit license", "MIT é License"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for r in licenses.scan_licenses(table).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        at = sorted((i, label) for p, label in phrases.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(found), len(at))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_long_notice_is_found_despite_edits(spark):
    notice = dict(licenses.NOTICES)["bsd"].split()
    edited = " ".join(["intro"] * 7 + notice[:9] + ["also"] + notice[9:15] + notice[16:])
    r, = licenses.scan_licenses(spark.createDataFrame([(1, edited)], "doc_id long, text string")).collect()
    assert r.labels == "bsd" and r.n_base == 0 and r.score >= 0.8


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = [set(shingle_set(t).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for (i, _), s, g in zip(rows, sets, group):
        lowest = min((rows[j][0] for j, h in enumerate(group) if h == g and rows[j][0] is not None), default=None)
        want.append((i, len(s), lowest, lowest == i))
    same(map(tuple, near_duplicates.near_duplicates(docs).collect()), want)


def test_clusters_cut_into_blocks_give_the_same_groups(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    same(near_duplicates.near_duplicates(docs).collect(), whole)


def test_register_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = near_duplicates.registers(x[:2000]), near_duplicates.registers(x[500:2500])
    assert abs(near_duplicates.estimated_similarity(a[None], b)[0] - 0.6) < 0.15


def plain_removal(texts, length=200):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("rivals", [50_000, 1])
def test_repeated_passages_match_a_plain_search(docs, rows, monkeypatch, rivals):
    monkeypatch.setattr(repeated_passages, "MAX_RIVALS", rivals)
    want = [(i, *x) for (i, _), x in zip(rows, plain_removal([t.encode() for _, t in rows]))]
    same([tuple(r)[:5] for r in repeated_passages.remove_repeats(docs).collect()], want)


def test_phrases_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", 500)
    repeated_passages._powers.cache_clear()
    raw = bytes(np.random.default_rng(4).integers(0, 4, 3000, dtype=np.uint8))
    starts, spans, _ = repeated_passages.parse(raw)
    repeated_passages._powers.cache_clear()
    assert [a + i for a, n in zip(starts, spans) for i in range(n)] == list(range(len(raw) - 199))


def test_repeated_lines_match_a_plain_comparison(spark):
    rng = np.random.default_rng(5)
    base = [words(rng, int(n), 30) for n in rng.integers(6, 14, 40)]
    lines = []
    for w in base * 3:
        w = list(w)
        for _ in range(int(rng.integers(0, 3))):
            i = int(rng.integers(0, len(w)))
            w[i : i + int(rng.integers(0, 2))] = words(rng, int(rng.integers(0, 2)), 30)
        lines.append(" ".join(w))
    docs = [(i, "\n".join(lines[6 * i : 6 * i + 6])) for i in range(20)] + [(97, "Read more\n\nw1 w2\n\nRead  more\nRead some"), (98, ""), (99, None)]
    seen, want = [], {}
    for i, text in docs:
        for n, line in enumerate((text or "").split("\n")):
            w = line.split()
            if any(w == x or min(len(w), len(x)) >= 8 and line_dedup.within_one_edit(w, x) for x in seen if w):
                want.setdefault(i, []).append(n)
            seen.append(w)
    assert want[97] == [4]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in line_dedup.count_repeated_lines(table).collect()} == {i: want.get(i, []) for i, _ in docs}
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert left == {i: t if i not in want else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in want[i]) for i, t in docs}


@pytest.mark.parametrize("a, b, near", [("a b c", "a b c", True), ("a b c", "a c", True), ("a b", "a b c", True), ("a b c", "a x c", True),
                                        ("a b c", "b a c", False), ("a b c d", "b c d e", False), ("a", "a b c", False)])
def test_within_one_edit(a, b, near):
    assert line_dedup.within_one_edit(a.split(), b.split()) is near


def test_packing_is_whole_gapless_and_certified(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    ids = {(i, t): tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in rows}
    got = packing.pack_documents(docs, size=128).collect()
    import zlib
    want = [(i, n, n * 128, len(x), zlib.crc32(np.array(x, "<u4").tobytes()))
            for i, t in rows for n in range(-(-len(ids[i, t]) // 128)) for x in [ids[i, t][n * 128 : n * 128 + 128]]]
    same([tuple(r)[:5] for r in got], want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    lengths = np.bincount([r.length for r in got], minlength=129)
    assert len(sequences) <= packing.fewest_bins(lengths, 128) + 1


def test_exchange_between_groups_saves_sequences(spark, monkeypatch):
    lengths = [int(x) for x in np.random.default_rng(6).integers(1, 100, 600)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")

    def sequences():
        out = packing.pack_pieces(pieces, 100, group=60).collect()
        fill = Counter()
        for r in out:
            fill[r.sequence_id] += r.length
        assert sorted(r.doc_id for r in out) == list(range(600)) and max(fill.values()) <= 100
        return len(fill)

    exchanged = sequences()
    monkeypatch.setattr(packing, "MAX_ROUNDS", 1)
    assert packing.fewest_bins(np.bincount(lengths), 100) <= exchanged < sequences()


def test_lower_bound_never_exceeds_the_best_packing():
    rng = np.random.default_rng(7)
    for _ in range(50):
        full = [np.diff([0, *sorted(rng.choice(np.arange(1, 30), rng.integers(0, 3), replace=False)), 30]) for _ in range(12)]
        assert packing.fewest_bins(np.bincount(np.concatenate(full), minlength=31), 30) == 12
    assert packing.fewest_bins(np.bincount([16] * 5, minlength=31), 30) == 5


def test_neighbours_reach_the_recall_and_are_exact(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(1500, 12)), np.repeat(rng.normal(size=(3, 12)), 40, axis=0)])  # with groups of equal vectors
    odd = [(5000, None), (5020, []), (5040, [0.0] * 12), (5060, [float("nan")] * 12), (5080, [None] + [1.0] * 11), (5100, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    assert set(got) == set(range(0, len(x), 20))
    for i, found in got.items():
        assert [f[0] for f in found] == list(range(1, 21))
        assert np.allclose([f[2] for f in found], [x[i] @ x[f[1]] for f in found])
        assert [f[1] for f in found] == [f[1] for f in sorted(found, key=lambda f: (-f[2], f[1]))]
        scores = x @ x[i]
        scores[i] = -np.inf
        hits += len({f[1] for f in found} & set(np.lexsort([np.arange(len(x)), -scores])[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.9


@pytest.mark.parametrize("k", [5, 20, 40])
def test_few_candidates_ties_and_odd_sizes_match_a_full_search(spark, k):
    """Thirty vectors of one score, and a table smaller than k; a vector of another size removes only itself."""
    rng = np.random.default_rng(21)
    x = np.hstack([np.ones((31, 1)), rng.integers(-9, 9, (31, 3)) * (np.arange(31) > 0)[:, None]]).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, [1.0] * 5), (120, [2.0] * 3)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), neighbours.F.col("vec_id") % 20 == 0, k).collect()
    want = set()
    for i in (0, 20):
        others = sorted((j for j in range(31) if j != i), key=lambda j: (-x[i] @ x[j], j))
        want |= {(i, n, j, x[i] @ x[j]) for n, j in enumerate(others[:k], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_more_projections_keep_the_recall():
    rng = np.random.default_rng(22)
    x = rng.normal(size=(6000, 12))
    longest = np.linalg.norm(x, axis=1).max()
    for projections in (2, 3):
        hashing = neighbours.fit_hashing(x, longest, 1.0, 20, projections=projections)
        q, of = x[1000:1200], hashing.buckets(x)
        near = np.argsort(-(q @ x.T), axis=1)[:, 1:21]
        before = hashing.visits(q)
        seen = np.stack([np.take_along_axis(before[:, t], of[near][:, :, t], 1) <= hashing.target for t in range(neighbours.TABLES)]).any(0)
        assert seen.mean() > 0.9


def test_preferences_rank_held_out_documents(spark):
    rng = np.random.default_rng(9)
    text = lambda good: " ".join(w if good else w.upper() + "!!" for w in words(rng, 80))  # made-up clean and shouting text
    table = spark.createDataFrame([(i, text(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    model = preference.train_preferences(table, marks)
    scores = {r.doc_id: r.score for r in preference.score_quality(table, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= preference.THRESHOLD) == (i % 3 > 0) for i in range(150, 300)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_cross_entropy_prefers_text_like_the_target(spark):
    rng = np.random.default_rng(10)
    table = spark.createDataFrame([(i, " ".join(words(rng, 50, 30 if i % 2 else 3000))) for i in range(200)] + [(200, ""), (201, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in cross_entropy.score_documents(table, table.filter("doc_id < 100 AND doc_id % 2 = 1")).collect()}
    score = lambda odd: np.mean([got[i].score for i in range(100, 200) if i % 2 == odd])
    assert score(1) > score(0)
    assert got[200].score == got[201].score == 0 and got[200].target_loss is None


def test_being_in_the_target_does_not_raise_the_score(spark):
    rng = np.random.default_rng(20)
    good = lambda: " ".join(words(rng, 60, 300))
    poor = lambda: " ".join(f"x{i}" if i % 2 else f"w{i}" for i in rng.integers(0, 3000, 60))
    table = spark.createDataFrame([(i, good() if i % 3 else poor()) for i in range(600)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in cross_entropy.score_documents(table, table.filter("doc_id % 3 = 1")).collect()}
    poor_mean, inside, held_out = (np.mean([s for i, s in got.items() if i % 3 == k]) for k in range(3))
    assert abs(inside - held_out) < (min(inside, held_out) - poor_mean) / 5


def test_rates_meet_the_target_shares(spark):
    rng = np.random.default_rng(11)
    table = spark.createDataFrame([(i, " ".join(w.upper() if i % 4 == 0 else w for w in words(rng, 60)), "x") for i in range(200)], "doc_id long, text string, rate string")
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, domain int")
    rates = mixing.mixing_rates(table, marks, {0: 0.5, 1: 0.5})
    got = rates.collect()
    sums = np.array([r.rate * r.n_words * np.array(r.posteriors) for r in got]).sum(0)
    assert abs(sums[0] / sums.sum() - 0.5) < 0.01 and min(r.rate for r in got) >= 0.95
    mixed = mixing.apply_rates(table, rates)
    assert mixed.columns == table.columns and mixed.select("doc_id").distinct().count() >= 190


def test_descent_stays_at_zero_where_a_domain_must_shrink(spark):
    table = spark.createDataFrame([(i, "WORD! " * 20 if i % 2 else "word " * 20) for i in range(40)], "doc_id long, text string")
    marks = table.selectExpr("doc_id", "doc_id % 2 AS domain")
    rates = [r.rate for r in mixing.mixing_rates(table, marks, {0: 1.0, 1: 0.0}, total=800.0).collect()]
    assert min(rates) >= 0 and max(rates) > 1.5


OPERATORS = {
    "rules": lambda d, m: quality_rules.quality_rules(d),
    "licenses": lambda d, m: licenses.scan_licenses(d),
    "near": lambda d, m: near_duplicates.near_duplicates(d),
    "passages": lambda d, m: repeated_passages.remove_repeats(d),
    "lines": lambda d, m: line_dedup.count_repeated_lines(d),
    "cleaned": lambda d, m: line_dedup.without_repeated_lines(d),
    "packing": lambda d, m: packing.pack_documents(d),
    "preference": lambda d, m: preference.score_quality(d, preference.train_preferences(d, m), ["doc_id"]),
    "entropy": lambda d, m: cross_entropy.score_documents(d, m),
    "mixing": lambda d, m: mixing.mixing_rates(d, m.withColumnRenamed("quality", "domain"), {0: 0.3, 1: 0.7}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(none, labels, name):
    assert OPERATORS[name](none, labels).count() == 0


@pytest.mark.parametrize("name", sorted(OPERATORS.keys() - {"packing"}))
def test_odd_rows_and_clashing_columns_give_a_row_each(docs, labels, name):
    assert OPERATORS[name](docs, labels).count() == docs.count()


def test_no_vectors_give_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(none, neighbours.F.lit(True)).count() == 0


@pytest.mark.parametrize("sent", [10, 1])
def test_target_texts_are_those_of_the_ids(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(cross_entropy, "MAX_SENT_IDS", sent)
    ids = spark.createDataFrame([(i,) for i in (1, 3, 8, 40, 900)], "doc_id long")
    got = cross_entropy.with_target(docs, ids).collect()
    assert Counter(r.text for r in got if r.target) == Counter(r.text for r in docs.collect() if r.doc_id in (1, 3, 8, 40))
    assert len(got) == docs.count() and not cross_entropy.with_target(docs, ids.limit(0)).filter("target").count()


@pytest.mark.parametrize("common", [1e-3, 1])
def test_losses_match_plain_counts_of_words_and_pairs(spark, docs, monkeypatch, common):
    monkeypatch.setattr(cross_entropy, "COMMON", common)
    monkeypatch.setattr(cross_entropy, "SLICE_WORDS", 3000)
    texts = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.collect()]
    vocabulary = len({w for _, t in texts for w in t})

    def losses(chosen, size):
        """Loss of each text by the counts of the other chosen ones, as if these held ``size`` words."""
        single, pairs = Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in zip([None, *t], t))
        scale, single[None] = size / single.total() if chosen else 1, sum(map(bool, chosen))

        def loss(text, chosen):
            own, own_pairs = Counter(text if chosen else []), Counter(zip([None, *text], text) if chosen else [])
            own[None] = int(chosen)
            count = lambda w: scale * (single[w] - own[w])
            return -np.mean([np.log((scale * (pairs[p, w] - own_pairs[p, w]) + 2 * (count(w) + 1) / (size + vocabulary)) / (count(p) + 2)) for p, w in zip([None, *text], text)])

        return loss

    chosen = lambda i: i is not None and i % 3 == 0
    size = sum(len(t) for i, t in texts if chosen(i))
    target, background = losses([t for i, t in texts if chosen(i)], size), losses([t for i, t in texts if not chosen(i)], size)
    corpus = losses([t for _, t in texts], sum(len(t) for _, t in texts))
    want = sorted((i or -1, len(t), target(t, chosen(i)), background(t, not chosen(i)), corpus(t, True)) for i, t in texts if t)
    rows = cross_entropy.score_documents(docs, docs.filter("doc_id % 3 = 0")).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.target_loss, r.background_loss, r.corpus_loss) for r in rows if r.n_words)
    assert len(rows) == len(texts) and np.allclose(got, want, rtol=1e-5)


def test_null_and_repeated_ids_keep_their_links(spark):
    rng = np.random.default_rng(12)
    one, other = words(rng, 200), words(rng, 200)
    near = lambda text: " ".join(["changed", *text[1:]])
    table = spark.createDataFrame([(1, " ".join(one)), (None, near(one)), (None, near(other)), (2, " ".join(other)), (1, "a third text under an id in use")],
                                  "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table).collect())
    assert got == Counter({(1, 1, True): 2, (2, 2, True): 1, (None, 1, False): 1, (None, 2, False): 1})


def test_new_words_go_through_the_tokenizer_together():
    """The words are made up."""
    from tokenizers import Tokenizer

    from speechframe.llm.packing import tokenizer_path
    from speechframe.llm.subwords import WordEncoder

    encoder, asked = WordEncoder(tokenizer_path()), []
    ids = encoder._ids
    encoder._ids = lambda texts: asked.append(len(texts)) or ids(texts)
    text = " ".join(f"{a}{b}{c}ilo{mark}" for a in "bdgk" for b in ("Ae", "ößt", "our") for c in "lmnr" for mark in (".", "", "!?"))
    want = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert encoder.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in want)]
    assert sum(asked) <= 3
