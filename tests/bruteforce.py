"""Plain-Python versions of the scoring rules, written as loops for tests."""

from __future__ import annotations

import re


def edit_distance(a, b) -> int:
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def prepare(text: str, lowercase: bool) -> str:
    t = text.lower() if lowercase else text
    return " ".join(t.split())


def best_checkpoint(evals, patience=3):
    """``evals``: list of (step, wer) sorted by step."""
    best, best_step, counter, n = None, None, 0, 0
    for step, wer in evals:
        n += 1
        if best is None or wer < best:
            best, best_step, counter = wer, step, 0
        else:
            counter += 1
        if counter >= patience:
            return n, step, best_step, best
    return n, evals[-1][0], best_step, best


PUNCT = re.compile("[,?.!\\-;:\"%“”‘�]")


def clean(text: str) -> str:
    return PUNCT.sub("", text)


def count_ngrams(lines, order=2):
    from collections import Counter
    c = Counter()
    for line in lines:
        if line is None:
            continue
        w = line.split()
        if not w:
            continue
        t = ["<s>"] + w + ["</s>"]
        for n in range(1, order + 1):
            for i in range(len(t) - n + 1):
                c[(n, " ".join(t[i:i + n]))] += 1
    return c


def kneser_ney(counts):
    """Interpolated modified Kneser-Ney bigram model as {(n, ngram): (log10_prob, log10_backoff)}."""
    import math
    from collections import defaultdict
    bigrams = {g: c for (n, g), c in counts.items() if n == 2}
    left = defaultdict(set)
    for g in bigrams:
        h, w = g.split(" ")
        left[w].add(h)
    uni = {}
    for (n, g), c in counts.items():
        if n == 1:
            uni[g] = c if g == "<s>" else len(left[g])

    def disc(values):
        t = [0] + [sum(1 for v in values if v == k) for k in range(1, 5)]
        try:
            y = t[1] / (t[1] + 2 * t[2])
            ds = [k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3)]
        except ZeroDivisionError:
            return (0.5, 1.0, 1.5)
        if any(not (0 < d <= k) for k, d in zip((1, 2, 3), ds)):
            return (0.5, 1.0, 1.5)
        return tuple(ds)

    du, db = disc(list(uni.values())), disc(list(bigrams.values()))
    D = lambda c, d: 0.0 if c <= 0 else d[min(c, 3) - 1]
    vocab = {w: c for w, c in uni.items() if w != "<s>"}
    vocab.setdefault("<unk>", 0)
    S = sum(vocab.values())
    b0 = sum(D(c, du) for c in vocab.values()) / S
    p = {w: (c - D(c, du)) / S + b0 / len(vocab) for w, c in vocab.items()}
    out = {}
    ctx = defaultdict(list)
    for g, c in bigrams.items():
        h, w = g.split(" ")
        ctx[h].append((w, c))
    bo = {h: sum(D(c, db) for _, c in l) / sum(c for _, c in l) for h, l in ctx.items()}
    for w, pw in p.items():
        out[(1, w)] = (math.log10(pw), math.log10(bo[w]) if w in bo else 0.0)
    out[(1, "<s>")] = (-99.0, math.log10(bo["<s>"]) if "<s>" in bo else 0.0)
    for h, l in ctx.items():
        s = sum(c for _, c in l)
        for w, c in l:
            out[(2, f"{h} {w}")] = (math.log10((c - D(c, db)) / s + bo[h] * p.get(w, 0.0)), None)
    return out


def quantile7(xs, p):
    xs = sorted(xs)
    pos = 1 + (len(xs) - 1) * p
    lo = int(pos // 1)
    hi = min(lo + 1, len(xs)) if pos > lo else lo
    return xs[lo - 1] + (pos - lo) * (xs[hi - 1] - xs[lo - 1])


def bca(xs, level=0.95):
    from statistics import NormalDist
    nd = NormalDist()
    m = sum(xs) / len(xs)
    if min(xs) == max(xs):
        return m, xs[0], xs[0]
    u = [m - x for x in xs]
    z0 = nd.inv_cdf(sum(1 for x in xs if x < m) / len(xs))
    a = sum(v ** 3 for v in u) / (6 * sum(v ** 2 for v in u) ** 1.5)
    out = []
    for q in ((1 - level) / 2, 1 - (1 - level) / 2):
        z = nd.inv_cdf(q)
        out.append(quantile7(xs, nd.cdf(z0 + (z0 + z) / (1 - a * (z0 + z)))))
    return m, out[0], out[1]


def speech_regions(frames, length):
    """Padded speech regions in samples, by a walk over (frame, prob) pairs in order."""
    found, start, end = [], None, None
    for i, p in frames:
        s = 512 * i
        if p >= 0.5:
            end = None
            start = s if start is None else start
        elif p < 0.35 and start is not None:
            end = s if end is None else end
            if s - end >= 1600:
                found.append([start, end])
                start = end = None
    if start is not None:
        found.append([start, length])
    found = [r for r in found if r[1] - r[0] > 4000]
    padded = [r[:] for r in found]
    for k, (a, b) in enumerate(found):
        before = a - found[k - 1][1] if k else 960
        after = found[k + 1][0] - b if k + 1 < len(found) else 960
        padded[k] = [max(0, a - (before // 2 if before < 960 else 480)), min(length, b + (after // 2 if after < 960 else 480))]
    return [tuple(r) for r in padded]


class NgramModel:
    """Interpolated modified Kneser-Ney probabilities by recursion, for any order."""

    def __init__(self, lines, order):
        from collections import Counter, defaultdict
        seen = {tuple(g.split(" ")): c for (_, g), c in count_ngrams(lines, order).items()}
        left = Counter(g[1:] for g in seen if len(g) > 1)
        self.counts = {g: c if len(g) == order or g[0] == "<s>" else left[g] for g, c in seen.items()}
        self.followers = defaultdict(dict)
        for g, c in self.counts.items():
            if g != ("<s>",):
                self.followers[g[:-1]][g[-1]] = c
        self.discounts = {}
        for n in range(1, order + 1):
            t = [sum(c == k for g, c in self.counts.items() if len(g) == n) for k in range(5)]
            ds = (0, 0, 0)
            if all(t[1:4]):
                y = t[1] / (t[1] + 2 * t[2])
                ds = [k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3)]
            self.discounts[n] = ds if all(0 < d <= k for k, d in zip((1, 2, 3), ds)) else (0.5, 1.0, 1.5)

    def prob(self, context, word):
        after = self.followers.get(context)
        if not after:
            return self.prob(context[1:], word)
        d = lambda c: self.discounts[len(context) + 1][min(c, 3) - 1]
        total, count = sum(after.values()), after.get(word, 0)
        own, rest = (count - d(count)) / total if count else 0.0, sum(map(d, after.values())) / total
        return own + rest * (self.prob(context[1:], word) if context else 1 / (len(after) + 1))


def softmax_regression(x, y, weights, steps=1500):
    """Multinomial logistic regression (penalty 0.5 |w|^2, free intercepts) by accelerated gradient steps.
    Returns a function from rows to classes."""
    import numpy as np
    x1 = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    truth = np.eye(y.max() + 1)[y]
    size = 1 / (1 + 0.5 * np.linalg.norm(x1 * np.sqrt(weights)[:, None], 2) ** 2)
    at = ahead = np.zeros((x1.shape[1], truth.shape[1]))
    for step in range(steps):
        z = x1 @ ahead
        p = np.exp(z - z.max(1, keepdims=True))
        slope = x1.T @ (weights[:, None] * (p / p.sum(1, keepdims=True) - truth))
        slope[:-1] += ahead[:-1]
        before, at = at, ahead - size * slope
        ahead = at + step / (step + 3) * (at - before)
    return lambda rows: np.argmax(np.hstack([rows, np.ones((len(rows), 1))]) @ at, axis=1)
