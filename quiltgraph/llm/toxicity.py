"""Toxicity scores from subword embeddings and a linear softmax, trained in numpy.

A word is the average of the vectors of its character n-grams, so a misspelling that was never
seen shares most of its vector with the word it hides. A passage is the average of its words, and
a linear softmax tells toxic passages from others; vectors and softmax are trained together.
Insults are often few words in a long text. A text is therefore scored by its worst passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a passage, lengths of n-grams, and numbers in a vector.
SPAN, GRAMS, DIM = 8, (3, 4, 5), 8
#: Longest word. Texts without spaces are cut into words of this length.
LONGEST = 200
#: An n-gram counts when so many of the sampled documents have it, and at least so large a share of
#: them; rarer ones only learn labels by heart.
MIN_DOCS, MIN_SHARE = 5, 0.004


def words_of(text: str) -> list[str]:
    """The lower-case words of a text; pieces of a long one count as words of their own."""
    return [w[i:i + LONGEST] for w in text.lower().split() for i in range(0, len(w), LONGEST)]


def grams_of(word: str) -> list[str]:
    """The word with its ends marked, and its n-grams."""
    marked = f"<{word}>"
    return [marked, *(marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1))]


class Scorer:
    """Scores texts from one number for each n-gram.

    The softmax is linear in the n-gram vectors, so once trained, each vector counts only by its
    product with the softmax weights.
    """

    def __init__(self, weight: dict[str, float], scale: float = 1.0, bias: float = 0.0):
        self.weight, self.scale, self.bias = weight, scale, bias
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            grams = grams_of(word)
            found = sum(map(self.weight.get, grams, [0.0] * len(grams))) / len(grams)
            if len(self.known) >= 500_000:
                self.known.clear()
            self.known[word] = found
        return found

    def worst(self, text: str) -> float:
        """Highest average of ``SPAN`` neighbouring words; short texts are filled up with 0."""
        each = np.fromiter(map(self.word, words_of(text)), float)
        total = np.concatenate([np.zeros(SPAN), np.cumsum(each), np.full(SPAN - 1, each.sum())])
        return float((total[SPAN:] - total[:-SPAN]).max(initial=0.0) / SPAN)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.worst(text) + self.bias, -30, 30))))


class Model:
    """n-gram vectors and softmax weights, trained together by Adam on small batches.

    The n-grams of word ``w`` are ``gram_ids[first[w]:first[w + 1]]``; ``counts[w]`` also counts
    those too rare to have a vector.
    """

    def __init__(self, gram_ids: np.ndarray, first: np.ndarray, counts: np.ndarray, n_grams: int,
                 rng: np.random.Generator):
        self.gram_ids, self.first, self.counts, self.rng = gram_ids, first, counts, rng
        self.state = [rng.normal(0, 0.1, (n_grams, DIM)), rng.normal(0, 0.3, (DIM, 2)),
                      np.zeros(2)]
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.state]
        self.steps = 0

    def fit(self, passages: np.ndarray, toxic: np.ndarray, steps: int, batch: int = 2000) -> None:
        """Take ``steps`` steps, each on as many toxic passages as others."""
        kinds = [np.flatnonzero(toxic == k) for k in (0, 1)]
        for _ in range(steps):
            rows = np.concatenate([self.rng.choice(k, batch // 2) for k in kinds])
            self.step(passages[rows], toxic[rows])

    def step(self, passages: np.ndarray, toxic: np.ndarray) -> None:
        vectors, weights, bias = self.state
        words, at = np.unique(passages, return_inverse=True)  # -1 fills short passages up
        at = at.reshape(passages.shape)
        n = np.where(words >= 0, self.first[words + 1] - self.first[words], 0)
        ends = np.cumsum(n)
        grams = self.gram_ids[np.repeat(self.first[words] - ends + n, n) + np.arange(ends[-1])]
        owner = np.repeat(np.arange(len(words)), n)
        size = self.counts[words][:, None]
        known = sum_by(owner, vectors[grams], len(words)) / size
        mean = known[at].sum(1) / SPAN
        z = mean @ weights + bias
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (p - np.stack([1 - toxic, toxic], 1)) / len(toxic)
        back = sum_by(at.ravel(), np.repeat(error @ weights.T / SPAN, SPAN, axis=0), len(words))
        slopes = [sum_by(grams, (back / size)[owner], len(vectors)) + 1e-7 * vectors,
                  mean.T @ error + 1e-5 * weights, error.sum(0)]
        self.steps += 1
        for value, slope, (m, v) in zip(self.state, slopes, self.moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            value -= (0.03 * (m / (1 - 0.9 ** self.steps))
                      / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8))

    def gram_weights(self) -> np.ndarray:
        """What each n-gram adds to the odds of a toxic passage."""
        return self.state[0] @ (self.state[1][:, 1] - self.state[1][:, 0])


def sum_by(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, n) for column in rows.T], 1)


def train(texts: list[str], toxic: list[int], seed: int = 5) -> Scorer:
    """Learn from whole texts with one label each.

    At first, every passage of a toxic text counts as toxic. Then only the passage that scores
    worst does, beside the worst passages and a draw of others of clean texts. At last, scores are
    scaled to probabilities on the texts' own labels.
    """
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {}
    texts_ids = [np.array([number.setdefault(w, len(number)) for w in words_of(t)],
                          dtype=np.int32) for t in texts]
    if len(set(toxic)) < 2 or not number:
        return Scorer({}, 0.0, float(np.log((sum(toxic) + 0.5) / (len(toxic) - sum(toxic) + 0.5))))
    # n-grams are made anew where they are needed: kept for all words, they would fill the memory.
    words = list(number)
    del number
    seen = Counter()
    for ids in texts_ids:
        seen.update({g for w in np.unique(ids).tolist() for g in grams_of(words[w])})
    least = max(MIN_DOCS, MIN_SHARE * len(texts))
    # Sorted, so that every run starts from the same vectors.
    gram = {g: i for i, g in enumerate(sorted(g for g, n in seen.items() if n >= least))}
    del seen
    per_word = [np.array([gram[g] for g in grams_of(w) if g in gram], dtype=np.int32)
                for w in words]
    gram_ids = np.concatenate(per_word)
    of = np.repeat(np.arange(len(words)), [len(x) for x in per_word])
    counts = np.array([len(grams_of(w)) for w in words])
    del per_word, words
    first = np.searchsorted(of, np.arange(len(counts) + 1))
    rows, label, owner = [], [], []
    for i, ids in enumerate(texts_ids):
        cut = np.full(-(-len(ids) // SPAN) * SPAN, -1)
        cut[:len(ids)] = ids
        rows.append(cut.reshape(-1, SPAN))
        label += [toxic[i]] * len(rows[-1])
        owner += [i] * len(rows[-1])
    passages, label, owner = np.concatenate(rows), np.array(label), np.array(owner)
    model = Model(gram_ids, first, counts, len(gram), rng)
    keep = np.ones(len(label), bool)
    for steps in (150, 100, 100):
        model.fit(passages[keep], label[keep], steps)
        per_gram = model.gram_weights()
        per_word = np.bincount(of, per_gram[gram_ids], len(counts)) / counts
        worth = np.where(passages >= 0, per_word[passages], 0).sum(1)
        order = np.lexsort((-worth, owner))
        first = order[np.r_[True, np.diff(owner[order]) > 0]]
        keep = (label == 0) & (rng.random(len(label)) < 0.3)
        keep[first] = True
    scorer = Scorer({g: float(per_gram[i]) for g, i in gram.items()})
    x, y = np.array([scorer.worst(t) for t in texts]), np.array(toxic, float)
    spread = x.std() or 1.0
    a = b = 0.0
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())  # either label is as likely
    for _ in range(1000):  # logistic regression on one number
        p = 1 / (1 + np.exp(-(a * x / spread + b)))
        a, b = a - np.sum(share * (p - y) * x / spread), b - np.sum(share * (p - y))
    scorer.scale, scorer.bias = a / spread, b
    return scorer


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int, id_col: str, text_col: str,
                    label_col: str) -> tuple[list[str], list[int]]:
    """At most ``each`` texts of either label, picked by a hash of their ids."""
    known = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).alias("_toxic")))
    pick = F.xxhash64(F.lit("sample"), id_col)
    chosen = known.filter("_toxic = 1").orderBy(pick, id_col).limit(each).unionByName(
        known.filter("_toxic = 0").orderBy(pick, id_col).limit(each))
    rows = sorted((t or "", y) for t, y in docs.select(id_col, text_col)
                  .join(F.broadcast(chosen), id_col).select(text_col, "_toxic").collect())
    return [t for t, _ in rows], [y for _, y in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, each: int = 1000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Add ``score``: how likely (0 to 1) each whole text is toxic.

    The model learns from at most ``each`` documents of either label in ``labels``; only their
    texts count, not where they come from. A null or empty text has no toxic passage and gets the
    lowest score. Without labels of both kinds, all scores are the same. A column ``score`` of
    ``docs`` is replaced.
    """
    scorer = train(*labelled_sample(docs, labels, each, id_col, text_col, label_col))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([scorer.score(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text_col)))
