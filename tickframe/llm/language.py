"""Scores texts with an n-gram model that is learned from the corpus itself.

The probability of a token is a mixture of its maximum-likelihood estimates after the tokens
before it, after fewer of them, after none, and of one share for every known token. How much
each estimate counts depends on how often its context was seen. These weights are learned by
expectation maximisation on a tenth of the texts to learn from, with counts from which that
tenth is deleted; the scores then use the counts of all texts to learn from.

Tokens are runs of anything but ASCII white space, with A-Z as a-z, and one end after each
text. Texts of null or without words have only the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.blocks import BATCH_WORDS, batch_ids, pack, range_bits, ranges, unpack
from tickframe.llm.shared import stored
from tickframe.llm.words import PLAIN, hashed_words, mix

#: How a batch's texts take part: counted, deleted from the counts that weights are learned on, only scored
COUNTED, DELETED, SCORED = 0, 1, 2
DELETED_SHARE = 10
#: Marks that stand for the end of a text and for what precedes its first word
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Likelihood ratios are counted in steps of half a power of two, from 2**-63 to 2**63
_STEPS, _ZERO = 2, 128

BATCH = "batch long, role int, doc_ids array<long>, ends array<int>, vocabulary binary, words binary"
REQUEST = "range long, batch long, role int, keys binary, counts binary"
ANSWER = "batch long, range long, counts binary, rest binary, known long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, learn: Column, order: int = 2, batch_words: int = BATCH_WORDS) -> DataFrame:
    """Log probabilities (base 10) of every text of ``docs`` (doc_id long, text).

    ``learn`` says which texts the model learns from. ``order`` is the longest run of tokens
    that it counts, 1 to 3; runs of 3 take twice the room of runs of 2 while they are counted.
    Returns doc_id, held_out (not learned from), n_tokens, n_known (tokens that occur in what
    was learned from), train_tokens, base_score (each token by its own frequency plus one) and
    score (the mixture). Repeated rows are scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    learned = F.coalesce(learn, F.lit(False))
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(DELETED_SHARE)) == 0
    role = F.when(~learned, SCORED).when(part, DELETED).otherwise(COUNTED)
    batches = stored(docs.select("doc_id", "text", role.alias("role")).mapInArrow(
        lambda rows: _batches(rows, batch_words), BATCH))

    size = F.array_max("ends").cast("long")
    seen = {r.role: (r.tokens, r.texts) for r in
            batches.groupBy("role").agg(F.sum(size).alias("tokens"), F.sum(F.size("doc_ids")).alias("texts")).collect()}
    counted, deleted = seen.get(COUNTED, (0, 0)), seen.get(DELETED, (0, 0))
    total = (counted[0] + deleted[0], counted[1] + deleted[1])
    bits = range_bits(order * sum(tokens for tokens, _ in seen.values()))
    requests = batches.mapInArrow(lambda rows: _requests(rows, order, bits), REQUEST)
    answers = stored(requests.groupBy("range").applyInArrow(_answer, ANSWER))
    known = answers.where("batch is null").agg(F.sum("known")).first()[0] or 0

    def joined(chosen: DataFrame, work, schema: str) -> DataFrame:
        return (chosen.groupBy("batch").cogroup(answers.where("batch is not null").groupBy("batch"))
                .applyInArrow(lambda rows, found: work(rows, found), schema))

    cells = joined(batches.where(F.col("role") == DELETED),
                   lambda rows, found: _cells(rows, found, order, counted, known), "cell long, n long")
    # Ratios are rounded, so the cells are as many at most as there are combinations of them.
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(found["cell"].to_numpy(np.int64), found["n"].to_numpy(np.float64), order)
    scores = joined(batches, lambda rows, found: _scores(rows, found, order, total, known, weights),
                    SCORES + ", held_out boolean")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total[0]).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _batches(rows: Iterator[pa.RecordBatch], batch_words: int) -> Iterator[pa.RecordBatch]:
    """Texts of one role together, as numbers of words in the batch's own vocabulary."""
    ids = batch_ids()
    open_batches: dict[int, list] = {}

    def close(role: int) -> pa.RecordBatch:
        doc_ids, words, sizes = zip(*open_batches.pop(role), strict=True)
        vocabulary, numbers = np.unique(np.concatenate(words), return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "batch": [next(ids)], "role": pa.array([role], pa.int32()), "doc_ids": pa.ListArray.from_arrays([0, sum(map(len, doc_ids))], pa.concat_arrays(doc_ids)),
            "ends": pa.array([np.cumsum(np.concatenate(sizes), dtype=np.int32)]),
            "vocabulary": [pack(vocabulary)], "words": [pack(numbers.astype(np.uint32))]})

    for batch in rows:
        roles = batch.column("role").to_numpy()
        for role in np.unique(roles).tolist():
            part = batch.filter(pa.array(roles == role))
            for at, starts, words in hashed_words(part.column("text"), PLAIN):
                sizes = np.diff(starts) + 1
                kept = open_batches.setdefault(role, [])
                kept.append((part.column("doc_id")[at : at + len(sizes)], np.insert(words, starts[1:], END), sizes))
                if sum(len(w) for _, w, _ in kept) >= batch_words:
                    yield close(role)
    for role in list(open_batches):
        yield close(role)


def _runs(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of 1 to ``order`` tokens that end at each token, and each token's place in its text."""
    words = unpack(row["vocabulary"], np.uint64)[unpack(row["words"], np.uint32)]
    ends = np.asarray(row["ends"], np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    place = np.arange(len(words)) - np.repeat(starts, ends - starts)
    padded = np.concatenate((np.full(order, START), words))
    keys, run = np.empty((order, len(words)), np.uint64), words
    for k in range(order):
        if k:
            before = np.where(place >= k, padded[order - k : order - k + len(words)], START)
            run = mix(run * _STEP + before)
        keys[k] = run & ~np.uint64(3) | np.uint64(k)
    return keys, place


def _requests(rows: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row in batch.to_pylist():
            keys, counts = np.unique(_runs(row, order)[0], return_counts=True)
            for owner, part in ranges(keys, bits):
                yield pa.RecordBatch.from_pydict({
                    "range": [owner], "batch": [row["batch"]], "role": pa.array([row["role"]], pa.int32()),
                    "keys": [pack(keys[part])], "counts": [pack(counts[part].astype(np.uint32))]})


def _answer(requests: pa.Table) -> pa.Table:
    """Per batch its keys' counts in all texts to learn from, for deleted texts also in the rest
    of these; and one row with the number of different known tokens."""
    rows = requests.select(["batch", "role", "keys", "counts"]).to_pylist()
    parts = [unpack(r.pop("keys"), np.uint64) for r in rows]
    keys, number = np.unique(np.concatenate(parts), return_inverse=True)
    sums = np.zeros((2, len(keys)), np.int64)
    numbers = np.split(number, np.cumsum([len(p) for p in parts])[:-1])
    for row, mine in zip(rows, numbers, strict=True):
        if row["role"] != SCORED:  # a batch holds a key once, so no sum is lost
            sums[row["role"], mine] += unpack(row.pop("counts"), np.uint32)
    total = sums.sum(axis=0)
    owner = requests.column("range")[0].as_py()
    known = int(np.count_nonzero(total[keys & np.uint64(3) == 0]))
    answers = [{"batch": r["batch"], "range": owner, "counts": pack(total[mine]), "known": None,
                "rest": pack(sums[COUNTED, mine]) if r["role"] == DELETED else None}
               for r, mine in zip(rows, numbers, strict=True)]
    return pa.Table.from_pylist(
        [*answers, {"batch": None, "range": owner, "counts": None, "rest": None, "known": known}],
        pa.schema({"batch": pa.int64(), "range": pa.int64(), "counts": pa.binary(), "rest": pa.binary(), "known": pa.int64()}))


def _estimates(row: dict, answers: pa.Table, column: str, order: int, seen: tuple[int, int],
               known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its count, its estimates from the shortest context on, and the class of its longest known context."""
    keys, place = _runs(row, order)
    order_of = np.argsort(answers.column("range").to_numpy())
    found = answers.column(column).to_pylist()
    counts = np.concatenate([unpack(found[i], np.int64) for i in order_of])
    counts = counts[np.unique(keys, return_inverse=True)[1].reshape(keys.shape)]
    tokens, texts = seen
    estimates = np.zeros((order + 1, len(place)))
    estimates[0] = 1 / (known + 1)
    estimates[1] = counts[0] / max(tokens, 1)
    kind = np.zeros(len(place), np.int64)
    for k in range(1, order):
        context = np.where(place > 0, np.roll(counts[k - 1], 1), texts)
        estimates[k + 1] = counts[k] / np.maximum(context, 1)
        kind = np.where(context > 0, k * 64 + np.frexp(context)[1], kind)
    return counts[0], estimates, kind


def _cells(rows: pa.Table, answers: pa.Table, order: int, seen: tuple[int, int], known: int) -> pa.Table:
    """How many tokens have which estimates, rounded, relative to the share of every token."""
    cells = np.zeros(0, np.int64)
    for row in rows.to_pylist():
        _, estimates, cells = _estimates(row, answers, "rest", order, seen, known)
        with np.errstate(divide="ignore"):
            ratios = np.log2(estimates[1:] / estimates[0]) * _STEPS
        steps = np.where(estimates[1:] > 0, np.clip(np.rint(np.nan_to_num(ratios)), 1 - _ZERO, _ZERO - 1) + _ZERO, 0)
        for k in range(order):
            cells = cells << 8 | steps[k].astype(np.int64)
    cells, n = np.unique(cells, return_counts=True)
    return pa.table({"cell": cells, "n": n.astype(np.int64)})


def learn_weights(cells: np.ndarray, n: np.ndarray, order: int, turns: int = 100) -> np.ndarray:
    """Mixture weights per class of context by expectation maximisation.

    Each class starts from, and is drawn slightly to, the weights of all classes with as long
    a context, so that a class with few tokens or none has usable weights too.
    """
    kinds = cells >> 8 * order
    steps = np.stack([cells >> 8 * (order - 1 - k) & 255 for k in range(order)], axis=1)
    ratios = np.hstack([np.ones((len(cells), 1)), np.where(steps > 0, np.exp2((steps - _ZERO) / _STEPS), 0)])
    weights = np.zeros((order * 64, order + 1))

    def fit(chosen: np.ndarray, start: np.ndarray, pull: float) -> np.ndarray:
        mine, share = ratios[chosen], start
        for _ in range(turns):
            parts = mine * share
            gained = (parts * (n[chosen] / parts.sum(axis=1))[:, None]).sum(axis=0) + pull * start
            share = gained / gained.sum()
        return share

    for length in range(order):
        usable = np.arange(order + 1) <= length + 1
        pooled = fit(kinds // 64 == length, usable / usable.sum(), 1.0)
        for kind in range(length * 64, length * 64 + 64):
            weights[kind] = fit(kinds == kind, pooled, 10.0)
    return weights


def _scores(rows: pa.Table, answers: pa.Table, order: int, seen: tuple[int, int], known: int,
            weights: np.ndarray) -> pa.Table:
    results = []
    for row in rows.to_pylist():
        counts, estimates, kind = _estimates(row, answers, "counts", order, seen, known)
        mixed = np.einsum("kt,tk->t", estimates, weights[kind])
        ends = np.asarray(row["ends"], np.int64)
        starts = np.concatenate(([0], ends[:-1]))
        results.append(pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": ends - starts,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((counts + 1) / (seen[0] + known + 1)), starts),
            "score": np.add.reduceat(np.log10(mixed), starts),
            "held_out": np.full(len(ends), row["role"] == SCORED)}))
    return pa.concat_tables(results)
