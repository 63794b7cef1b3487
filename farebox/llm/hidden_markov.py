"""Scoring texts with a hidden Markov language model.

The model moves between hidden states from word to word, and every state has its
own distribution over all words.  Words that are at least one in
``FREQUENT_SHARE`` tokens have a probability of their own in each state; the
others share one per state, which they split by their counts in the corpus.
So what every task must know is bounded, while each word's count is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.session import Workspace

STATES = 8
ROUNDS = 3
# There are at most this many frequent words, whatever the corpus.
FREQUENT_SHARE = 200_000
# Tokens' worth of the plain word distribution mixed into each state's.
SMOOTHING = 100.0
SEED = 5
# Distinct words a task counts or remembers before it starts afresh.
WORDS_AT_ONCE = 300_000
TOKENS_AT_ONCE = 1 << 18
# The recursion runs over this many tokens in step, in all chunks at once.
CHUNK = 128

# Ends every text; no word holds white space.
END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    words.append(END)
    return words


def word_id(word: bytes) -> int:
    """A negative number from 63 bits of the word's hash."""
    return (xxhash.xxh64_intdigest(word) >> 1) - (1 << 63)


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """(word, n) of all tokens; each task adds up repeats before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            ids = np.fromiter(map(word_id, counts), np.int64, len(counts))
            return pa.record_batch({"word": ids, "n": np.fromiter(counts.values(), np.int64, len(counts))})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(tokens_of(value.as_py()))
                if len(counts) > WORDS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return df.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """``start[k]``, ``moves[i, k]``: chances to start in state k and to go there
    from i.  ``lift[c, k]``: how much likelier state k makes word c than the plain
    word distribution does; word 0 stands for all that are not frequent."""

    start: np.ndarray
    moves: np.ndarray
    lift: np.ndarray


class Path(NamedTuple):
    """Scaled forward recursion over a run of texts.  Arrays are laid out as
    (step, state, chunk), so that every step works on whole rows."""

    lift: np.ndarray
    first: np.ndarray
    before: np.ndarray
    transfer: np.ndarray
    forward: np.ndarray
    scale: np.ndarray


def first_model(share: np.ndarray, states: int, seed: int) -> Model:
    """States that like different words by chance, and are rarely left."""
    noise = np.exp(np.random.default_rng(seed).standard_normal((len(share), states)))
    noise[0] = 1.0
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, noise / (share @ noise))


def fitted(expected: np.ndarray, moved: np.ndarray, share: np.ndarray, smoothing: float) -> Model:
    """The model under which the expected counts are likeliest, smoothed."""
    totals = expected.sum(axis=0)
    lift = (expected + smoothing * share[:, None]) / (totals + smoothing) / share[:, None]
    moved = moved + 1.0
    moved /= moved.sum(axis=1, keepdims=True)
    return Model(moved[-1], moved[:-1], lift)


def step(model: Model, state: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Chances of the next states, for ``state[k, ..., chunk]``.  A text's first
    token starts afresh, whatever came before."""
    moved = (model.moves.T @ state.reshape(len(state), -1)).reshape(state.shape)
    if len(first):
        moved[..., first] = np.multiply.outer(model.start, state[..., first].sum(axis=0))
    return moved


def follow(model: Model, codes: np.ndarray, starts: np.ndarray) -> Path:
    """The forward recursion over all texts at once.

    Tokens are cut into chunks.  A first pass finds, for each chunk, how any
    state before it leads to the states after it; linking these gives the exact
    states before every chunk, from which a second pass runs in all of them.
    """
    states, chunks = len(model.start), -(-len(codes) // CHUNK)
    lift = np.ones((chunks * CHUNK, states))
    lift[: len(codes)] = model.lift[codes]
    lift = np.ascontiguousarray(lift.reshape(chunks, CHUNK, states).transpose(1, 2, 0))
    is_first = np.ones(chunks * CHUNK, bool)
    is_first[: len(codes)] = False
    is_first[starts] = True
    first = [np.flatnonzero(row) for row in is_first.reshape(chunks, CHUNK).T]

    transfer = np.repeat(np.eye(states)[:, :, None], chunks, axis=2)
    for at in range(CHUNK):
        transfer = step(model, transfer, first[at])
        transfer *= lift[at][:, None]
        transfer /= transfer.sum(axis=(0, 1))
    before = np.empty((states, chunks))
    before[:, 0] = model.start
    for at in range(1, chunks):
        reached = transfer[:, :, at - 1] @ before[:, at - 1]
        before[:, at] = reached / reached.sum()

    forward, scale = np.empty_like(lift), np.empty((CHUNK, chunks))
    state = before
    for at in range(CHUNK):
        state = step(model, state, first[at])
        state *= lift[at]
        scale[at] = state.sum(axis=0)
        state /= scale[at]
        forward[at] = state
    return Path(lift, first, before, transfer, forward, scale)


def log10_lifts(model: Model, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text (starting at ``starts``): log10 of how much likelier the model
    makes it than the plain word distribution does."""
    scale = follow(model, codes, starts).scale.T.ravel()[: len(codes)]
    return np.add.reduceat(np.log10(scale), starts)


def expected_counts(model: Model, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Baum-Welch: how often each state is expected to say each word, and to
    follow each state; the last row of the second counts starts of texts."""
    path = follow(model, codes, starts)
    states, chunks = path.before.shape
    after = np.ones((states, chunks))
    for at in range(chunks - 1, 0, -1):
        leads = path.transfer[:, :, at].T @ after[:, at]
        after[:, at - 1] = leads / leads.sum()

    posterior = path.forward
    moved = np.zeros((states + 1, states))
    for at in range(CHUNK - 1, -1, -1):
        ahead = path.lift[at] * after
        posterior[at] *= after
        posterior[at] /= posterior[at].sum(axis=0)
        came = path.forward[at - 1] if at else path.before
        ahead /= ((model.moves.T @ came) * ahead).sum(axis=0)
        after = model.moves @ ahead
        if len(path.first[at]):
            ahead[:, path.first[at]] = 0.0
            after[:, path.first[at]] = 1.0
            moved[-1] += posterior[at][:, path.first[at]].sum(axis=1)
        moved[:-1] += came @ ahead.T
    moved[:-1] *= model.moves
    moved[-1] -= (chunks * CHUNK - len(codes)) * model.start
    posterior = posterior.transpose(1, 2, 0).reshape(states, -1)[:, : len(codes)]
    said = np.stack([np.bincount(codes, row, len(model.lift)) for row in posterior], axis=1)
    return said, moved


def runs(texts: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coded texts put end to end, with the starts of each, some at a time."""
    codes = texts.flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(texts).to_numpy())
    at = begin = 0
    while at < len(ends):
        upto = max(at + 1, np.searchsorted(ends, begin + TOKENS_AT_ONCE, "right"))
        starts = np.concatenate([[begin], ends[at : upto - 1]])
        yield codes[begin : ends[upto - 1]], starts - begin
        at, begin = upto, ends[upto - 1]


def code_texts(text: Column, frequent: np.ndarray, spark: SparkSession) -> Column:
    """Each text's tokens as places in ``frequent`` (from 1; 0 for all others),
    and the ids of the others."""
    shared = spark.sparkContext.broadcast({int(word): at for at, word in enumerate(frequent, 1)})

    class Codes(dict):
        def __missing__(self, word: bytes) -> int:
            number = word_id(word)
            self[word] = code = shared.value.get(number, number)
            return code

    seen = Codes()

    @arrow_udf("struct<codes: array<int>, others: array<long>>")
    def coded(texts: pa.Array) -> pa.Array:
        codes, others = [], []
        for value in texts:
            tokens = tokens_of(value.as_py())
            found = np.fromiter(map(seen.__getitem__, tokens), np.int64, len(tokens))
            codes.append(np.maximum(found, 0).astype(np.int32))
            others.append(found[found < 0])
            if len(seen) > WORDS_AT_ONCE:
                seen.clear()
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.list_(pa.int32())), pa.array(others, pa.list_(pa.int64()))], names=["codes", "others"]
        )

    return coded(text)


def train(coded: DataFrame, share: np.ndarray, states: int, rounds: int, smoothing: float, seed: int) -> Model:
    """Baum-Welch over all of ``coded(codes)``: every task adds up the expected
    counts of its texts, and their sums make the next model.  What reaches the
    driver is one row per frequent word and state, of which there is a limit."""
    columns = [f"s{k}" for k in range(states)]
    context = coded.sparkSession.sparkContext
    model = first_model(share, states, seed)
    for _ in range(rounds):
        shared = context.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            said, moved = np.zeros((len(share), states)), np.zeros((states + 1, states))
            for batch in batches:
                for codes, starts in runs(batch.column(0)):
                    more_said, more_moved = expected_counts(shared.value, codes, starts)
                    said += more_said
                    moved += more_moved
            rows = np.concatenate([said, moved])
            held = np.flatnonzero(rows.any(axis=1))
            yield pa.record_batch([pa.array(held), *rows[held].T.copy()], names=["row", *columns])

        partial = coded.select("codes").mapInArrow(count, "row long, " + ", ".join(f"{c} double" for c in columns))
        sums = partial.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        rows = np.zeros((len(share) + states + 1, states))
        rows[sums["row"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        model = fitted(rows[: len(share)], np.maximum(rows[len(share) :], 0.0), share, smoothing)
    return model


def score_codes(codes: Column, share: np.ndarray, model: Model, spark: SparkSession) -> Column:
    """Per text: tokens, frequent ones and their log10 share of the corpus, and
    the log10 lift that the model gives the whole text."""
    shared = spark.sparkContext.broadcast((np.log10(np.concatenate([[1.0], share[1:]])), model))

    @arrow_udf("struct<n_tokens: long, n_frequent: long, frequent: double, lift: double>")
    def scored(texts: pa.Array) -> pa.Array:
        logs, model = shared.value
        parts = [
            (np.diff(starts, append=len(codes)), np.add.reduceat((codes > 0).astype(np.int64), starts),
             np.add.reduceat(logs[codes], starts), log10_lifts(model, codes, starts))
            for codes, starts in runs(texts)
        ]
        fields = [np.concatenate(field) for field in zip(*parts)] if parts else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.array(field, kind) for field, kind in zip(fields, types)],
            names=["n_tokens", "n_frequent", "frequent", "lift"],
        )

    return scored(codes)


def score_texts(
    df: DataFrame,
    key: str,
    text: str,
    held_out: Column,
    states: int = STATES,
    rounds: int = ROUNDS,
    smoothing: float = SMOOTHING,
    seed: int = SEED,
) -> DataFrame:
    """Log10 probability of every text under a model of those not held out.

    Returns one row per row of ``df``: its ``key``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that the model's texts hold),
    ``train_tokens`` (all of these), ``base_score`` (each token by itself, by
    its count plus one) and ``score``.  Repeated rows and keys count and come
    back as often as they are there.  NULL and empty texts consist of their end;
    NULL in ``held_out`` means no.  With nothing to learn from, all tokens are
    equally new and both scores are 0.
    """
    spark = df.sparkSession
    work = Workspace(spark, "language-model")
    texts = df.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    vocabulary = work.save(word_counts(texts.filter("not held_out"), "text"), "vocabulary")
    tokens, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chances = tokens + words + 1
    frequent = vocabulary.filter(F.col("n") * FREQUENT_SHARE >= tokens).orderBy("word").toArrow()
    share = np.concatenate([[0.0], (frequent["n"].to_numpy() + 1) / chances])
    share[0] = 1 - share.sum()

    coded = work.save(texts.select(
        F.monotonically_increasing_id().alias("number"), "key", "held_out",
        code_texts(F.col("text"), frequent["word"].to_numpy(), spark).alias("coded"),
    ).select("number", "key", "held_out", "coded.codes", "coded.others"), "coded")
    model = train(coded.filter("not held_out"), share, states, rounds, smoothing, seed)

    # Only words that are not frequent are looked up by a join, so none is hot.
    rare = coded.select("number", F.explode("others").alias("word")).join(vocabulary, "word", "left")
    rare = rare.groupBy("number").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(chances)))).alias("rare"), F.count("n").alias("n_rare")
    )
    scored = coded.select("number", "key", "held_out", score_codes(F.col("codes"), share, model, spark).alias("s"))
    base = F.col("s.frequent") + F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "number", "left").select(
        F.col("key").alias(key), "held_out", "s.n_tokens", (F.col("s.n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("s.lift")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(documents, "doc_id", "text", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
