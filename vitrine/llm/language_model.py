"""Score texts with a hierarchical Pitman-Yor language model.

Every token is predicted from the word before it.  Each word of the training
texts has a restaurant for what follows it, so the model grows with the corpus,
and all these restaurants order from one shared parent, whose own base gives
every word, and one more for all unseen ones, the same share.  Each table sends
one customer to the parent.  Gibbs sweeps draw how many tables each dish has,
and the predictive probabilities are averaged over the sweeps after the first.

Given a gamma variable for each restaurant, the tables of its dishes do not
depend on each other.  Rows are therefore (context, word) pairs and not whole
restaurants, and a frequent context is spread over many tasks.  A dish with
one customer has one table, so only pairs met again take part in the sweeps.

Words are told apart by 64-bit hashes.  Texts, words and pairs are kept in
blocks of some megabytes, as arrays.  Texts ask the parts that hold their words
and pairs, so that only pairs met again have to be stored, and the answers come
in the order asked.

Defined results for odd rows: a null text counts as empty and has just its end;
repeated rows are scored each; a row without a ``doc_id`` belongs to the
training part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import ScratchTables, stored
from vitrine.session import pages_at_once

END = b"\n"  # no word holds a blank
DISCOUNT, STRENGTH = 0.75, 1.0
TEXTS_AT_ONCE = 64
BLOCK_BYTES = 4_000_000
BLOCKS_AT_ONCE = 32
PART_BYTES = 4_000_000
PAIR_SLICES, TEXT_SLICES = 2, 3  # pairs and texts are moved in so many goes, each of which needs disk
EXACT = 256  # dishes with more customers are seated in groups

BLOCKS = "part long, source long, kind string, arrays array<binary>"
ARROW_BLOCKS = pa.schema(
    {"part": pa.int64(), "source": pa.int64(), "kind": pa.string(), "arrays": pa.list_(pa.binary())}
)
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
Block = tuple  # (part, source, kind, *arrays)


def word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def words_of(text: bytes | None) -> list[bytes]:
    """A text's words, A-Z in lower case, and its end."""
    return [*(text or b"").lower().split(), END]


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """One well-mixed 64-bit number for each row of ``parts``."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = (out ^ np.asarray(part).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        out ^= out >> np.uint64(31)
    return out


def uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Random numbers between 0 and 1 that depend on ``parts`` alone."""
    return ((mixed(*parts) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def packed(values: np.ndarray) -> bytes:
    """``values`` in the narrowest type that holds them, after the type's letter."""
    kind = values.dtype
    if kind.kind != "f":
        kind = np.dtype("int64") if values.min(initial=0) < 0 else np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, chr(data[0]), offset=1)
    return values.astype(float if values.dtype.kind == "f" else np.int64)


def to_arrow(blocks: Iterable[Block]) -> pa.Table:
    blocks = list(blocks)
    columns = [[b[i] for b in blocks] for i in range(3)] + [[list(map(packed, b[3:])) for b in blocks]]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_BLOCKS)], schema=ARROW_BLOCKS)


def from_arrow(rows: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    for part, source, kind, arrays in zip(*(c for c in rows.columns)):
        yield part.as_py(), source.as_py(), kind.as_py(), *map(unpacked, arrays.as_py())


def each_block(blocks: DataFrame, change: Callable[..., Iterable[Block]]) -> DataFrame:
    """What ``change`` makes of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in from_arrow(batch):
                yield from to_arrow(change(*block)).to_batches()

    return blocks.mapInArrow(run, BLOCKS)


def by_kind(rows: pa.Table) -> dict[str, dict[int, list[np.ndarray]]]:
    """Arrays of a part's blocks by kind and source."""
    found = defaultdict(dict)
    for _, source, kind, *arrays in from_arrow(rows):
        found[kind][source] = arrays
    return found


def each_part(blocks: DataFrame, change: Callable[[int, dict], Iterable[Block]]) -> DataFrame:
    """What ``change`` makes of all blocks of a part, given by kind and source."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return to_arrow(change(key[0].as_py(), by_kind(table)))

    return blocks.groupBy("part").applyInArrow(run, BLOCKS)


def dealt(keys: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Each part with the rows whose keys belong there."""
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, starts[1:])))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of some megabytes of text: its distinct words, and tokens that number these."""

    def block(number: int, rows: pa.Table) -> Block:
        texts = [words_of(t) for t in rows["text"].to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        tokens = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
        words, place = np.unique(np.fromiter(map(word_hash, numbers), np.int64, len(numbers)), return_inverse=True)
        tokens = place[tokens]
        doc_id, held_out = rows["doc_id"], rows["held_out"]
        return (number, number, "texts", words, tokens, lengths, held_out.to_numpy().astype(int),
                doc_id.fill_null(0).to_numpy(), doc_id.is_null().to_numpy().astype(int))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                waiting.append(batch.slice(start, TEXTS_AT_ONCE))
                size += pc.sum(pc.binary_length(waiting[-1]["text"])).as_py() or 0
                if size >= BLOCK_BYTES:
                    yield from to_arrow([block(number, pa.Table.from_batches(waiting))]).to_batches()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield from to_arrow([block(number, pa.Table.from_batches(waiting))]).to_batches()

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, BLOCKS)


def successions(words: np.ndarray, tokens: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, ...]:
    """(context, word, n in training) of a block's distinct pairs, and each token's pair."""
    # Texts follow each other's ends, as every text starts after one.
    context = np.concatenate([np.searchsorted(words, [word_hash(END)]), tokens[:-1]])
    distinct, pair = np.unique(context * len(words) + tokens, return_inverse=True)
    return *np.divmod(distinct, len(words)), np.bincount(pair[trained], minlength=len(distinct)), pair


@cache
def log_seatings() -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, for n up to EXACT."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[0, 0] = 0
    for n in range(1, EXACT + 1):
        t = np.arange(1, n + 1)
        joined = np.log(np.maximum(n - 1 - DISCOUNT * t, 1e-300)) + out[n - 1, 1 : n + 1]
        out[n, 1 : n + 1] = np.logaddexp(out[n - 1, :n], joined)
    return out


def draw_tables(customers: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Number of tables of each dish, given the weight of opening one.

    Up to ``EXACT`` customers it is drawn from its distribution given all other
    dishes.  More come in groups of an eighth of those seated, within which the
    odds hardly change.
    """
    tables = np.ones(len(customers), np.int64)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, rows in zip(sizes.tolist(), np.split(order, starts[1:])):
        if 1 < n <= EXACT:
            odds = log_seatings()[n, 1 : n + 1] + np.log(weight[rows, None]) * np.arange(1, n + 1)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[rows] = 1 + (odds < chance[rows, None] * odds[:, -1:]).sum(axis=1)
    for row in np.flatnonzero(customers > EXACT):
        rng, seated, own = np.random.default_rng(int(chance[row] * (1 << 53))), 1, 1
        while seated < customers[row]:
            group = min(customers[row] - seated, max(1, seated // 8))
            own += rng.binomial(group, weight[row] / (weight[row] + seated - DISCOUNT * own))
            seated += group
        tables[row] = own
    return tables


def draw_openness(tables: np.ndarray, *key: np.ndarray | int) -> np.ndarray:
    """Gamma variable of each restaurant, given its tables, times the discount."""
    shape = STRENGTH / DISCOUNT + tables - 1 / 3
    out, left, trial = np.zeros(len(tables)), np.arange(len(tables)), 0
    while len(left):
        a, b, c = (uniform(*(k[left] if isinstance(k, np.ndarray) else k for k in key), trial, i) for i in range(3))
        normal, size = np.sqrt(-2 * np.log(a)) * np.cos(2 * np.pi * b), shape[left]
        cube = np.maximum(1 + normal / np.sqrt(9 * size), 1e-100) ** 3
        good = np.log(c) < normal**2 / 2 + size * (1 - cube + np.log(np.maximum(cube, 1e-300)))
        out[left[good]] = DISCOUNT * (size * cube)[good]
        left, trial = left[~good], trial + 1
    return out

def count_pairs(texts: DataFrame, parts: int, piece: int) -> DataFrame:
    """Pairs met in training that more than one token or block has, for each part.

    Each block of texts is told which of its pairs these are.  A pair that is
    not among them has in training the tokens that its block has, one at most.
    """

    def send(_, source, kind, words, tokens, lengths, held_out, *ids):
        context, word, n, _ = successions(words, tokens, np.repeat(held_out == 0, lengths))
        for part, rows in dealt(mixed(words[context], words[word]), parts):
            if part % PAIR_SLICES == piece:
                yield part, source, "pairs", words[context[rows]], words[word[rows]], n[rows]

    def meet(part, found):
        context, word, n = map(np.concatenate, zip(*found["pairs"].values()))
        _, pair, blocks = np.unique(mixed(context, word), return_inverse=True, return_counts=True)
        one = np.zeros(len(blocks), np.int64)
        one[pair] = np.arange(len(pair))
        total = np.bincount(pair, n).astype(np.int64)
        shared = (total > 1) | (total == 1) & (blocks > 1)
        number, one = np.cumsum(shared) - 1, one[shared]
        yield part, part, "pairs", *words_in(context[one], word[one]), total[shared], 0 * one
        start = 0
        for source, (_, _, own) in found["pairs"].items():
            of_block = pair[start : start + len(own)]
            at, start = np.flatnonzero(shared[of_block]), start + len(own)
            yield part, source, "places", at, number[of_block[at]]

    return each_part(each_block(texts, send), meet)


def words_in(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words of some pairs, with the places of each pair's two."""
    words, place = np.unique(np.concatenate([context, word]), return_inverse=True)
    return words, place[: len(word)], place[len(word) :]


def count_words(texts: DataFrame, pairs: DataFrame, parts: int) -> DataFrame:
    """Words of each part with their tokens in training, and those outside the counted pairs.

    Everyone who asked is noted with the places of the words, in the order asked.
    """

    def of_texts(_, source, kind, words, tokens, lengths, held_out, *ids):
        n = np.bincount(tokens[np.repeat(held_out == 0, lengths)], minlength=len(words))
        for part, rows in dealt(mixed(words), parts):
            yield part, source, "texts", words[rows], n[rows], 0 * rows, 0 * rows

    def of_pairs(_, source, kind, words, first, second, n, kept):
        sums = [np.bincount(x, n, len(words)).astype(np.int64) for x in (first, second)]
        for part, rows in dealt(mixed(words), parts):
            yield part, source, "pairs", words[rows], 0 * rows, sums[0][rows], sums[1][rows]

    def meet(part, found):
        asked = [(kind, source, *arrays) for kind in found for source, arrays in found[kind].items()]
        words, place = np.unique(np.concatenate([a[2] for a in asked]), return_inverse=True)
        n, first, second = (
            np.bincount(place, np.concatenate([a[i] for a in asked]), len(words)).astype(np.int64) for i in (3, 4, 5)
        )
        yield part, part, "words", words, n, n - first, n - second
        yield part, part, "sums", np.array([n.sum(), (n > 0).sum()])
        ends = np.cumsum([len(a[2]) for a in asked])
        for (kind, source, *_), places in zip(asked, np.split(place, ends[:-1])):
            yield part, source, kind, places

    return each_part(each_block(texts, of_texts).unionByName(each_block(pairs, of_pairs)), meet)


def seat_pairs(pairs: DataFrame, menus: DataFrame, parts: int, parent: tuple[float, float], keep: bool, *key: int) -> DataFrame:
    """Pairs with their tables drawn anew, and the sums of these for the parts of the words."""

    def seat(part, found):
        words, first, second, n, kept = found["pairs"][part]
        openness, ordered, own = np.zeros((3, len(words)))
        asked = dealt(mixed(words), parts)
        for source, rows in asked:
            openness[rows], ordered[rows], own[rows] = found["menus"][source]
        menu = (ordered - DISCOUNT * own + parent[0]) / parent[1]
        drawn = draw_tables(n, openness[first] * menu[second], uniform(words[first], words[second], *key))
        yield part, part, "pairs", words, first, second, n, kept + drawn * keep
        sums = [np.bincount(x, drawn, len(words)).astype(np.int64) for x in (first, second)]
        for source, rows in asked:
            yield source, part, "drawn", sums[0][rows], sums[1][rows]

    return each_part(pairs.unionByName(menus), seat)


def seat_words(words: DataFrame, places: DataFrame, drawn: DataFrame, keep: bool, root: float, seed: int, sweep: int) -> DataFrame:
    """Words with the tables of their restaurants and at the parent, and what the pairs need of these."""

    def seat(part, found):
        word, n, first, second, *history = found["words"][part]
        tables, ordered = first.copy(), second.copy()
        for source, sums in found["drawn"].items():
            rows = found["pairs"][source][0]
            tables[rows] += sums[0]
            ordered[rows] += sums[1]
        # The parent's customers are the tables of all restaurants.
        own, again = np.minimum(ordered, 1), np.flatnonzero(ordered > 1)
        own[again] = draw_tables(ordered[again], np.full(len(again), root), uniform(0, word[again], seed, sweep, 1))
        yield part, part, "words", word, n, first, second, *history, *[tables, ordered, own] * keep
        yield part, part, "sums", np.array([ordered.sum(), own.sum()])
        asked = np.zeros(len(word), bool)
        for (rows,) in found["pairs"].values():
            asked[rows] = True
        openness = np.zeros(len(word))
        openness[asked] = draw_openness(tables[asked], word[asked], seed, sweep + 1)
        for source, (rows,) in found["pairs"].items():
            yield source, part, "menus", openness[rows], ordered[rows], own[rows]

    return each_part(words.unionByName(places).unionByName(drawn), seat)


def first_menus(words: DataFrame, seed: int) -> DataFrame:
    """What the pairs need of their words before any table is known."""

    def send(part, found):
        openness = draw_openness(np.zeros(len(found["words"][part][0])), found["words"][part][0], seed, 0)
        for source, (rows,) in found["pairs"].items():
            yield source, part, "menus", openness[rows], 0 * rows, 0 * rows

    return each_part(words, send)


def is_held_out(doc_id: Column) -> Column:
    """One document in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def of_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.where(F.col("kind").isin(*kinds))


def totals(blocks: DataFrame) -> list[int]:
    """Sums over all parts of the numbers in their blocks."""
    return [sum(x) for x in zip(*(unpacked(r[0][0]).tolist() for r in blocks.select("arrays").collect()))]


def score_texts(docs: DataFrame, sweeps: int = 6, burn_in: int = 2, seed: int = 0) -> DataFrame:
    """Log10 probabilities of every row of ``docs``, learned from those not held out.

    Columns: doc_id, held_out, n_tokens, n_known (seen in training),
    train_tokens, base_score (word frequencies with one added) and score.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), is_held_out(F.col("doc_id")).alias("held_out")
    )
    with ScratchTables(docs.sparkSession) as tables:
        texts = tables.put("texts", text_blocks(docs))
        with pages_at_once(docs.sparkSession, BLOCKS_AT_ONCE):
            scores = score_blocks(tables, texts, sweeps, burn_in, seed)
            return stored(scores, "text-scores")


def score_blocks(tables: ScratchTables, texts: DataFrame, sweeps: int, burn_in: int, seed: int) -> DataFrame:
    """Scores of the documents of all blocks, by Gibbs sweeps over the pairs met again."""
    size = texts.agg(F.sum(F.length(F.col("arrays")[1]))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    counted = [tables.put(f"pairs-{i}", count_pairs(texts, parts, i)) for i in range(PAIR_SLICES)]
    pairs = tables.put("seats", of_kind(reduce(DataFrame.unionByName, counted), "pairs"))
    places = [tables.put(f"pairs-{i}", of_kind(c, "places")) for i, c in enumerate(counted)]
    places = reduce(DataFrame.unionByName, places)
    known = tables.put("words", count_words(texts, pairs, parts))
    tokens, distinct = totals(of_kind(known, "sums")) or (0, 0)
    flat = 1 / (distinct + 1)
    words, menus = of_kind(known, "words"), first_menus(of_kind(known, "words", "pairs"), seed)
    customers, root_tables, parents = 0, 0, []
    for sweep in range(sweeps):
        keep = sweep >= burn_in
        parent = ((STRENGTH + DISCOUNT * root_tables) * flat, STRENGTH + customers)
        seats = tables.put("seats", seat_pairs(pairs, menus, parts, parent, keep, seed, sweep))
        weight = draw_openness(np.array([root_tables]), 0, seed, sweep, 1)[0] * flat
        seated = seat_words(words, of_kind(known, "pairs"), of_kind(seats, "drawn"), keep, weight, seed, sweep)
        seated = tables.put("tables", seated)
        customers, root_tables = totals(of_kind(seated, "sums")) or (0, 0)
        pairs, words, menus = of_kind(seats, "pairs"), of_kind(seated, "words"), of_kind(seated, "menus")
        parents += [((STRENGTH + DISCOUNT * root_tables) * flat, STRENGTH + customers)] * keep

    # The texts need no more than the numbers found, in the order they asked.
    pairs = tables.put("seats", pairs.withColumn("arrays", F.slice("arrays", 4, 2)))
    numbers = F.filter("arrays", lambda _, i: (i == 1) | (i > 3))
    words = tables.put("tables", words.withColumn("arrays", numbers))
    known = tables.put("words", of_kind(known, "texts"))

    def tell_words(part, found):
        n, *history = found["words"][part]
        for source, (rows,) in found["texts"].items():
            yield source, part, "words", n[rows], *(h[rows] for h in history)

    def tell_pairs(part, found):
        n, kept = found["pairs"][part]
        for source, (at, rows) in found["places"].items():
            yield source, part, "pairs", at, n[rows], kept[rows]

    def score(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return score_block(key[0].as_py(), by_kind(table), parts, tokens, distinct, parents)

    scores = []
    for i in range(TEXT_SLICES):
        here = F.pmod(F.hash("source"), F.lit(TEXT_SLICES)) == i
        told = each_part(words.unionByName(known.where(here)), tell_words).unionByName(
            each_part(pairs.unionByName(places.where(here)), tell_pairs))
        found = texts.where(here).unionByName(told).groupBy("part").applyInArrow(score, SCORES)
        scores.append(tables.put(f"scores-{i}", found))
    return reduce(DataFrame.unionByName, scores)


def score_block(
    number: int, found: dict, parts: int, total: int, distinct: int, parents: list[tuple[float, float]]
) -> pa.Table:
    """Scores of a block's documents, given what all parts know of its words and pairs."""
    words, tokens, lengths, held_out, doc_id, no_id = found["texts"][number]
    context, word, n, pair = successions(words, tokens, np.repeat(held_out == 0, lengths))
    kept = n * len(parents)
    for part, rows in dealt(mixed(words[context], words[word]), parts):
        if part in found["pairs"]:
            at, n[rows[at]], kept[rows[at]] = found["pairs"][part]
    count, history = np.zeros(len(words), np.int64), np.zeros((3 * len(parents), len(words)), np.int64)
    for part, rows in dealt(mixed(words), parts):
        count[rows], *history[:, rows] = found["words"][part]

    score = (n - DISCOUNT * kept / len(parents)) / (STRENGTH + count[context])
    for (new, customers), tables, ordered, own in zip(parents, history[::3], history[1::3], history[2::3]):
        backoff = (STRENGTH + DISCOUNT * tables) / (STRENGTH + count)
        menu = (ordered - DISCOUNT * own + new) / customers
        score += backoff[context] * menu[word] / len(parents)
    text = np.repeat(np.arange(len(lengths)), lengths)
    base = np.log10((count + 1) / (total + distinct + 1))
    return pa.table({
        "doc_id": pa.array(doc_id, mask=no_id > 0),
        "held_out": held_out > 0,
        "n_tokens": lengths,
        "n_known": np.bincount(text, count[tokens] > 0).astype(np.int64),
        "train_tokens": np.full(len(lengths), total),
        "base_score": np.bincount(text, base[tokens]),
        "score": np.bincount(text, np.log10(score)[pair]),
    })
