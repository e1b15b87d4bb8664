"""Score texts with a hierarchical Pitman-Yor model of words in the context of the word before.

Every context is a Chinese restaurant whose tables serve words; each of its tables
is a customer of the parent restaurant, which all contexts share.  A cell is a word
in a context.

Texts are encoded in blocks, and everything that moves between tasks is a packet of
compressed arrays, not a row per cell.  Blocks send their cells, each counted once,
to the restaurants of their contexts.  There Gibbs sampling takes customers out and
seats them again, given all others; tables are averaged over sweeps.  The tables of all
restaurants then meet by word in the parent.  Blocks get back what their cells and words
have come to, and add up the scores of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable.llm.storage import kept
from answerable.llm.words import blocks, byte_class, mix, split_words

SWEEPS = 3
STRENGTH = 1.0
# Tokens that are encoded together.
BLOCK_WORDS = 3_000_000
# Cells, or words, that one task holds at a time.
GROUP_CELLS = 1_000_000
# Up to this size, customers of a cell are seated again one by one.
SINGLE_STEPS = 64

_VISIBLE = byte_class("visible")
_END = np.uint64(0xE17A1465B1A3C0D5)
_SHORT = np.uint64(16)
# ``receiver`` is the block or group that a packet goes to and ``sender`` the one that it is from.
_PACKET = "receiver long, kind int, sender long, size long, data array<binary>"
_TEXTS, _CELLS, _PARENT, _WORDS, _TOTALS = range(5)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array: first all lowest bytes, then all next ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _packets(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"receiver": pa.int64(), "kind": pa.int32(), "sender": pa.int64(), "size": pa.int64(), "data": pa.list_(pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def _slices(groups: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each group of a sorted array with where it begins and ends."""
    cuts = np.flatnonzero(np.diff(groups, prepend=-1, append=-1)) if len(groups) else []
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield int(groups[low]), int(low), int(high)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A packet per block of texts: its words, most frequent first, and its texts as their numbers."""

    def block(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths, taught, tokens = (np.concatenate(x) for x in zip(*parts))
        words, at, n = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        data = [pack(words[order]), pack(rank[at]), pack(lengths.astype(np.uint32)), pack(taught), pack(ids)]
        return _packets([(number, _TEXTS, number, len(_cells(rank[at], len(words))[0]), data)])

    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for low, high in blocks(batch["text"]):
            part = batch.slice(low, high - low)
            words = split_words(part["text"], _VISIBLE)
            tokens = np.insert(words.hashes, words.first[1:], _END)
            # An id that is null has its own mark beside the others.
            ids = part["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
            marks = part["taught"].to_numpy(zero_copy_only=False).astype(np.uint8) + 2 * part["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
            held.append((ids, np.diff(words.first) + 1, marks, tokens))
            size += len(tokens)
            if size >= BLOCK_WORDS:
                yield block(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield block(number, held)


def _cells(tokens: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of a block, as context * n_words + word, and the place of each token's cell.

    A text begins as after the end of another one; the last token is always an end."""
    keys = np.append(tokens[-1:], tokens[:-1]).astype(np.int64) * n_words + tokens
    return np.unique(keys, return_inverse=True)


def _open(data: list[bytes]) -> tuple[np.ndarray, ...]:
    words, tokens, lengths, marks, ids = (unpack(x, k) for x, k in zip(data, (np.uint64, np.uint32, np.uint32, np.uint8, np.int64)))
    cells, at = _cells(tokens, len(words))
    taught = np.repeat(marks & 1, lengths)
    return words, tokens, lengths, marks, ids, cells, at, taught


def _busy_contexts(share: float):
    """The contexts that hold more than a share of their block's cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"].to_pylist():
                words, *_, cells, _, _ = _open(data)
                n = np.bincount(cells // len(words), minlength=len(words))
                busy = n > share * len(cells)
                yield pa.RecordBatch.from_arrays([pa.array(words[busy].view(np.int64)), pa.array(n[busy])], names=["context", "n"])

    return run


def _customers_of(contexts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"].to_pylist():
                words, tokens, *_, taught = _open(data)
                n = np.bincount(np.append(tokens[-1:], tokens[:-1]), taught, len(words)).astype(np.int64)
                own = np.isin(words, contexts)
                yield pa.RecordBatch.from_arrays([pa.array(words[own].view(np.int64)), pa.array(n[own])], names=["context", "n"])

    return run


def _groups_of(words: np.ndarray, contexts: np.ndarray, cells: np.ndarray, groups: int, busy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group that each cell goes to, and the order that sorts cells by it.  Busy contexts are split by word."""
    spread = np.where(np.isin(words, busy)[contexts], mix(words)[cells % len(words)], np.uint64(0))
    group = (mix(words[contexts] ^ spread) % np.uint64(groups)).astype(np.int64)
    return group, np.argsort(group, kind="stable")


def _send_cells(groups: int, busy: np.ndarray):
    """Packets of each block's cells to the restaurants."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["receiver"].to_pylist(), batch["data"].to_pylist()):
                words, *_, cells, at, taught = _open(data)
                n = np.bincount(at, taught, len(cells)).astype(np.uint32)
                contexts, word = np.divmod(cells, len(words))
                # How likely the parent serves a word, as seen from this block, in eighths of powers of two.
                rarity = np.minimum(255, 8 * np.log2(len(cells) / np.maximum(1, np.bincount(word, minlength=len(words))))).astype(np.uint8)
                group, order = _groups_of(words, contexts, cells, groups, busy)
                for to, low, high in _slices(group[order]):
                    own = order[low:high]
                    first = np.flatnonzero(np.diff(contexts[own], prepend=-1))
                    runs = np.diff(first, append=len(own)).astype(np.uint32)
                    parts = [words[contexts[own[first]]] >> _SHORT, runs, words[word[own]] >> _SHORT, n[own], rarity[word[own]]]
                    yield _packets([(to, _CELLS, block, len(own), [pack(x) for x in parts])])

    return run


def _send_words(groups: int):
    """Packets of each block's words to the parent, with how often taught texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["receiver"].to_pylist(), batch["data"].to_pylist()):
                words, tokens, lengths, marks = (unpack(x, k) for x, k in zip(data, (np.uint64, np.uint32, np.uint32, np.uint8)))
                count = np.bincount(tokens, np.repeat(marks & 1, lengths), len(words)).astype(np.uint32)
                order = np.argsort(words)
                for to, low, high in _slices(_word_group(words[order], groups)):
                    own = order[low:high]
                    yield _packets([(to, _WORDS, block, len(own), [pack(np.diff(words[own], prepend=np.uint64(0))), pack(count[own])])])

    return run


def _word_group(words: np.ndarray, groups: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _discount(one: float, two: float) -> float:
    return min(0.95, max(0.05, one / max(1.0, one + 2 * two)))


def alone(discount: float, size: int = SINGLE_STEPS) -> np.ndarray:
    """For n customers at t tables, the chance that a random one sits alone.

    It follows from the weights of all ways to seat n customers at t tables."""
    ways = np.full((size + 1, size + 1), -np.inf)
    ways[0, 0] = 0
    chance = np.zeros((size + 1, size + 1))
    for n in range(1, size + 1):
        t = np.arange(1, n + 1)
        joined = ways[n - 1, t] + np.log(np.maximum(n - 1 - discount * t, 1e-300))
        ways[n, t] = np.logaddexp(ways[n - 1, t - 1], joined)
        chance[n, t] = np.exp(ways[n - 1, t - 1] - ways[n, t])
    return chance


def seat(rng: np.random.Generator, customers: np.ndarray, chance: np.ndarray, discount: float) -> np.ndarray:
    """How many tables the customers of each cell take, seated one after another.

    ``chance`` is the weight of a new table.  After the first sixteen, customers come in
    groups that are small beside those already seated."""
    tables = np.ones(len(customers), np.int64)
    at = np.flatnonzero(customers > 1)
    seated = np.ones(len(at), np.int64)
    while len(at):
        group = np.minimum(np.maximum(1, seated // 16), customers[at] - seated)
        new = chance[at] / (chance[at] + np.maximum(seated - discount * tables[at], 1 - discount))
        tables[at] += rng.binomial(group, new)
        seated += group
        left = seated < customers[at]
        at, seated = at[left], seated[left]
    return tables


def reseat(rng: np.random.Generator, customers: np.ndarray, tables: np.ndarray, chance: np.ndarray, discount: float) -> np.ndarray:
    """The tables of each cell after every customer has left and come back once.

    Cells of more than ``SINGLE_STEPS`` customers are seated anew as a whole."""
    tables = tables.copy()
    large = customers > SINGLE_STEPS
    tables[large] = seat(rng, customers[large], chance[large], discount)
    leaves_empty = alone(discount)
    at = np.flatnonzero((customers > 1) & ~large)
    for step in range(SINGLE_STEPS):
        at = at[customers[at] > step]
        if not len(at):
            break
        n, rest = customers[at], tables[at]
        rest = rest - (rng.random(len(at)) < leaves_empty[n, rest])
        new = chance[at] / (chance[at] + n - 1 - discount * rest)
        tables[at] = rest + (rng.random(len(at)) < new)
    return tables


def _restaurants(sweeps: int, groups: int, word_groups: int, busy: np.ndarray, busy_customers: np.ndarray):
    """Seat the customers of one group of contexts; answer the blocks and tell the parent."""

    def run(table: pa.Table) -> pa.Table:
        packets = [[unpack(x, k) for x, k in zip(data, (np.uint64, np.uint32, np.uint64, np.uint32, np.uint8))] for data in table["data"].to_pylist()]
        runs = [p[1] for p in packets]
        context = np.concatenate([np.repeat(p[0], p[1]) for p in packets])
        word, n, rarity = (np.concatenate([p[i] for p in packets]) for i in (2, 3, 4))
        order = np.lexsort((word, context))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(word[order]) != 0) | (np.diff(context[order]) != 0)
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(new) - 1
        customers = np.bincount(at, n).astype(np.int64)
        seen = np.bincount(at)
        parent = np.exp2(-np.bincount(at, rarity) / seen / 8)
        contexts, of = np.unique(context[order[new]], return_inverse=True)
        cell_words = word[order[new]]
        total = np.bincount(of, customers)
        # Of a busy context, this group has the words of one part.
        share = np.ones(len(contexts))
        found = np.isin(contexts, busy)
        total[found] = busy_customers[np.searchsorted(busy, contexts[found])]
        share[found] = groups
        discount = _discount((customers == 1).sum(), (customers == 2).sum())
        tables = (customers > 0).astype(np.int64)
        summed, opening = np.zeros(len(tables)), np.zeros(len(contexts))
        rng = np.random.default_rng([groups, int(table["receiver"][0].as_py())])
        several = np.flatnonzero(customers > 1)
        for _ in range(sweeps):
            weight = (STRENGTH + discount * share * np.bincount(of, tables))[of[several]] * parent[several]
            tables[several] = reseat(rng, customers[several], tables[several], weight, discount)
            summed += tables / sweeps
            opening += (STRENGTH + discount * share * np.bincount(of, tables)) / sweeps
        own = (customers - discount * summed).astype(np.float32)
        rows, low = [], 0
        place = np.cumsum([0, *map(len, runs)])
        for sender, lengths in zip(table["sender"].to_pylist(), runs):
            high = low + int(lengths.sum())
            first = of[at[low + np.cumsum(lengths) - lengths]]
            parts = [own[at[low:high]], opening[first].astype(np.float32), total[first].astype(np.float32)]
            rows.append((sender, _CELLS, int(table["receiver"][0].as_py()), high - low, [pack(x) for x in parts]))
            low = high
        words, at_word = np.unique(cell_words[customers > 0], return_inverse=True)
        served = np.bincount(at_word, summed[customers > 0], len(words)).astype(np.float32)
        for to, low, high in _slices(_word_group(words << _SHORT, word_groups)):
            parts = [np.diff(words[low:high], prepend=np.uint64(0)), served[low:high]]
            rows.append((to, _PARENT, 0, high - low, [pack(x) for x in parts]))
        return pa.Table.from_batches([_packets(rows)])

    return run


def _parent(table: pa.Table) -> pa.Table:
    """Count one group of words, and the tables that serve them in all restaurants; answer the blocks."""
    asked, told = [], []
    for kind, sender, data in zip(table["kind"].to_pylist(), table["sender"].to_pylist(), table["data"].to_pylist()):
        words = np.cumsum(unpack(data[0], np.uint64), dtype=np.uint64)
        if kind == _WORDS:
            asked.append((sender, words, unpack(data[1], np.uint32)))
        else:
            told.append((words, unpack(data[1], np.float32)))
    words, at = np.unique(np.concatenate([x[1] for x in asked]), return_inverse=True)
    count = np.bincount(at, np.concatenate([x[2] for x in asked])).astype(np.int64)
    tables = np.zeros(len(words))
    for short, n in told:
        # Both are sorted, and every word in a restaurant comes from a block.
        tables[np.searchsorted(words >> _SHORT, short)] += n
    rows = [(sender, _WORDS, int(table["receiver"][0].as_py()), len(own), [pack(count[x]), pack(tables[x].astype(np.float32))])
            for sender, own, _ in asked for x in [np.searchsorted(words, own)]]
    near = lambda k: ((tables >= k - 0.5) & (tables < k + 0.5)).sum()
    totals = np.array([count.sum(), (count > 0).sum(), tables.sum(), near(1), near(2)], np.float64)
    return pa.Table.from_batches([_packets([*rows, (-1, _TOTALS, 0, 0, [totals.tobytes()])])])


def _sum_up(groups: int, busy: np.ndarray, totals: np.ndarray):
    """The scores of the texts of one block, from its own packet and all answers to it."""
    n, vocabulary, all_tables, one, two = totals
    discount = _discount(one, two)

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["kind"].to_pylist(), table["sender"].to_pylist(), table["data"].to_pylist()), key=lambda r: r[:2])
        words, tokens, lengths, marks, ids, cells, at, _ = _open(rows[0][2])
        answers = lambda kind, i, of: np.concatenate([unpack(r[2][i], of) for r in rows if r[0] == kind])
        count, tables = np.empty(len(words)), np.empty(len(words))
        order = np.argsort(words)
        count[order], tables[order] = answers(_WORDS, 0, np.int64), answers(_WORDS, 1, np.float32)
        base = np.log10((count + 0.5) / (n + 0.5 * (vocabulary + 1)))
        # All words that were never seen are one event.
        unseen = (STRENGTH + discount * vocabulary) / (STRENGTH + all_tables)
        parent = np.where(count > 0, (tables - discount) / (STRENGTH + all_tables), unseen)
        contexts = cells // len(words)
        group, order = _groups_of(words, contexts, cells, groups, busy)
        new = (np.diff(contexts[order], prepend=-1) != 0) | (np.diff(group[order], prepend=-1) != 0)
        run = np.cumsum(new) - 1
        opening, customers = answers(_CELLS, 1, np.float32)[run], answers(_CELLS, 2, np.float32)[run]
        chance = np.empty(len(cells))
        chance[order] = (answers(_CELLS, 0, np.float32) + opening * parent[cells[order] % len(words)]) / (STRENGTH + customers)
        first = np.cumsum(lengths, dtype=np.int64) - lengths
        sums = lambda values: np.add.reduceat(values, first)
        columns = [pa.array(ids, mask=marks >= 2), lengths.astype(np.int64), sums((count > 0).astype(np.int64)[tokens]), sums(base[tokens]), sums(np.log10(chance)[at])]
        return pa.table([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=[x.split()[0] for x in _SCORES.split(", ")])

    return run


def score_texts(documents: DataFrame, taught: F.Column, sweeps: int = SWEEPS) -> DataFrame:
    """Scores of all documents by a model of those for which ``taught`` holds.

    Per document row: doc_id, n_tokens (words between white space, A-Z lower-cased, and one
    end), n_known (those that the model has seen), train_tokens, base_score (log10 probability
    by word frequencies alone) and score (by the model).  All words that were never seen are
    one event.  A null text is empty; an empty one has only its end.  Repeated rows are scored
    and learned from each by itself.  A long text is never cut.  No documents give no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(taught, F.lit(False)).alias("taught"))
    encoded = kept(rows.mapInArrow(_encode, _PACKET), "encoded")
    n_cells = encoded.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = word_groups = 1 + n_cells // GROUP_CELLS
    # There are at most four such contexts for each group.
    busy = (
        encoded.mapInArrow(_busy_contexts(1 / (64 * groups)), "context long, n long")
        .groupBy("context").agg(F.sum("n").alias("n")).where(F.col("n") * 4 * groups > n_cells).select("context").collect()
    ) if groups > 1 else []
    busy = np.sort(np.array([r.context for r in busy], np.int64).view(np.uint64))
    customers = np.zeros(len(busy))
    if len(busy):
        found = encoded.mapInArrow(_customers_of(busy), "context long, n long").groupBy("context").agg(F.sum("n").alias("n")).collect()
        for r in found:
            customers[np.searchsorted(busy, np.array([r.context], np.int64).view(np.uint64))] = r.n
    cells, words = encoded.mapInArrow(_send_cells(groups, busy), _PACKET), encoded.mapInArrow(_send_words(word_groups), _PACKET)
    gathered = lambda packets, n: packets.repartition(n, "receiver").groupBy("receiver")
    seated = kept(gathered(cells, groups).applyInArrow(_restaurants(sweeps, groups, word_groups, busy >> _SHORT, customers), _PACKET), "seated")
    told = seated.where(F.col("kind") == _PARENT).union(words)
    parent = kept(gathered(told, word_groups).applyInArrow(_parent, _PACKET), "parent")
    totals = sum((np.frombuffer(r.data[0]) for r in parent.where(F.col("kind") == _TOTALS).select("data").toLocalIterator()), np.zeros(5))
    answers = encoded.union(seated.where(F.col("kind") == _CELLS)).union(parent.where(F.col("kind") == _WORDS))
    found = gathered(answers, groups).applyInArrow(_sum_up(groups, busy, totals), _SCORES)
    return found.withColumn("train_tokens", F.lit(int(totals[0])).cast("long"))


def perplexity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability by a model that has not seen the held-out fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
