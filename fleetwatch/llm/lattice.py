"""Language-model scores from a subword lattice.

A word can be spelled with the entries of an existing subword vocabulary in many ways. The
forward recursion runs over all of them in log space and gives the word's marginal probability.
Entry weights start from the vocabulary's own scores and follow how often its entries spell the
training words. Words seen in training also count as whole entries: they keep their share of the
corpus less a discount, and the discounts pay for the lattice.

Texts of different languages share few words, so each language has weights and word shares of its
own. A document's score is the log10 of its probability summed over the languages that it may be
in; its own language label is not looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import settled, text_bytes

MARK = "▁"  # begins the first entry of a word
PRIOR = 100.0  # entries that the vocabulary's own scores count for beside those of the training words


@dataclass
class Lattice:
    """Log weights of vocabulary entries, one for each language; ``stop`` ends a word after an entry.

    ``table`` also has every beginning of an entry, without weights: the search for entries stops
    where none begins. ``spelled`` has the weights of single bytes, for characters without an entry.
    """

    table: dict[str, tuple[float, ...] | None]
    spelled: list[tuple[float, ...]]
    stop: tuple[float, ...]

    @classmethod
    def from_counts(cls, entries: dict[str, np.ndarray], spelled: np.ndarray) -> Lattice:
        """First entries of words and later ones are drawn from distributions of their own; bytes are later ones.

        Each entry and byte comes with its count in each language.
        """
        first = sum(n for entry, n in entries.items() if entry[0] == MARK)
        later = sum((n for entry, n in entries.items() if entry[0] != MARK), spelled.sum(axis=0))
        stop = first / (first + later)
        extend = np.log((1 - stop) / later)
        weights = {entry: tuple((np.log(n / first) if entry[0] == MARK else np.log(n) + extend).tolist()) for entry, n in entries.items()}
        begun = {entry[:i]: None for entry in weights for i in range(1, len(entry))}
        return cls(begun | weights, [tuple(row) for row in (np.log(spelled) + extend).tolist()], tuple(np.log(stop).tolist()))

    def arcs(self, word: str) -> list[list[tuple[int, tuple[float, ...]]]]:
        """For each position of the marked word, the entries that end there: ``(start, log weights)``."""
        text = MARK + word
        size, find = len(text), self.table.get
        out: list[list[tuple[int, tuple[float, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            if start and text[start] == MARK or not find(text[start]):
                bytes_ = [self.spelled[byte] for byte in text[start].encode()]
                out[start + 1].append((start, tuple(map(sum, zip(*bytes_)))))
                if start and text[start] == MARK:  # entries with the mark only begin words
                    continue
            for end in range(start + 1, size + 1):
                weights = find(text[start:end], ())
                if weights:
                    out[end].append((start, weights))
                elif weights is not None:
                    break
        return out

    def log_probabilities(self, word: str) -> list[float]:
        """Natural log of a word's marginal probability in each language."""
        arcs = self.arcs(word)
        return [_forward(arcs, language) + stop for language, stop in enumerate(self.stop)]


def _forward(arcs: list, language: int) -> float:
    """Log probability of reaching the last position, over all ways to get there."""
    reached = [0.0]
    for found in arcs[1:]:
        if len(found) == 1:
            start, weights = found[0]
            reached.append(reached[start] + weights[language])
        elif found:
            ways = [reached[start] + weights[language] for start, weights in found]
            best = max(ways)
            reached.append(best + log(sum([exp(way - best) for way in ways])))
        else:  # no entry ends within a character's bytes or a longer entry
            reached.append(-1e300)
    return reached[-1]


def held_out_test():
    """True for one document in ten, by the checksum of its id; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def word_counts(docs: DataFrame, languages: list[str]) -> DataFrame:
    """``(word, n0, n1, ...)``: how often each word occurs in the training documents of each language.

    The end of a document counts as the empty word. Words of held-out documents alone have zeros.
    Languages that are not listed count as the last one.
    """
    places = {language: place for place, language in enumerate(languages)}

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                found: list[Counter] = [Counter() for _ in languages]
                for held, language, text in zip(*(part[name].to_pylist() for name in ("held_out", "language", "text"))):
                    words = text.lower().split()
                    words.append(b"")
                    if held:
                        found[0].update(dict.fromkeys(words, 0))
                    else:
                        found[places.get(language, -1)].update(words)
                for place, counts in enumerate(found):
                    words = pa.array(list(counts), pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [words, pa.array([place] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())], ["word", "place", "n"])

    rows = docs.select("language", held_out_test().alias("held_out"), text_bytes().alias("text"))
    return rows.mapInArrow(counted, "word string, place int, n long").groupBy("word").agg(
        *(F.sum(F.when(F.col("place") == place, F.col("n")).otherwise(0)).alias(f"n{place}") for place in range(len(languages))))


def fit(words: DataFrame, vocabulary: bytes) -> Lattice:
    """Entry weights by how often the vocabulary's entries spell the distinct training words of each language.

    The tasks add up counts, so the driver gets one row per vocabulary entry.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    size, columns = library.get_piece_size(), words.columns[1:]

    def spelled(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        total = np.zeros((len(columns), size))
        for batch in batches:
            found = library.encode(batch["word"].to_pylist(), num_threads=1)
            ids = np.fromiter((i for word in found for i in word), np.int64)
            lengths = [len(word) for word in found]
            for row, name in zip(total, columns):
                row += np.bincount(ids, np.repeat(batch[name].to_numpy() > 0, lengths), size)
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(row[some]) for row in total)], ["id", *columns])

    found = words.mapInArrow(spelled, ", ".join(["id long", *(f"{name} double" for name in columns)]))
    counts = np.zeros((size, len(columns)))
    for row in found.groupBy("id").agg(*(F.sum(name) for name in columns)).collect():
        counts[row[0]] = row[1:]

    own = np.array([1 / (10 - min(0.0, library.get_score(i))) for i in range(size)])  # scores rank the entries
    counts += counts.sum(axis=1, keepdims=True) / 100 + PRIOR * (own / own.sum())[:, None]
    usual = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return Lattice.from_counts({library.id_to_piece(i): counts[i] for i in usual},
                               counts[[library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]])


def score_documents(docs: DataFrame, vocabulary: bytes, common_words: int = 100_000, most_languages: int = 32) -> DataFrame:
    """Log10 probabilities of every row of ``docs(doc_id, text)`` under models learned from the training rows.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``. Rows with the
    held-out test true are scored but not learned from. Tokens are the words, A-Z as a-z, and one end.
    ``base_score`` uses add-0.1 word frequencies, ``score`` the lattice model above. Languages are those in
    the column ``lang``, if there is one; the ``most_languages`` most frequent have a model each, all others share one more.

    The ``common_words`` most frequent words are looked up in the tasks; the others are joined, so the
    vocabulary may grow without bound. Missing and empty texts have the end alone. Without any training
    row the lattice keeps the vocabulary's own scores. Repeated rows are scored each, other columns are
    ignored, and an empty table gives an empty result.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    docs = docs.select("doc_id", "text", language.alias("language"))
    usual = docs.where(~held_out_test()).groupBy("language").count().orderBy(F.desc("count"), "language").limit(most_languages + 1)
    languages = [row.language for row in usual.collect()] or [""]
    if len(languages) > most_languages:
        languages[-1] = None  # the model of all other languages
    places = range(len(languages))
    words = settled(word_counts(docs, languages))
    lattice = words.sparkSession.sparkContext.broadcast(fit(words, vocabulary))

    total = sum(F.col(f"n{k}") for k in places)
    wanted = [F.count_if(total == 1), F.count_if(total == 2), F.count_if(total > 0)]
    for k in places:
        wanted += [F.sum(f"n{k}"), F.count_if(F.col(f"n{k}") > 0), F.sum(F.when(F.col("word") == "", F.col(f"n{k}")))]
    once, twice, distinct, *rest = (value or 0 for value in words.agg(*wanted).first())
    tokens_in, distinct_in, texts_in = np.array(rest, float).reshape(-1, 3).T
    tokens = int(tokens_in.sum())

    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    unseen = discount * distinct / tokens if tokens else 1.0
    unseen_in = discount * distinct_in / tokens_in if tokens else np.ones(1)
    base_total = tokens + 0.1 * (distinct + 1)
    sums = ["n_known", "base_score", *(f"score{k}" for k in places)]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[f"n{k}"].to_numpy() for k in places], axis=1)
            n = counts.sum(axis=1)
            spelled = np.array([lattice.value.log_probabilities(word) for word in batch["word"].to_pylist()]).reshape(-1, len(languages))
            with np.errstate(divide="ignore"):  # the log of no share is minus infinity
                anywhere = np.logaddexp(np.log(np.maximum(n - discount, 0) / max(tokens, 1))[:, None], log(unseen) + spelled)
                score = np.logaddexp(np.log(np.maximum(counts - discount, 0) / np.maximum(tokens_in, 1)), np.log(unseen_in) + anywhere)
            columns = [(n > 0).astype(float), np.log10((n + 0.1) / base_total), *(score.T / log(10))]
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n), *map(pa.array, columns)], ["word", "n", *sums])

    numbers = ", ".join(f"{name} double" for name in sums)
    scores = settled(words.mapInArrow(scored, f"word string, n long, {numbers}"))
    top = scores.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    common = docs.sparkSession.sparkContext.broadcast(
        ({word.encode(): i for i, word in enumerate(top["word"].to_pylist())}, np.stack([top[name].to_numpy() for name in sums], axis=1)))

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        """One row per document with what the common words add up to, and one for each of its other words."""
        known, values = common.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows, rest, times, n_tokens, totals = [], [], [], [], []
                for row, text in zip(part["row"].to_pylist(), part["text"].to_pylist()):
                    found = text.lower().split()
                    found.append(b"")
                    places, often = [], []
                    for word, n in Counter(found).items():
                        place = known.get(word)
                        if place is None:
                            rows.append(row)
                            rest.append(word)
                            times.append(n)
                            n_tokens.append(None)
                        else:
                            places.append(place)
                            often.append(n)
                    rows.append(row)
                    rest.append(b" %d" % row["place"])  # no word has a space; missing words would all meet in one task
                    times.append(None)
                    n_tokens.append(len(found))
                    totals.append(np.array(often, float) @ values[places] if places else np.zeros(len(sums)))
                whole = np.array([n is not None for n in n_tokens], bool)
                table = np.zeros((len(rows), len(sums)))
                table[whole] = totals
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.struct([("place", pa.int64()), ("doc_id", pa.int64())])), pa.array(rest, pa.binary()).cast(pa.string()),
                     pa.array(times, pa.int64()), pa.array(n_tokens, pa.int64()), *map(pa.array, table.T)], ["row", "word", "times", "n_tokens", *sums])

    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("doc_id")).alias("row"),
                       text_bytes().alias("text"))
    split = rows.mapInArrow(summed, f"row struct<place long, doc_id long>, word string, times long, n_tokens long, {numbers}").alias("split")
    joined = split.join(scores.alias("scores"), "word", "left")
    add = lambda name: F.sum(F.col(f"split.{name}") + F.coalesce(F.col("times") * F.col(f"scores.{name}"), F.lit(0.0))).alias(name)
    in_each = F.array(*(F.col(f"score{k}") + float(np.log10((texts_in[k] or 1) / max(texts_in.sum(), 1))) for k in places))
    best = F.array_max("in_each")
    return joined.groupBy("row").agg(F.sum("n_tokens").alias("n_tokens"), *map(add, sums)).withColumn("in_each", in_each).select(
        "row.doc_id", "n_tokens", F.round("n_known").cast("long").alias("n_known"), "base_score",
        (best + F.log10(F.aggregate("in_each", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))).alias("score"),
    ).withColumns({"held_out": held_out_test(), "train_tokens": F.lit(tokens).cast("long")}
                  ).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
