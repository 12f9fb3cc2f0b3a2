"""Spelling variants: frequent words, the words one letter away from them, and the form each probably stands for.

Two words that differ by one letter share a half: the one without the difference. So every word searches twice,
with either half as it stands and one error allowed in the other:

1. The vocabulary is counted in one pass. Each word goes to the shards of its halves, as a word to search for and,
   with the halves that a word one letter shorter or longer would have, as a word to be found.
2. A shard holds a compressed suffix index of its words, one after the other with delimiters between them. The
   suffixes that begin with some letters are an interval of ranks, and putting a letter in front gives the next
   interval. A search takes its exact half, then goes on letter by letter, changing, adding or leaving out one
   letter once, up to the delimiter. Left halves are searched in shards of reversed words, so that the two
   kinds of shards together extend a match in both directions.
3. Each word's most frequent neighbour is its form, if it is much more frequent. Following the forms leads to the root.

No shard needs the whole vocabulary, and none compares words pairwise.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.spans import ranges

LETTERS = "[a-zÀ-ÿ]+"
SHARD_ROWS = 40_000


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of letters (A-Z in lower case) with ``min_length`` letters and ``min_count`` occurrences at least."""
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class SuffixIndex:
    """Ranks of all suffixes of some different words, each between two delimiters (symbol 0)."""

    def __init__(self, letters: np.ndarray, offsets: np.ndarray):
        n_words, size = len(offsets) - 1, len(letters) + len(offsets)
        self.starts = offsets[:-1] + np.arange(n_words) + 1
        delimiters = np.append(self.starts - 1, size - 1)
        text = np.zeros(size, np.int64)
        inner = np.ones(size, bool)
        inner[delimiters] = False
        text[inner] = letters
        rank = text + n_words
        rank[delimiters] = np.arange(n_words + 1)  # each delimiter is a symbol of its own, so no two suffixes are equal
        step = 1
        while True:
            key = rank * (int(rank.max()) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) > 0]))
            if rank[order[-1]] == size - 1:
                break
            step *= 2
        self.order, self.delimiters, self.width = order, n_words + 1, size + 1
        self.before = text[order - 1]  # the symbol in front of each suffix, by rank
        self.keys = np.sort(self.before * self.width + np.arange(size))

    def put(self, symbol: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The bound of the interval of ranks after putting ``symbol`` in front of its suffixes."""
        return np.searchsorted(self.keys, symbol * self.width + bound)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval every letter found in front of it: the interval's number, the letter and the new bounds."""
        found, which = np.unique(low * self.width + high, return_inverse=True)
        lows, highs = found // self.width, found % self.width
        most = int(self.before.max()) + 1
        pairs = np.unique(np.repeat(np.arange(len(found)), highs - lows) * most + self.before[ranges(lows, highs - lows)])
        pairs = pairs[pairs % most > 0]
        owner, symbol = pairs // most, pairs % most
        new = np.stack([symbol, self.put(symbol, lows[owner]), self.put(symbol, highs[owner])])
        first = np.searchsorted(owner, np.arange(len(found) + 1))
        counts = np.diff(first)[which]
        return np.repeat(np.arange(len(low)), counts), *new[:, ranges(first[:-1][which], counts)]

    def words_at(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals hold a whole word, and that word."""
        at = np.searchsorted(self.keys, low)
        whole = np.flatnonzero(at < np.searchsorted(self.keys, high))
        return whole, np.searchsorted(self.starts, self.order[self.keys[at[whole]]])


def one_error_matches(letters: np.ndarray, offsets: np.ndarray, queries: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Pairs (query, other word) one letter apart whose last ``exact`` letters of the query are at the other's end too."""
    index, found = SuffixIndex(letters, offsets), []

    def finish(query, low, high, left):
        """Match what is left of each query without a further error."""
        while len(query):
            done = left == 0
            whole, word = index.words_at(low[done], high[done])
            found.append(query[done][whole] * len(offsets) + word)
            query, low, high, left = (x[~done] for x in (query, low, high, left))
            letter = letters[offsets[query] + left - 1]
            low, high, left = index.put(letter, low), index.put(letter, high), left - 1
            query, low, high, left = (x[low < high] for x in (query, low, high, left))

    query, left = queries, np.diff(offsets)[queries]
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.delimiters)
    for step in range(int(exact.max(initial=0))):
        on = step < exact
        letter = letters[offsets[query[on]] + left[on] - 1]
        low[on], high[on] = index.put(letter, low[on]), index.put(letter, high[on])
        left = left - on
    while len(query):
        owner, letter, lower, higher = index.branches(low, high)
        finish(query[owner], lower, higher, left[owner])  # a letter more
        more = left > 0
        following = np.where(more, letters[offsets[query] + left - 1], 0)
        other = more[owner] & (letter != following[owner])
        finish(query[owner][other], lower[other], higher[other], left[owner][other] - 1)  # another letter
        query, low, high, left, following = (x[more] for x in (query, low, high, left, following))
        finish(query, low, high, left - 1)  # a letter less
        low, high, left = index.put(following, low), index.put(following, high), left - 1
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    pairs = np.stack([pairs // len(offsets), pairs % len(offsets)])
    return pairs[:, pairs[0] != pairs[1]]


def _shard_pairs(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The pairs found in one shard. ``exact`` is NULL in copies of words that are only there to be found."""
    words = rows.group_by("text").aggregate([("n", "max"), ("exact", "max")])
    text, n, exact = (words.column(c).combine_chunks() for c in ("text", "n_max", "exact_max"))
    points = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
    letters = np.unique(points, return_inverse=True)[1] + 1
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.utf8_length(text)), dtype=np.int64)])
    one, two = one_error_matches(letters, offsets, np.flatnonzero(exact.is_valid()), np.asarray(exact.drop_null()))
    return pa.table({"side": pa.repeat(key[0], len(one)), "word": text.take(pa.array(one)), "near": text.take(pa.array(two)), "near_n": n.take(pa.array(two))})


def near_words(words: DataFrame, shards: int) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``, each word once) that are one letter apart."""
    length, half = F.length("word"), lambda size: F.floor(size / 2).cast("int")

    def copies(side: str, text: Column, exact: Callable[[Column], Column]) -> DataFrame:
        halves = F.array_distinct(F.array(*[exact(length + k) for k in (0, -1, 1)]))
        return words.select("n", length.alias("length"), text.alias("text"), F.explode(halves).alias("half")).select(
            F.lit(side).alias("side"), F.expr(f"pmod(xxhash64(right(text, half)), {shards})").alias("shard"), "text", "n",
            F.when(F.col("half") == exact(F.col("length")), F.col("half")).alias("exact"))

    found = copies("left", F.reverse("word"), half).unionByName(copies("right", F.col("word"), lambda size: size - half(size)))
    pairs = found.groupBy("side", "shard").applyInArrow(_shard_pairs, "side string, word string, near string, near_n long")
    forward = lambda name: F.when(F.col("side") == "left", F.reverse(name)).otherwise(F.col(name)).alias(name)
    return pairs.select(forward("word"), forward("near"), "near_n").distinct()


def _roots(forms: DataFrame, most_steps: int) -> DataFrame:
    """``word, root``: where following ``form`` from ``word`` ends, after ``most_steps`` at most; each pass doubles the steps."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(most_steps.bit_length()):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return reached


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_column: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    Words are runs of the letters a-z, A-Z (taken as a-z) and U+00C0 to U+00FF, ``min_length`` letters and ``min_count``
    occurrences at least. ``n_near`` counts the words one letter away. ``form`` is the most frequent of them (the smallest
    in code-point order on a tie) if it occurs ``ratio`` times as often as the word or more, else NULL; ``root`` is the
    last word on the way from form to form, the word itself without one. NULL and empty texts have no words;
    repeated rows count each time. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio is 2 at least, so that forms lead to more and more frequent words")
    words = stored(vocabulary(docs, min_length, min_count, text_column), "vocabulary")
    size, top = words.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    nearest = near_words(words, size * 4 // SHARD_ROWS + 1).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(nearest, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less")))
    found = stored(found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "forms")
    steps = 0  # every form is more frequent by the ratio, which bounds the way
    while min_count * ratio ** (steps + 1) <= top:
        steps += 1
    roots = _roots(found.where("form IS NOT NULL"), steps)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
