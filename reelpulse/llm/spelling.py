"""Spelling variants: words one letter apart, the rarer one led back to the frequent one.

Words hang in a trie by how often each group of letters occurs in them. One
edit adds at most one letter to one group (a surplus) and takes at most one
from another (a deficit), so a search walks down with one of each to spend, and
only the words of the leaves it reaches are compared letter by letter.

To spread the trie over many tasks, its top level is what two such words share
for certain: a word is cut into parts, and a single edit leaves all parts but
one as they are. A word hangs in one such block for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.core import ascii_lower
from reelpulse.llm.graph import written
from reelpulse.llm.text_batches import flat_text, whole_groups

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7
PART = 6  # a word has two parts, or one for every so many letters if that is more
GROUPS = 12  # letter groups: code points modulo this
PAIRS = 400_000  # pairs of words compared at once


def long_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and each ``word`` of at least seven letters in whole texts, A-Z in lower case, as often as it occurs.

    A word is an unbroken run of Latin letters (up to U+00FF). Null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{SHORTEST},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", ascii_lower("word"))


def count_words(words: DataFrame, least: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least seven letters that occur ``least`` times."""
    long = words.where(F.char_length("word") >= SHORTEST)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _parts(length: Column | np.ndarray) -> Column | np.ndarray:
    """The number of parts of a word of that length."""
    if isinstance(length, Column):
        return F.greatest(F.lit(2), F.ceil(length / PART)).cast("int")
    return np.maximum(2, -(-length // PART))


def blocks(vocabulary: DataFrame) -> DataFrame:
    """Every word once for each part that an edit may be in: ``block`` is a hash of all other parts.

    ``length`` is that of the shorter of two words and ``part`` the number of the
    part; a word is compared with words as long as itself, a letter longer, or a letter shorter.
    """
    own = F.char_length("word")
    cases = vocabulary.select("word", "n", F.explode(F.array(own, own - 1)).alias("length")).where(F.col("length") >= SHORTEST)
    count = _parts(F.col("length"))
    parts = cases.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
    start, end = (F.floor((F.col("part") + i) * F.col("length") / count).cast("int") for i in (0, 1))
    others = (F.substring(F.col("word"), F.lit(1), start), F.right(F.col("word"), F.col("length") - end))
    return parts.select(F.xxhash64("length", "part", *others).alias("block"), "length", "part", "n", "word")


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All of first, first + 1, ... (``count`` of them) for each entry, and the entry each belongs to."""
    entry = np.repeat(np.arange(len(count)), count)
    return first[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count), entry


class LetterTrie:
    """Words under their block, then under the number of letters of each group in turn."""

    def __init__(self, block: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((*counts.T[::-1], block))
        block, self.counts = block[self.order], counts[self.order]
        new = np.concatenate([[True], block[1:] != block[:-1]])
        self.node = np.cumsum(new) - 1  # of each word, at the top level
        self.levels = []
        starts = np.flatnonzero(new)
        for count in self.counts.T:
            new = new | np.concatenate([[True], count[1:] != count[:-1]])
            below, numbers = np.flatnonzero(new), np.cumsum(new) - 1
            first = numbers[starts]
            self.levels.append((first, np.diff(np.append(first, len(below))), count[below]))
            starts = below
        self.leaf_start, self.leaf_size = starts, np.diff(np.append(starts, len(block)))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each of ``words`` (places in ``order``) with every leaf within a surplus and a deficit of one letter."""
        node, surplus, deficit = self.node[words], np.zeros(len(words), bool), np.zeros(len(words), bool)
        for (first, children, value), own in zip(self.levels, self.counts.T, strict=True):
            node, entry = _spread(first[node], children[node])
            words, surplus, deficit = words[entry], surplus[entry], deficit[entry]
            more = value[node].astype(np.int64) - own[words]
            keep = (more == 0) | (more == 1) & ~surplus | (more == -1) & ~deficit
            surplus, deficit = surplus | (more == 1), deficit | (more == -1)
            words, node, surplus, deficit = words[keep], node[keep], surplus[keep], deficit[keep]
        return words, node


def single_edits(letters: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first place of the one edit between words ``a`` and ``b``, counted in the shorter; -1 if it isn't exactly one.

    The lengths of the two may differ by one at most.
    """
    short, long = np.where(length[a] <= length[b], a, b), np.where(length[a] <= length[b], b, a)
    size = length[short]
    longer = length[long] > size
    at, pair = _spread(np.zeros(len(size), np.int64), size)
    own, other = letters[start[short][pair] + at], start[long][pair] + at
    cuts = np.cumsum(size) - size
    first = np.minimum.reduceat(np.where(own != letters[other], at, size[pair]), cuts)
    last = np.maximum.reduceat(np.where(own != letters[other + longer[pair]], at, -1), cuts)
    return np.where(longer, np.where(first > last, last + 1, -1), np.where(first == last, first, -1))


def near_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of :func:`blocks` whose words differ by one letter, each pair in one block only."""
    block, length, part = (table.column(i).to_numpy() for i in range(3))
    data, offsets = flat_text(table.column(4).combine_chunks())
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    start = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    start, own = start[:-1], np.diff(start)
    _, row = _spread(start, own)
    counts = np.bincount(row * GROUPS + letters % GROUPS, minlength=len(own) * GROUPS).reshape(-1, GROUPS)
    trie = LetterTrie(block, np.minimum(counts, (1 << 31) - 1).astype(np.int32))
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for low in range(0, len(own), PAIRS // 64):
        words, leaf = trie.search(np.arange(low, min(len(own), low + PAIRS // 64)))
        ends = np.cumsum(trie.leaf_size[leaf])
        done = 0
        while done < len(leaf):
            to = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS, "right")))
            b, entry = _spread(trie.leaf_start[leaf[done:to]], trie.leaf_size[leaf[done:to]])
            a, b = trie.order[words[done:to][entry]], trie.order[b]
            both = (length[a] == length[b]) & (part[a] == part[b]) & (np.minimum(own[a], own[b]) == length[a]) & (a != b)
            a, b = a[both], b[both]
            if len(a):
                place = single_edits(letters, start, own, a, b)
                count = _parts(length[a])
                here = (place >= 0) & (np.minimum(count - 1, ((place + 1) * count - 1) // length[a]) == part[a])
                found_a.append(a[here])
                found_b.append(b[here])
            done = to
    return np.concatenate(found_a), np.concatenate(found_b)


def _count_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row with near words in its block: how many, and the most frequent one (ties: the first in order)."""
    for table in whole_groups(batches):
        block = table.column(0).to_numpy()
        same = block[1:] == block[:-1]
        table = table.filter(pa.array(np.append(same, False) | np.insert(same, 0, False)))  # a word alone has no one to meet
        if not table.num_rows:
            continue
        a, b = near_words(table)
        n, words = table.column(3).to_numpy(), table.column(4).combine_chunks()
        rank = np.empty(len(n), np.int64)
        rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(n))
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else np.empty(0, np.int64)
        near = np.diff(np.append(first, len(a)))
        columns = [words.take(pa.array(a[first])), pa.array(near), pa.array(n[b[first]]), words.take(pa.array(b[first]))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that following forms from it leads to, for all words with a form.

    Every round doubles the steps taken. Counts grow along the way, so no path comes back.
    """
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links = written(links, "roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """The words near to each word of ``vocabulary`` (``word``, ``n``), and the spelling it probably stands for.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. ``n_near`` counts the near words. ``form`` is the most frequent of them
    (ties: the first in code-point order) if it occurs at least ``times`` as often,
    else null, and ``form_n`` is its count. ``root`` is where following the forms
    ends: the word itself if it has none. Words are distinct and have at least
    seven letters; an empty vocabulary gives no rows.
    """
    vocabulary = written(vocabulary.select("word", F.col("n").cast("long").alias("n")), "words")
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (
        blocks(vocabulary).repartition(parts, "block").sortWithinPartitions("block")
        .mapInArrow(_count_near, "word string, near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    wins = -F.col("best.less") >= F.col("n") * times
    forms = vocabulary.join(near, "word", "left").select(
        "word", F.when(wins, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, -F.col("best.less")).alias("form_n"),
    )
    forms = written(forms, "forms")
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
