"""Language identification by cross-parsing.

A text is cut, from the left, into the longest phrases that occur in a sample
of each language. The better the sample predicts the text, the fewer phrases
are needed. Phrases run over word ends, so the order of words counts too.

A suffix automaton reads exactly the substrings of a sample. The automata of
all languages are packed into a few arrays, and many stretches of text walk
through them at once, a character at a time.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from reelpulse.llm.text_batches import per_text

UNKNOWN = "und"
PIECES = 6  # a longer text is sampled in so many places
STRETCH = 2_048  # characters parsed in a row; a phrase ends there
SPACE, OTHER, FIRST = 0, 1, 2  # classes of characters: no letter, a letter without a class of its own, the others
CLASSES = 256


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of each state of the smallest automaton that reads exactly the substrings of ``codes`` (0 is the start)."""
    after: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in codes:
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if length[q] != length[p] + 1:
                after.append(dict(after[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                copy = len(after) - 1
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return after


def packed(automaton: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transitions in one row: state ``s`` reads ``c`` at ``place[s] + c`` if that slot's owner is ``s``, and goes to its target.

    The start state is left out: it has a table of its own.
    """
    size = 2 * sum(map(len, automaton)) + 4 * CLASSES
    owner, target, place = np.full(size, -1), np.zeros(size, np.int64), np.zeros(len(automaton), np.int64)
    forks = sorted((s for s in range(1, len(automaton)) if len(automaton[s]) > 1), key=lambda s: -len(automaton[s]))
    taken, at = bytearray(size), CLASSES
    for state in forks:  # each starts where the one before found room
        moves = automaton[state]
        while any(taken[at + c] for c in moves):
            at += 1
            if at + 2 * CLASSES > len(taken):
                taken.extend(bytes(size))
        place[state] = at
        for c in moves:
            taken[at + c] = 1
    if len(taken) > size:
        owner, target = np.full(len(taken), -1), np.zeros(len(taken), np.int64)
    free = CLASSES
    for state, moves in enumerate(automaton):  # states with one way on fill the gaps
        if state and len(moves) == 1:
            free = taken.find(0, free)
            taken[free] = 1
            place[state] = free - next(iter(moves))
        for c, to in moves.items() if state else ():
            owner[place[state] + c], target[place[state] + c] = state, to
    return place, owner, target


@dataclass
class Languages:
    """The packed automata of all languages, end to end, and the class of every character."""

    names: list[str]
    bits: np.ndarray  # what it costs to name a phrase of each sample
    classes: np.ndarray
    starts: np.ndarray  # the state after the first character of a phrase, by language and class
    place: np.ndarray
    owner: np.ndarray
    target: np.ndarray


def _classes(samples: dict[str, str]) -> np.ndarray:
    """The class of every character, capitals like small letters; the most frequent letters have their own."""
    frequent = Counter("".join(samples.values()))
    own = {c: i + FIRST for i, (c, _) in enumerate(sorted(frequent.items(), key=lambda x: (-x[1], x[0]))[: CLASSES - FIRST]) if c != " "}
    out = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            out[i] = own.get(c.lower(), OTHER)
    return out


def pack_languages(samples: dict[str, str]) -> Languages:
    """Build the automata of all samples."""
    names, classes = sorted(samples), _classes(samples)
    starts = np.zeros((len(names), CLASSES), np.int32)
    parts, states, slots = [], 0, 0
    for i, name in enumerate(names):
        automaton = suffix_automaton(classes[[ord(c) for c in samples[name]]].tolist())
        place, owner, target = packed(automaton)
        for c, to in automaton[0].items():
            starts[i, c] = to + states
        # State 0 of each language stands for "no phrase yet"; it owns no slot.
        parts.append((place + slots, np.where(owner < 0, -1, owner + states), target + states))
        starts[i][starts[i] == 0] = states
        states, slots = states + len(place), slots + len(owner)
    bits = np.array([np.log2(max(2, len(samples[n]))) for n in names])
    joined = (np.concatenate([np.empty(0, int), *(p[i] for p in parts)]).astype(np.int32) for i in range(3))
    return Languages(names, bits, classes, starts, *joined)


def count_phrases(model: Languages, codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many phrases of each language's sample make up each stretch of ``codes``: one row per stretch.

    A phrase is as long as the sample allows; a character that the sample lacks is one by itself.
    """
    phrases = np.zeros((len(model.names), len(start)), np.int32)
    if phrases.size:
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        state = np.empty_like(phrases)
        alive = np.searchsorted(-length, -np.arange(length[0]), "left")  # how many stretches are longer than each step
        for step, count in enumerate(alive.tolist()):
            code, now = codes[start[:count] + step], state[:, :count]
            new = model.starts[:, code]
            if step:
                slot = model.place[now] + code
                on = model.owner[slot] == now
                new = np.where(on, model.target[slot], new)
                phrases[:, :count] += ~on
            else:
                phrases += 1
            state[:, :count] = new
        phrases[:, order] = phrases.copy()
    return phrases.T


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", documents: int = 64, characters: int = 900,
    id_col: str = "doc_id", text_col: str = "text",
) -> dict[str, str]:
    """A sample of each language: words in lower case from at most ``documents`` texts, about ``characters`` of each.

    The documents are chosen by a hash of their ids. A longer text gives six
    pieces, evenly spread from its start to its end. Rows with a null id, text
    or language are left out.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    size, piece = F.char_length("text"), characters // PIECES
    starts = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: (i * (size - piece) / (PIECES - 1)).cast("int") + 1)
    spread = F.array_join(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(piece))), " ")
    rows = (
        labelled.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])
        .select("lang", "id", F.when(size <= characters, F.col("text")).otherwise(spread).alias("text"))
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.id, r.text)):
        samples.setdefault(row.lang, []).append(" ".join("".join(c if c.isalpha() else " " for c in row.text.lower()).split()))
    return {lang: f" {' '.join(texts)} " for lang, texts in samples.items() if any(texts)}


def parse_texts(model: Languages, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of each text (UTF-8) by language, and its number of letters."""
    texts = len(offsets) - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = model.classes[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    letter = codes != SPACE
    keep = letter.copy()  # of several other characters in a row only the first stays, and none before the first letter
    keep[1:] |= letter[:-1]
    first = characters[:-1][np.diff(characters) > 0]
    keep[first] = letter[first]
    kept = np.concatenate([[0], np.cumsum(keep)])[characters]
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[characters])
    count = -(-np.diff(kept) // STRETCH)
    text = np.repeat(np.arange(texts), count)
    start = kept[:-1][text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    found = count_phrases(model, codes[keep], start, np.minimum(STRETCH, kept[1:][text] - start))
    phrases = np.zeros((texts, len(model.names)))
    np.add.at(phrases, text, found)
    return phrases, letters


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text.

    The language with the fewest phrases for each letter, weighed by what it
    costs to name a phrase of its sample, wins; ties go to the first name. The
    score is by how much it beats the second best (0 to 1). A text that is null
    or has no letter gives ``und`` and 0, as do all texts if there are no
    samples. Rows that repeat an id are texts of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pack_languages(samples))
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        model = shared.value
        phrases, letters = parse_texts(model, data, offsets)
        found = letters > 0
        if not model.names:
            return [pa.array([UNKNOWN] * len(found), pa.string()), np.zeros(len(found))]
        cost = phrases * model.bits / np.maximum(letters, 1)[:, None]
        best = cost.argmin(axis=1)
        ranked = np.sort(np.concatenate([cost, np.full((len(found), 1), model.bits.max() * 2)], axis=1), axis=1)
        margin = np.where(found, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
        names = [model.names[i] if ok else UNKNOWN for i, ok in zip(best, found, strict=True)]
        return [pa.array(names, pa.string()), np.clip(margin, 0, 1)]

    return per_text(docs, id_col, text_col, fields, lambda: compute)
