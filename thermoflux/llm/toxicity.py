"""Toxic documents by a learned lexicon, matched with misspellings, and the context of each match.

The lexicon's words and word stems form tries. Their intersections with Levenshtein automata, which
allow more edits for longer words and take a swap of neighbours as one, are compiled into tables;
every word of a text steps through each.
Matches between quotation marks count apart from open ones, and so do misspelled ones.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm.textbatch import LOWER, held_out, labelled_sample, map_texts
from thermoflux.sources.tables import read_table

MAX_LEARNED = 20_000
MAX_TERMS = 400
MAX_STATES = 30_000
TOGETHER = 25
WINDOW = 60
LIMIT = 0.3
QUOTES = np.zeros(256, bool)
QUOTES[[0x22, 0x60]] = True


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter or digit, and its small form."""
    every = [chr(x) for x in range(0x110000)]
    inside = np.fromiter((x.isalnum() for x in every), bool, len(every))
    small = np.arange(len(every), dtype=np.uint32)
    for x in np.flatnonzero(inside[:0x20000]).tolist():
        low = every[x].lower()
        if len(low) == 1 and len(low.encode()) == len(every[x].encode()):
            small[x] = ord(low)
    return inside, small


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case, and which of them belong to letters and digits.

    The few capitals whose small form takes another number of bytes stay as they are.
    """
    low = LOWER[data]
    word = ((low >= 97) & (low <= 122)) | ((low >= 48) & (low <= 57))
    for first, last, length in ((0xC2, 0xDF, 2), (0xE0, 0xEF, 3), (0xF0, 0xF4, 4)):
        starts = np.flatnonzero((data >= first) & (data <= last))
        if not len(starts):
            continue
        inside, small = _characters()
        points = (data[starts] & (0x7F >> length)).astype(np.uint32)
        for k in range(1, length):
            points = points << np.uint32(6) | (data[starts + k] & 0x3F)
        lowered = small[points]
        for k in range(length - 1, 0, -1):
            low[starts + k] = 0x80 | (lowered & np.uint32(0x3F))
            lowered = lowered >> np.uint32(6)
            word[starts + k] = inside[points]
        low[starts] = lowered | np.uint32(0xFF00 >> length & 0xFF)
        word[starts] = inside[points]
    return low, word


def learn_lexicon(sample: DataFrame, most: int = MAX_TERMS) -> list[tuple[str, bool]]:
    """Words and stems that mark toxic documents: (text, whether any ending may follow), commonest first.

    A stem is a beginning of four or more letters under which several such words lie. Words seen under
    a chosen stem follow as terms of their own, as only whole words are matched with misspellings.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    words = sample.select("doc_id", "label", F.explode(words).alias("word")).where(F.length("word").between(3, 40))
    seen = words.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    beginnings = F.transform(F.sequence(F.lit(4), F.greatest(F.length("word"), F.lit(4))), lambda n: F.left(F.col("word"), n))
    stems = (seen.select("bad", "good", F.explode(beginnings).alias("word"))
             .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum((F.col("bad") > 1).cast("int")).alias("forms")))
    bad, count = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < bad < count:
        return []
    # Among so many words, some would by chance stand in toxic documents only; the telling ones do so more often.
    least = math.log(20 * seen.count()) / math.log(count / bad)
    mostly_bad = (F.col("bad") + 0.5) * (count - bad + 1) > 20 * (F.col("good") + 0.5) * (bad + 1)
    found = (seen.select("word", "bad", F.lit(False).alias("stem"), "good")
             .unionAll(stems.where("forms >= 5").select("word", "bad", F.lit(True), "good"))
             .where((F.col("bad") >= least) & mostly_bad).orderBy(F.desc("bad"), F.desc(F.length("word")), "word", "stem").limit(10 * most))
    ways = F.concat(F.array(F.struct("word", F.lit(False).alias("stem"))),
                    F.transform(beginnings, lambda x: F.struct(x.alias("word"), F.lit(True).alias("stem"))))
    within = (words.where("label = 1").select("doc_id", F.explode(ways).alias("way")).select("doc_id", "way.*")
              .join(F.broadcast(found), ["word", "stem"]).groupBy("word", "stem").agg(F.collect_set("doc_id").alias("docs")).collect())
    terms = _explaining({(x.word, x.stem): set(x.docs) for x in within}, least, most)
    chosen = [word for word, stem in terms if stem]
    if not chosen:
        return terms
    under = F.exists(F.lit(chosen), lambda stem: F.startswith(F.col("word"), stem))
    return terms + [(x.word, False) for x in seen.where((F.col("bad") > 1) & mostly_bad & under).select("word").orderBy("word").collect()]


def _explaining(within: dict[tuple[str, bool], set], least: float, most: int) -> list[tuple[str, bool]]:
    """Choose terms that explain documents which the terms before them explain little.

    Copies of one toxic document make all its words look telling; next to its real terms, the others
    add nothing. Each term that a document already has lowers its say by three tenths.
    """
    say: dict = {}
    chosen: list[tuple[str, bool]] = []
    waiting = sorted(within, key=lambda x: (-len(within[x]), -len(x[0]), x))
    while waiting and len(chosen) < most:
        gains = {x: sum(say.get(doc, 1.0) for doc in within[x]) for x in waiting}
        best = max(waiting, key=lambda x: (gains[x], len(x[0]), x))
        if gains[best] < least:
            break
        chosen.append(best)
        for doc in within[best]:
            say[doc] = say.get(doc, 1.0) * 0.7
        covers = lambda x, best=best: x[0].startswith(best[0]) if best[1] else x == best
        waiting = [x for x in waiting if gains[x] >= least and not covers(x) and not (x[1] and best[0].startswith(x[0]))]
    return chosen


def compile_lexicon(terms: list[tuple[str, bool]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Automata that together hold all terms with all their edits.

    States grow faster than terms, so neighbours in the alphabet share an automaton only up to a number
    of terms, and one that still outgrows its bound is halved.
    """
    terms = sorted(terms)
    waiting = [terms[k: k + TOGETHER] for k in range(0, max(len(terms), 1), TOGETHER)]
    automata = []
    while waiting:
        part = waiting.pop()
        automaton = _automaton(part)
        if automaton is None:
            waiting += [part[: len(part) // 2], part[len(part) // 2:]]
        else:
            automata.append(automaton)
    return automata


def _automaton(terms: list[tuple[str, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Byte classes, transition table and results (0 no match, 1 as written, 2 misspelled) of some terms.

    Words of 5 to 8 bytes may hold one edit, longer ones two, stems none. State 0 is the dead end.
    None if several terms need more states than the bound.
    """
    trie: list[dict[int, int]] = [{}]
    ends: dict[int, tuple[int, bool]] = {}
    reach = [0]
    for term, stem in terms:
        word = term.encode()
        edits = 0 if stem or len(word) < 5 else 1 if len(word) < 9 else 2
        node = 0
        reach[0] = max(reach[0], edits)
        for byte in word:
            if byte not in trie[node]:
                trie[node][byte] = len(trie)
                trie.append({})
                reach.append(0)
            node = trie[node][byte]
            reach[node] = max(reach[node], edits)
        most, any_ending = ends.get(node, (0, False))
        ends[node] = (max(edits, most), stem or any_ending)
    letters = sorted({x for node in trie for x in node})
    classes = np.zeros(256, np.int64)
    classes[letters] = np.arange(1, len(letters) + 1)

    def close(places: dict[int, int]) -> frozenset:
        """Add what leaving out letters of the lexicon reaches, and keep the fewest edits per place."""
        todo = [x for x in places.items() if not isinstance(x[0], tuple)]
        while todo:
            node, edits = todo.pop()
            for child in trie[node].values():
                if edits < reach[child] and places.get(child, 9) > edits + 1:
                    places[child] = edits + 1
                    todo.append((child, edits + 1))
        return frozenset(places.items())

    def result(places: frozenset) -> int:
        hits = [edits for node, edits in places if node in ends and edits <= ends[node][0]]
        return 0 if not hits else 1 if min(hits) == 0 else 2

    start, final = close({0: 0}), "any ending"
    states: dict = {frozenset(): 0, start: 1, final: 2}
    queue, table, results = [start], {0: [0] * (len(letters) + 1), 2: [2] * (len(letters) + 1)}, {0: 0, 1: result(start), 2: 1}
    for places in queue:
        if len(states) > MAX_STATES and len(terms) > 1:
            return None
        row = []
        for letter in [None, *letters]:
            after: dict = {}
            for node, edits in places:
                if isinstance(node, tuple):  # after the first letter of a swap: where it leads, and the letter it waits for
                    moves = [(node[0], edits)] if node[1] == letter else []
                else:
                    moves = [(child, edits + (byte != letter)) for byte, child in trie[node].items()] + [(node, edits + 1)]
                    moves += [((trie[child][letter], byte), edits + 1) for byte, child in trie[node].items() if byte != letter and letter in trie[child]]
                for to, cost in moves:
                    if cost <= reach[to[0] if isinstance(to, tuple) else to] and after.get(to, 9) > cost:
                        after[to] = cost
            stem = any(node in ends and ends[node][1] and edits == 0 for node, edits in after.items())
            key = final if stem else close(after)
            if key not in states:
                states[key] = len(states)
                results[states[key]] = result(key)
                queue.append(key)
            row.append(states[key])
        table[states[places]] = row
    return classes, np.array([table[k] for k in range(len(states))], np.int32), np.array([results[k] for k in range(len(states))], np.int8)


def _word_kinds(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: tuple) -> np.ndarray:
    """What one automaton finds each word to be."""
    classes, table, results = automaton
    steps = classes[low]
    states = np.ones(len(starts), np.int32)
    live, at = np.arange(len(starts)), 0
    while len(live):
        states[live] = table[states[live], steps[starts[live] + at]]
        at += 1
        live = live[(states[live] > 0) & (states[live] != 2) & (starts[live] + at < ends[live])]
    return results[states]


def match_counts(data: np.ndarray, offsets: np.ndarray, lexicon: list[tuple]) -> np.ndarray:
    """Per text, logarithms of 1 + matches: open as written, quoted, misspelled; and matches per word."""
    low, word = folded(data)
    word = np.concatenate([[False], word, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    kinds = np.zeros(len(starts), np.int8)
    for automaton in lexicon:
        found = _word_kinds(low, starts, ends, automaton)
        kinds = np.where((kinds > 0) & (found > 0), np.minimum(kinds, found), kinds | found)
    hits = np.flatnonzero(kinds)
    owner = np.searchsorted(offsets, starts[hits], "right") - 1
    marks = np.concatenate([[0], np.cumsum(QUOTES[data])])
    curly = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        curly[1:-2] = np.cumsum((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & np.isin(data[2:], (0x9C, 0x9D, 0x9E)))
        curly[-2:] = curly[-3]
    marks = marks + curly
    before = marks[starts[hits]] - marks[np.maximum(starts[hits] - WINDOW, offsets[owner])]
    after = marks[np.minimum(ends[hits] + WINDOW, offsets[owner + 1])] - marks[ends[hits]]
    quoted = (before % 2 == 1) & (after % 2 == 1)
    count = lambda chosen: np.bincount(owner[chosen], minlength=len(offsets) - 1)
    plain, cited, bent = (count(x) for x in ((kinds[hits] == 1) & ~quoted, quoted, (kinds[hits] == 2) & ~quoted))
    words = np.diff(np.searchsorted(starts, offsets))
    return np.stack([np.log1p(plain), np.log1p(cited), np.log1p(bent), 10 * (plain + bent) / np.maximum(words, 10)], axis=1)


def fit_toxicity(sample: DataFrame) -> dict:
    """Learn the lexicon and what each kind of match weighs from documents with a 0/1 ``label``."""
    lexicon = compile_lexicon(learn_lexicon(sample))
    tagged = sample.select(F.col("label").cast("long").alias("doc_id"), "text")
    rows = map_texts(tagged, lambda data, offsets: [match_counts(data, offsets, lexicon).tolist()], "counts array<double>").toArrow()
    if not rows.num_rows:
        return {"lexicon": lexicon, "weights": np.zeros(5)}
    labels = rows["doc_id"].to_numpy()
    values = np.column_stack([np.array(rows["counts"].to_pylist()), np.ones(len(labels))])
    weights = np.zeros(values.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((values * (chance * (1 - chance))[:, None]).T @ values + 0.1 * np.eye(len(weights)), slope)
    return {"lexicon": lexicon, "weights": weights}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text; null texts count as empty."""

    def score(data: np.ndarray, offsets: np.ndarray) -> list:
        counts = match_counts(data, offsets, model["lexicon"])
        return [1 / (1 + np.exp(-np.clip(counts @ model["weights"][:-1] + model["weights"][-1], -50, 50)))]

    return map_texts(docs, score, "score double")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from a bounded sample of labels outside the held-out quarter."""
    docs, kept = read_table(spark, data_dir, "documents"), held_out(4, 2)
    model = fit_toxicity(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", kept, MAX_LEARNED))
    return score_toxicity(docs, model).select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
