"""Spelling variants: words that differ by one letter from a much more frequent one.

Candidates come from composing three finite-state machines: the minimised acceptor of the
vocabulary, a transducer that inserts, deletes or replaces one letter, and the acceptor
again. The composed machine accepts just the pairs of words that are one edit apart.

It is built in parts. A word is divided into stretches of about ``STRETCH`` letters, and the
edit lies in one of them, so two near words agree in all letters before and after it. Those
letters fix the states in which the machine enters and leaves the stretch: each pair of such
states is a part of its own, with an acceptor of only the stretches that words have there. A
part is small however large the vocabulary is, since few different stretches of that length
exist. Pairs are counted where they are found and never leave their task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches, each
from spendlens.llm.components import written

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, RATIO = 5, 3, 2
STRETCH, MOST_STRETCHES = 4, 8
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 18


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A to Z in lower case, and how often each occurs.

    Words of fewer letters or occurrences are left out. A null text has no words.
    """
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = re.compile(WORD).findall, Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in words], pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for own in each(batch.column(0)):
                words.update(found(own or ""))
                if len(words) > COUNTED_WORDS:
                    yield counts()
                    words.clear()
        yield counts()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").where(F.char_length("word") >= min_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """Minimised acceptors of sets of equally long words, which share their states; state 0 is the end."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {(): 0}

    def _merged(self, arcs: dict[str, int]) -> int:
        state = self.known.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def add(self, words: Iterable[str]) -> int:
        """The first state of an acceptor of ``words``, which are sorted."""
        path, last = [{}], ""  # arcs of the states along the last word, which may still get more

        def close(length: int) -> None:
            while len(path) > length + 1:
                arcs = self._merged(path.pop())
                path[-1][last[len(path) - 1]] = arcs

        for word in words:
            shared = len(commonprefix((last, word)))
            close(shared)
            path.extend({} for _ in range(len(word) - shared))
            last = word
        close(0)
        return self._merged(path[0])

    def _same_rest(self, edited: list[tuple[int, int, str, str]]) -> Iterator[tuple[str, str]]:
        """Pairs that go on alike from pairs of states and the letters so far."""
        while edited:
            x, y, left, right = edited.pop()
            if not x:
                yield left, right
                continue
            x, y = self.arcs[x], self.arcs[y]
            edited.extend((x[c], y[c], left + c, right + c) for c in x if c in y)

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """All pairs of the acceptor's words that differ in one letter."""
        same = [(start, "")]
        while same:
            state, word = same.pop()
            arcs = self.arcs[state]
            same.extend((x, word + c) for c, x in arcs.items())
            yield from self._same_rest([(x, y, word + c, word + d) for (c, x), (d, y) in combinations(arcs.items(), 2)])

    def deleted(self, start: int, shorter: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """All pairs of a word and a shorter one that lacks one of its letters.

        Of equal letters in a row the last one counts as deleted, so each pair comes once.
        Pairs that lack the very last letter are left out unless ``at_end``.
        """
        same = [(start, shorter, "")]
        while same:
            x, y, word = same.pop()
            shorter_arcs = self.arcs[y]
            for c, rest in self.arcs[x].items():
                if c in shorter_arcs:
                    same.append((rest, shorter_arcs[c], word + c))
                if not rest:
                    if at_end:
                        yield word + c, word
                    continue
                own = self.arcs[rest]
                yield from self._same_rest([(own[d], z, word + c + d, word + d) for d, z in shorter_arcs.items() if d != c and d in own])


def _stretches(words: DataFrame) -> DataFrame:
    """Each word once per stretch in which an edit may lie, with what comes before and after it.

    The shorter word of a pair sets the stretches, so a word is divided both by its own length
    and, as the longer one, by one letter less.
    """
    length = F.col("length")
    many = F.least(F.lit(MOST_STRETCHES), F.ceil(length / STRETCH)).cast("int")
    roles = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
    roles = roles.withColumn("length", F.char_length("word") - F.col("longer")).where("length > 0")
    cuts = roles.select("*", many.alias("many"), F.explode(F.sequence(F.lit(0), many - 1)).alias("stretch"))

    def border(nth: Column) -> Column:
        return F.floor(nth * length / F.col("many")).cast("int")

    start, end = border(F.col("stretch")), border(F.col("stretch") + 1) + F.col("longer")
    word = F.col("word")
    return cuts.select(
        "length", "stretch", word.substr(F.lit(1), start).alias("before"), word.substr(end + 1, F.char_length(word)).alias("after"),
        "longer", word.substr(start + 1, end - start).alias("letters"), "n", (F.col("stretch") == F.col("many") - 1).alias("final"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of every word of ``words(word, n)`` that has near words.

    Near words differ by exactly one inserted, deleted or replaced letter; ``form`` is the most
    frequent of them, the first in code-point order of equals.
    """
    part = ["length", "stretch", "before", "after"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, left = ["word", "n_near", "form", "form_n"], None

        def found(rows: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            longer, letters, counts = (rows.column(c).to_pylist() for c in ("longer", "letters", "n"))
            out = []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if b - a < 2 or longer[a]:  # sorted: without a first shorter word there is none
                    continue
                split = longer.index(1, a, b) if longer[b - 1] else b
                own, machine, near = dict(zip(letters[a:b], counts[a:b], strict=True)), Acceptor(), {}
                start = machine.add(letters[a:split])
                pairs = list(machine.replaced(start))
                if split < b:
                    pairs += machine.deleted(machine.add(letters[split:b]), start, rows.column("final")[a].as_py())
                if not pairs:
                    continue
                before, after = rows.column("before")[a].as_py(), rows.column("after")[a].as_py()
                for one, other in pairs:
                    for word, form in ((one, other), (other, one)):
                        n, best = near.get(word, (0, (1, "")))
                        near[word] = n + 1, min(best, (-own[form], form + after))
                out += [(before + word + after, n, before + form, -count) for word, (n, (count, form)) in near.items()]
            types = (pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*out, strict=True) if out else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([left, rows]) if left else rows).combine_chunks()
            new = np.zeros(max(0, len(rows) - 1), bool)
            for name in part:
                column = rows.column(name)
                new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            yield found(rows, starts[:-1], starts[1:])
            left = rows.slice(starts[-1])  # may go on in the next batch
        if left:
            yield found(left.combine_chunks(), np.array([0]), np.array([len(left)]))

    dealt = _stretches(words).repartition(*part).sortWithinPartitions(*part, "longer", "letters")
    pairs = dealt.mapInArrow(compose, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms(word, form)``: each word's last form, found by doubling the steps taken per round."""
    steps = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words(word, n)``, which are distinct.

    A word's form is its most frequent near word, if that is at least ``ratio`` (2 or more)
    times as frequent as the word itself; else form and form_n are null. Its root is reached
    by following forms to the last. Null words are left out; an empty table gives no rows.
    """
    words = written(words.where("word is not null").select("word", "n"), "spelling-words")
    near = near_words(words).withColumnRenamed("form_n", "most")
    frequent = F.col("most") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("most")).alias("form_n")
    )
    found = written(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
