"""Benchmark decontamination with templates, so that changed numbers or names do not hide a question.

Numbers, units after them and names become typed placeholders.  A capitalised word that
opens a sentence may be a name or not, so its windows are taken in both forms.
Windows of the resulting template words are joined with those of the benchmark.
Windows that keep their distance form one passage; it counts when it covers
enough of the item or is long by itself.  Windows with a changed value take part only if that value is
changed in the same way in the whole passage.  Items too short or too full of numbers
for such windows are looked for as a whole, with their own values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import let, remembered, staged, texts_column

#: Words that are units when they follow a number.
UNITS = frozenset(
    b"mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    b"mg g kg t oz lb lbs gram grams kilogram kilograms ton tons ounce ounces pound pounds ml l liter liters litre litres "
    b"gallon gallons s sec min h hr hour hours minute minutes second seconds day days week weeks month months year years "
    b"percent dollar dollars cent cents euro euros degree degrees volt volts watt watts joule joules newton newtons".split()
)
#: Numbers written as words.
NUMBER_WORDS = frozenset(
    b"zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    b"twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
#: Items with fewer words are found in many texts that have nothing to do with them.
FEW_WORDS = 5
#: Distinct benchmark windows up to which tasks hold them all and send only matching windows to the join.
MOST_HELD = 4_000_000
#: Bytes of text whose windows are made together.
SLICE_BYTES = 1 << 17

_PLAIN, _NAME, _NUMBER, _UNIT, _ENDS, _EMPTY = 0, 1, 2, 4, 8, 16
_FLAGS = 31
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBERLIKE = re.compile(r"[\W_]*\d[\d.,:/]*[^\W\d_]{0,3}[\W_]*$")
_ENDING = (b".", b"!", b"?", b":")
_MARKS = b".,;:!?\"'()[]"
#: Words that are not punctuation where an item is looked for as a whole.
_SIGNS = frozenset("+-*/=<>^%×÷")
_NOTHING = np.uint64(xxhash.xxh64_intdigest(b"") & ~_FLAGS)
_BASE = 0x9E3779B97F4A7C15
#: Windows whose forms are made at a time.
_PIECE = 20_000
_MIX = np.array([pow(_BASE, k, 1 << 64) for k in range(1, 65)], np.uint64)


class _Words(dict):
    """Hash and kind of each written word."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_MARKS)
        if core.isalpha():
            name, core = core[:1].isupper() and core[1:].islower(), core.lower()
            flags = _NAME if name else _PLAIN
        else:
            core, flags = self._other(word.decode("utf-8", "replace"))
        if core in UNITS:
            flags = _UNIT
        elif core in NUMBER_WORDS:
            flags = _NUMBER
        if word.rstrip(b"\"')]")[-1:] in _ENDING:
            flags |= _ENDS
        value = xxhash.xxh64_intdigest(core) & ~_FLAGS | flags
        if len(self) < 400_000:
            self[word] = value
        return value

    @staticmethod
    def _other(text: str) -> tuple[bytes, int]:
        """The core and kind of a word that is not just Latin letters without accents."""
        core = _EDGES.sub("", text)
        flags = _PLAIN
        if not core:
            core, flags = text if text in _SIGNS else "", _EMPTY
        elif not core.isalpha() and _NUMBERLIKE.match(text):
            flags = _NUMBER
        elif core[0].isupper() and core[1:].islower():
            flags = _NAME
        return core.lower().encode(), flags


def _runs(words: np.ndarray, lengths: Iterable[int]) -> Iterator[np.ndarray]:
    """For each length, the hashes of all runs of so many words."""
    up = np.cumprod(np.full(len(words), _BASE, np.uint64))
    down = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])
    for length in lengths:
        if length <= len(words):
            yield (sums[length:] - sums[:-length]) * down[: len(words) - length + 1] + np.uint64(length)


def template_windows(size: int, least_words: int, held: np.ndarray | None = None, lengths: Sequence[int] | None = None) -> Callable[[list[bytes]], list[tuple]]:
    """A function from texts to the template windows of each: number, hashes, places, whether openers are names, values.

    Windows with fewer than ``least_words`` plain words, sentence openers included, say
    too little and are left out.  A form with openers as names has half a window of other
    words at least.  Without ``lengths`` the texts are items: one without windows gives
    one hash of all its words, and their number as the last value.  With ``lengths``, those
    numbers, the texts are documents, which give the runs of so many words as well.  With
    ``held``, sorted hashes, only windows among them are returned.
    """
    known = remembered(_Words)
    most_slots = max(size // 2, size - least_words)
    if held is not None:
        likely = np.zeros(1 << 24, bool)
        likely[held >> np.uint64(40)] = True

    def matching(sums: np.ndarray, places: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = (sums ^ sums >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        if held is None:
            return hashes, places, taken
        found = np.flatnonzero(likely[hashes >> np.uint64(40)])
        if len(found):
            # ``np.isin`` would sort or hash all of ``held`` each time.
            found = found[held[np.minimum(np.searchsorted(held, hashes[found]), len(held) - 1)] == hashes[found]]
        return hashes[found], places[found], taken[found]

    def windows(texts: list[bytes]) -> list[tuple[int, list[int], list[int], list[bool], list[str], int]]:
        # The words of all texts stand in one array; no window reaches from one text into the next.
        parts = [text.split() for text in texts]
        words = list(chain.from_iterable(parts))
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        opening = (np.cumsum(counts) - counts)[counts > 0]
        text_of = np.repeat(np.arange(len(texts)), counts)
        seen = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        flags = (seen & np.uint64(_FLAGS)).astype(np.uint8)
        begins = np.ones(len(words), bool)
        begins[1:] = flags[:-1] & _ENDS > 0
        begins[opening] = True
        follows = np.zeros(len(words), bool)
        follows[1:] = flags[:-1] & _NUMBER > 0
        follows[opening] = False

        kept = np.flatnonzero(flags & _EMPTY == 0)
        owner = text_of[kept]
        firsts = np.searchsorted(owner, np.arange(len(texts)))
        named = flags & _NAME > 0
        slot = np.where(flags & _NUMBER > 0, 1, np.where((flags & _UNIT > 0) & follows, 2, np.where(named & ~begins, 3, 0)))[kept]
        opener = (named & begins)[kept]
        plain = seen[kept] & ~np.uint64(_FLAGS)
        tokens = np.where(slot > 0, slot.astype(np.uint64), plain)
        n = max(len(tokens) - size + 1, 0)
        sums = np.zeros(n, np.uint64)
        for k in range(size):
            sums += tokens[k : k + n] * _MIX[k]
        filled = np.concatenate([[0], np.cumsum(slot > 0)])
        filled = filled[size:] - filled[:n]
        # Documents may have a name inside a sentence where the item has it at the beginning.
        telling = np.flatnonzero((filled <= (size - least_words if lengths is None else most_slots)) & (owner[size - 1 :] == owner[:n]))
        totals = np.bincount(owner[telling], minlength=len(texts)).tolist()
        pieces = [matching(sums[telling], telling, np.zeros(len(telling), np.int64))]
        openers = np.concatenate([[0], np.cumsum(opener)])
        some = telling[(openers[telling + size] > openers[telling]) & (filled[telling] < most_slots)]
        for begin in range(0, len(some), _PIECE):
            # Each opener doubles the forms of the windows it is in.
            at = some[begin : begin + _PIECE]
            form, slots, taken = sums[at], filled[at], np.zeros(len(at), np.int64)
            for k in range(size):
                more = np.flatnonzero(opener[at + k] & (slots < most_slots))
                form = np.concatenate([form, form[more] + (np.uint64(3) - plain[at[more] + k]) * _MIX[k]])
                slots = np.concatenate([slots, slots[more] + 1])
                taken = np.concatenate([taken, taken[more] | 1 << k])
                at = np.concatenate([at, at[more]])
            new = taken > 0
            pieces.append(matching(form[new], at[new], taken[new]))

        found = [([], [], [], []) for _ in texts]

        def add(owners: np.ndarray, *columns: Iterable) -> None:
            for text, value, place, name, filled_in in zip(owners.tolist(), *columns):
                hashes, places, names, values = found[text]
                hashes.append(value)
                places.append(place)
                names.append(name)
                values.append(filled_in)

        def values_in(i: int, bits: int) -> str:
            return "\n".join([_EDGES.sub("", words[kept[p]].decode("utf-8", "replace")).lower() for p in range(i, i + size) if slot[p] or bits >> p - i & 1])

        hashes, places, taken = map(np.concatenate, zip(*pieces, strict=True))
        owners = owner[places]
        add(owners, hashes.view(np.int64).tolist(), (places - firsts[owners]).tolist(), (taken > 0).tolist(), map(values_in, places.tolist(), taken.tolist()))

        wholes = [0] * len(texts)
        if lengths is None or len(lengths):
            exact = seen & ~np.uint64(_FLAGS)
            some = np.flatnonzero(exact != _NOTHING)
            exact, owner = exact[some], text_of[some]
            firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
            if lengths is None:
                for text in np.flatnonzero((np.bincount(text_of[kept], minlength=len(texts)) > 0) & (np.array(totals) == 0)).tolist():
                    own = exact[firsts[text] : firsts[text + 1]]
                    totals[text], wholes[text] = 1, len(own)
                    for sums in _runs(own, [len(own)]):
                        hashes, places, _ = matching(sums, np.arange(len(sums)), np.arange(len(sums)))
                        add(np.full(len(places), text), hashes.view(np.int64).tolist(), places.tolist(), repeat(False), repeat(""))
            else:
                for length, sums in zip(lengths, _runs(exact, lengths), strict=False):
                    inside = np.flatnonzero(owner[length - 1 :] == owner[: len(sums)])
                    hashes, places, _ = matching(sums[inside], inside, inside)
                    # Of equal runs in a text the first counts.
                    order = np.lexsort((places, hashes, owner[places]))
                    hashes, places = hashes[order], places[order]
                    first = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[places[1:]] != owner[places[:-1]]))[: len(places)]
                    hashes, places = hashes[first], places[first]
                    owners = owner[places]
                    add(owners, hashes.view(np.int64).tolist(), (places - firsts[owners]).tolist(), repeat(False), repeat(""))
        return [(total, *rows, whole) for total, rows, whole in zip(totals, found, wholes, strict=True)]

    return windows


def _fitting(windows: Column) -> Column:
    """Numbers of the windows in which each value is unchanged or has one new value in all windows."""
    changes = F.array_distinct(F.flatten(F.transform(windows, lambda w: w["changes"])))
    several = let(F.transform(changes, lambda c: c["was"]), lambda was: F.filter(was, lambda value, i: F.array_position(was, value) <= i))
    fits = lambda w, mixed: F.forall(w["changes"], lambda c: (c["was"] == c["now"]) | ~F.array_contains(mixed, c["was"]))
    fitting = let(several, lambda mixed: F.filter(windows, lambda w: fits(w, mixed)))
    return F.array_distinct(F.transform(fitting, lambda w: w["number"]))


def _has_run(numbers: Column, length: int) -> Column:
    """Whether so many of the distinct numbers follow each other."""
    return let(F.array_sort(numbers), lambda n: F.exists(F.transform(n, lambda x, i: F.coalesce(F.get(n, i + length - 1) == x + length - 1, F.lit(False))), lambda run: run))


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_words: int = 5, least_share: float = 0.3, long_passage: int = 50) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, units or names.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark;
    other columns are ignored.  Returns one row per pair: doc_id, item_id, share
    (of the item's windows, in the best passage), verbatim (no value changed) and short_item
    (the item has fewer than ``FEW_WORDS`` words, so the match says little).  A
    passage counts from ``least_share`` on, or from ``long_passage`` words in a row.
    Letter case and punctuation do not count.  Items under ``window`` words, or with too
    few words between their numbers and names, match only word for word; one of a single
    common word is thus in every text with that word, marked as a short item.  Null and empty texts match nothing.  Rows that share an id count as one document or
    item if their texts agree.  Empty tables give an empty table.
    """

    def exploded(df: DataFrame, key: str, held: np.ndarray | None = None, lengths: Sequence[int] | None = None) -> DataFrame:
        fields = "total long, window array<bigint>, place array<bigint>, named array<boolean>, value array<string>, whole long"
        column = texts_column(lambda: template_windows(window, least_words, held, lengths), fields, SLICE_BYTES)
        found = df.select(key, column("text").alias("w")).where("size(w.window) > 0")
        return found.select(key, "w.total", "w.whole", F.inline(F.arrays_zip("w.window", "w.place", "w.named", "w.value")))

    items = exploded(benchmark, "item_id").distinct().withColumnsRenamed({"place": "item_place", "named": "item_named", "value": "item_value"})
    # Windows are numbered without those that say too little, which interrupt no passage.
    items = staged(items.withColumn("number", F.dense_rank().over(Window.partitionBy("item_id").orderBy("item_place"))), "benchmark-windows")
    known = items.select("window").distinct().limit(MOST_HELD + 1).toPandas()["window"].to_numpy(np.int64)
    held = np.sort(known.view(np.uint64)) if len(known) <= MOST_HELD else None
    lengths = sorted(r["whole"] for r in items.where("whole > 0").select("whole").distinct().collect())
    pairs = exploded(docs, "doc_id", held, lengths).drop("total", "whole").join(items, "window")

    changes = F.arrays_zip(F.split("item_value", "\n").alias("was"), F.split("value", "\n").alias("now"))
    passages = pairs.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.max("total").alias("total"),
        F.max("whole").between(1, FEW_WORDS - 1).alias("short_item"),
        F.collect_set(F.struct("number", (F.col("named") | F.col("item_named")).alias("named"), changes.alias("changes"))).alias("windows"),
    )
    # Openers that are no names may change in several ways; the windows without them as names count alone too.
    forms = F.col("windows"), F.filter("windows", lambda w: ~w["named"])
    return (
        passages.withColumn("fitting", F.array(*map(_fitting, forms)))
        .withColumn("share", F.array_max(F.transform("fitting", F.size)) / F.col("total"))
        .where((F.col("share") >= least_share) | F.exists("fitting", lambda numbers: _has_run(numbers, max(1, long_passage - window + 1))))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.bool_or(~F.exists("windows", lambda w: F.exists(w["changes"], lambda c: c["was"] != c["now"]))).alias("verbatim"), F.bool_or("short_item").alias("short_item"))
    )
