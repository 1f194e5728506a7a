"""Finding credentials in texts: by fixed rules, and by formats learned from what the rules find.

Rules know a credential by the word before it (``password = ...``), by its first letters
or by its length.  The same kinds of value also turn up without any of these.  So the
values that the rules find teach one automaton per kind: their prefix tree, in which
states are merged as long as the frequencies of what follows agree.  Two more learn
from ordinary strings of a sample of documents.  Every other string is then scored by
all of them, and is reported if one of the credential formats makes it far likelier
than ordinary text does.  So a format that is common without any label counts as ordinary.

Each automaton learns from at most ``LEARNED_VALUES`` different strings, and ordinary
ones come from at most ``ORDINARY_DOCUMENTS`` texts.  Everything else covers all texts.

Defined results for odd input: null and empty texts hold no credentials; rows that share
a ``doc_id`` are treated alike; where the rules find nothing, nothing is learned and
nothing added; an empty table gives an empty result.  A column named ``secrets`` is replaced.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.llm.texts import Memo, map_batches
from rxkit.sources.tables import load_table

#: Name, pattern, group that holds the value, and least length of that value.
RULES = [
    (
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
KINDS = [kind for kind, *_ in RULES]
_COMPILED = [(kind, re.compile(pattern).finditer, group, least) for kind, pattern, group, least in RULES]
#: Strings that may be a credential.
_STRINGS = re.compile(r"[A-Za-z0-9+/_.=-]{8,}").finditer
#: Number of different characters in such strings.
_ALPHABET = 68

#: Number of different strings that an automaton learns from.
LEARNED_VALUES = 4000
#: Longer strings are found, but teach nothing.
LEARNED_LENGTH = 256
#: Number of texts whose ordinary strings may be learned.
ORDINARY_DOCUMENTS = 10_000
#: Ordinary strings: letters only, and all others.
ORDINARY = ("words", "numbers")


def rule_matches(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, value`` of every credential that the rules find."""
    return [
        (kind, m.start(), m.end(), m[group])
        for kind, find, group, least in _COMPILED
        for m in find(text)
        if len(m[group]) >= least
    ]


def other_strings(text: str, matches: list[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """The strings of ``text`` that no match touches."""
    strings = [(m.start(), m.end(), m[0]) for m in _STRINGS(text)]
    if matches:
        taken = bytearray(len(text))
        for _, start, end, _ in matches:
            taken[start:end] = b"\1" * (end - start)
        strings = [found for found in strings if 1 not in taken[found[0] : found[1]]]
    return strings


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings.

    The examples form a prefix tree.  From its root outwards, each branch is merged
    with the most similar state kept so far, if what follows both is equally frequent
    as far as the counts can tell; else its first state is kept as well.  Merging
    closes loops, so the automaton knows strings that no example shows.
    """

    def __init__(self, examples: list[str], confidence: float = 0.95):
        # How far a share may be off, times the root of its count.
        self._slack = math.sqrt(0.5 * math.log(2 / (1 - confidence)))
        self._seen: list[int] = []
        self._next: list[dict[str, int]] = []
        self._counts: list[Counter[str]] = []
        self._sorts: list[list[int]] = []  # digits, capitals, small letters, signs, ends
        self._new_state()
        for example in examples:
            self._add(example)
        kept = self._merged()
        place = {state: at for at, state in enumerate(kept)}
        #: Per state: letter -> log probability and next state; then those of the end and of any other letter.
        self.states = []
        for state in kept:
            whole = math.log(self._seen[state] + _ALPHABET + 1)
            steps = {
                letter: (math.log(n + 1) - whole, place[self._next[state][letter]])
                for letter, n in self._counts[state].items()
            }
            self.states.append((steps, math.log(self._sorts[state][-1] + 1) - whole, -whole))
        del self._seen, self._next, self._counts, self._sorts

    def _new_state(self) -> int:
        self._seen.append(0)
        self._next.append({})
        self._counts.append(Counter())
        self._sorts.append([0] * 5)
        return len(self._seen) - 1

    def _add(self, example: str) -> None:
        state = 0
        for letter in example:
            self._seen[state] += 1
            self._counts[state][letter] += 1
            sort = 0 if letter.isdigit() else 1 if letter.isupper() else 2 if letter.islower() else 3
            self._sorts[state][sort] += 1
            if letter not in self._next[state]:
                self._next[state][letter] = self._new_state()
            state = self._next[state][letter]
        self._seen[state] += 1
        self._sorts[state][-1] += 1

    def _merged(self) -> list[int]:
        """The states that are left; the most travelled branches are settled first."""
        kept, known = [0], {0}
        while True:
            branches = [
                (self._counts[state][letter], -state, letter)
                for state in kept
                for letter, target in self._next[state].items()
                if target not in known
            ]
            if not branches:
                return kept
            _, state, letter = max(branches)
            branch = self._next[-state][letter]
            similar = sorted(kept, key=lambda k: self._distance(k, branch))
            same = next((k for k in similar if self._alike(k, branch)), None)
            if same is None:
                kept.append(branch)
                known.add(branch)
            else:
                self._next[-state][letter] = same
                self._fold(same, branch)

    def _distance(self, a: int, b: int) -> float:
        """Largest difference between the shares of a sort of letter, or of ends, after two states."""
        n, m = self._seen[a], self._seen[b]
        return max(abs(x / n - y / m) for x, y in zip(self._sorts[a], self._sorts[b], strict=True))

    def _alike(self, state: int, branch: int) -> bool:
        """Whether the same strings follow ``state`` and ``branch``, which is still a tree, equally often."""
        pairs = [(state, branch)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._seen[a], self._seen[b]
            if m <= self._slack**2:
                continue  # too few to tell anything from here on
            slack = self._slack * (n**-0.5 + m**-0.5)
            letters = self._next[a].keys() | self._next[b].keys()
            if self._distance(a, b) > slack:
                return False
            if any(abs(self._counts[a][x] / n - self._counts[b][x] / m) > slack for x in letters):
                return False
            pairs += [(self._next[a][x], self._next[b][x]) for x in self._next[a].keys() & self._next[b].keys()]
        return True

    def _fold(self, state: int, branch: int) -> None:
        """Adds ``branch`` and all that follows it to ``state`` and what follows that."""
        pairs = [(state, branch)]
        while pairs:
            a, b = pairs.pop()
            self._seen[a] += self._seen[b]
            self._counts[a].update(self._counts[b])
            self._sorts[a] = [x + y for x, y in zip(self._sorts[a], self._sorts[b], strict=True)]
            for letter, target in self._next[b].items():
                if letter in self._next[a]:
                    pairs.append((self._next[a][letter], target))
                else:
                    self._next[a][letter] = target

    def log_probability(self, string: str) -> float:
        total, (steps, end, other) = 0.0, self.states[0]
        for letter in string:
            change, target = steps.get(letter, (other, 0))
            total += change
            steps, end, other = self.states[target]
        return total + end


def _examples(docs: DataFrame) -> DataFrame:
    """``kind, value``: what the rules find in all texts, and ordinary strings of some documents."""
    pick = F.xxhash64("text")
    picked = docs.where(F.col("text") != "").select(pick.alias("pick")).orderBy("pick").limit(ORDINARY_DOCUMENTS)
    last = picked.agg(F.max("pick")).first()[0]

    def find(batch):
        found = set()
        for text, picked in zip(batch.column("text").to_pylist(), batch.column("picked").to_pylist(), strict=True):
            matches = rule_matches(text)
            found.update((kind, value) for kind, *_, value in matches)
            if picked:
                found.update((ORDINARY[not value.isalpha()], value) for *_, value in other_strings(text, matches))
        found = [(kind, value) for kind, value in found if len(value) <= LEARNED_LENGTH]
        yield {"kind": [kind for kind, _ in found], "value": [value for _, value in found]}

    texts = docs.where("text IS NOT NULL").select("text", F.coalesce(pick <= F.lit(last), F.lit(False)).alias("picked"))
    return map_batches(texts, find, "kind string, value string").distinct()


def learn_formats(examples: DataFrame) -> dict[str, FormatAutomaton]:
    """One automaton for each kind of ``examples`` (``kind, value``)."""
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    some = examples.withColumn("__at", F.row_number().over(by_hash)).where(F.col("__at") <= LEARNED_VALUES)

    def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"kind": [key[0]], "automaton": [pickle.dumps(FormatAutomaton(rows["value"].tolist()))]})

    learned = some.groupBy("kind").applyInPandas(learn, "kind string, automaton binary")
    return {kind: pickle.loads(automaton) for kind, automaton in learned.collect()}


def find_credentials(docs: DataFrame, labelled: DataFrame | None = None, log_odds: float = 20.0) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of each credential, and whether its format gave it away.

    Places count characters; the end is exclusive.  Formats are learned from what the
    rules find in ``docs`` and from ``labelled`` (``kind, value``), if given.  A string is
    reported if a credential format makes it ``exp(log_odds)`` times as probable as
    ordinary text does.
    """
    examples = _examples(docs)
    if labelled is not None:
        examples = examples.union(labelled.select("kind", "value")).distinct()
    formats = learn_formats(examples)
    ordinary = [formats.pop(kind) for kind in ORDINARY if kind in formats]

    def judge(string: str) -> str | None:
        """The kind of credential that ``string`` looks like, if any."""
        score, kind = max((automaton.log_probability(string), kind) for kind, automaton in formats.items())
        return kind if score - max(automaton.log_probability(string) for automaton in ordinary) >= log_odds else None

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, learned: boolean>>")
    def secrets(texts: pa.Array) -> pa.Array:
        verdicts, rows = Memo(judge), []
        for text in texts:
            text = text.as_py() or ""
            matches = rule_matches(text)
            found = [(kind, start, end, False) for kind, start, end, _ in matches]
            if formats and ordinary:
                for start, end, string in other_strings(text, matches):
                    kind = verdicts[string]
                    if kind:
                        found.append((kind, start, end, True))
            found.sort(key=lambda x: (x[1], KINDS.index(x[0]) if x[0] in KINDS else len(KINDS), x[0]))
            rows.append([dict(zip(("kind", "start", "end", "learned"), x, strict=True)) for x in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn("secrets", secrets("text"))


def _places(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each kind the rules find in every document, and where all credentials are."""
    found = find_credentials(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    ruled = F.filter("secrets", lambda s: ~s["learned"])
    kinds = F.transform(ruled, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_places(ruled), 256).alias("base_sha256"), _places(F.col("secrets")).alias("spans")
    )
