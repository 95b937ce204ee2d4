"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause's words together, from left to right and once:
insults and threats put out a weight; negations and reported speech change the
mode, and targets the aim, that decide through which channel it leaves. Insults and their
weights are learned from labelled documents, as is what each channel is worth.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

# Words that every grammar knows, in English, German, French and Spanish.
INSULTS = frozenset(
    "asshole bastard bitch creep cretin dumbass dumb fool idiot idiotic imbecile jerk loser moron pathetic scum stupid trash vermin worthless "
    "abschaum arschloch dummkopf idiotin schwachkopf versager wertlos "
    "abruti connard connasse crétin débile imbécile minable ordure salaud "
    "basura cabrón escoria estúpido gilipollas idiota inútil pendejo".split()
)
THREATS = frozenset(
    "kill murder hurt beat destroy punish strangle shoot stab burn "
    "töten umbringen vernichten verprügeln tuer frapper détruire égorger matar golpear destruir quemar".split()
)
TARGETS = frozenset(
    "you your yours he she they him her them these those "
    "du dich dir ihr euch sie ihn ihnen tu toi te vous ils elles eux tú ti usted ustedes ellos ellas vosotros".split()
)
NEGATIONS = frozenset("not no never nobody without isn aren don nicht kein keine nie niemals pas jamais sans nunca jamás sin".split())
REPORTS = frozenset(
    "said says wrote writes claimed called quoted according allegedly "
    "sagte schrieb nannte laut angeblich dit écrit appelé selon dijo escribió llamó según".split()
)

CLAUSES = re.compile(r"[.!?;:|\n]+")
WORDS = re.compile(r"[^\W\d_]+")
STEM = 5
# Modes of reading: a negation holds for the next three words, reported speech until the clause ends.
PLAIN, NEGATED_1, NEGATED_2, NEGATED_3, REPORTED = range(5)
OTHER, NEGATION, REPORT = range(3)
NEXT_MODE = {
    PLAIN: (PLAIN, NEGATED_3, REPORTED),
    NEGATED_1: (PLAIN, NEGATED_3, REPORTED),
    NEGATED_2: (NEGATED_1, NEGATED_3, REPORTED),
    NEGATED_3: (NEGATED_2, NEGATED_3, REPORTED),
    REPORTED: (REPORTED, REPORTED, REPORTED),
}
SIGNALS = dict.fromkeys(NEGATIONS, NEGATION) | dict.fromkeys(REPORTS, REPORT)
MODE_CHANNELS = {PLAIN: None, NEGATED_1: "negated", NEGATED_2: "negated", NEGATED_3: "negated", REPORTED: "reported"}
SEED_WEIGHT = 1.0
CHANNELS = ("plain", "targeted", "negated", "reported", "threat")
FEATURES = len(CHANNELS) + 4

LABELLED = 12_000
LEXICON = 20_000
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 1.5
# Channel values used when there are no labels to learn them from: in the order of ``features``.
DEFAULT_WORTH = (1.0, 2.0, 0.0, 0.0, 2.0, 0.0, 0.5, 1.0, 0.0, -3.0)


@dataclass(frozen=True)
class Grammar:
    """Weights of insulting words and of stems (for words not seen in training), and the worth of each channel."""

    words: dict[str, float]
    stems: dict[str, float]
    worth: tuple[float, ...] = ()


def read_clause(words: list[str], grammar: Grammar) -> dict[str, float] | None:
    """What the composed transducers put out for one clause, by channel; None without insult or threat.

    Direct insults and all threats wait for the end of the clause, as a target
    may still follow. A threat without one is none.
    """
    known, stems = grammar.words, grammar.stems
    mode, aimed, found = PLAIN, False, False
    insults, threats = dict.fromkeys((None, "negated", "reported"), 0.0), dict.fromkeys((None, "negated", "reported"), 0)
    for word in words:
        weight = known.get(word)
        if weight is None and len(word) > STEM:
            weight = stems.get(word[:STEM])
        if weight is not None:
            insults[MODE_CHANNELS[mode]] += weight
            found = True
        if word in THREATS:
            threats[MODE_CHANNELS[mode]] += 1
            found = True
        aimed = aimed or word in TARGETS
        mode = NEXT_MODE[mode][SIGNALS.get(word, OTHER)]
    if not found:
        return None
    out = dict.fromkeys(CHANNELS, 0.0)
    out["targeted" if aimed else "plain"] = insults[None]
    out["threat"] = float(threats[None] * aimed)
    for channel in ("negated", "reported"):
        out[channel] = insults[channel] + threats[channel] * aimed
    return out


def features(text: str | None, grammar: Grammar) -> list[float]:
    """A document's matched clauses in numbers: sums by channel, the strongest clause, matches, their density."""
    total, strongest, matched, length = dict.fromkeys(CHANNELS, 0.0), 0.0, 0, 0
    for clause in CLAUSES.split((text or "").lower()):
        words = WORDS.findall(clause)
        length += len(words)
        found = read_clause(words, grammar)
        if found:
            matched += 1
            strongest = max(strongest, sum(found.values()))
            for channel, value in found.items():
                total[channel] += value
    sums = [math.log1p(total[c]) for c in CHANNELS]
    return [*sums, math.log1p(strongest), math.log1p(matched), math.sqrt(100 * sum(total.values()) / (length + 20)), math.log1p(length) / 5]


def scores(rows: np.ndarray, worth: Iterable[float]) -> np.ndarray:
    *weights, constant = worth
    return 1 / (1 + np.exp(-np.clip(rows @ np.array(weights) + constant, -30, 30)))


def fit_worth(rows: np.ndarray, toxic: np.ndarray, penalty: float = 1.0, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method with an L2 penalty on all but the constant."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * rows.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (toxic - p) - ridge @ w)
        w += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return tuple(w.tolist())


def terms(text: str | None) -> set[str]:
    """A document's distinct words, and its stems marked with a star."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def build_grammar(weights: Iterable[tuple[str, float]]) -> Grammar:
    """A grammar from learned ``(term, weight)`` pairs on top of the words every grammar knows."""
    words, stems = dict.fromkeys(INSULTS, SEED_WEIGHT), {}
    for term, weight in weights:
        if term.endswith("*"):
            stems[term[:-1]] = weight
        else:
            words[term] = max(weight, words.get(term, 0.0))
    return Grammar(words, stems)


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``term, toxic, clean``: in how many documents of either label each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic].update(terms(text.as_py()))
            found = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([c[t] for t in found], pa.int64()) for c in (counts[1], counts[0]))],
                ["term", "toxic", "clean"],
            )

    counted = labelled.select("text", "toxic").mapInArrow(run, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _term_weight(all_toxic: int, all_clean: int) -> Column:
    """A cautious log odds ratio: the estimate less 1.64 standard errors."""
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    return F.log(a / (all_toxic + 1)) - F.log(b / (all_clean + 1)) - 1.64 * F.sqrt(1 / a + 1 / b)


def _map_features(frame: DataFrame, keep: str, grammar: Grammar) -> DataFrame:
    """``keep`` and the grammar's features of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), grammar) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [keep, "features"])

    kind = frame.schema[keep].dataType.simpleString()
    return frame.select(keep, "text").mapInArrow(run, f"{keep} {kind}, features array<double>")


def learn_grammar(documents: DataFrame, labels: DataFrame, most_labelled: int = LABELLED, lexicon: int = LEXICON) -> Grammar:
    """Fit a grammar to ``labels`` ``(doc_id, toxic)``.

    Up to ``most_labelled`` labelled documents are used, chosen by the hash of
    their id. Two thirds of them give insulting words and stems their weights,
    of which the ``lexicon`` strongest are kept; the rest shows what each
    channel is worth. Labels other than 0 and 1 are ignored. Without labels of
    both kinds, a document is toxic when it holds a targeted insult the grammar
    already knows.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(most_labelled)
    )
    # The sample's size is bounded by its limit, so it may be sent to every executor.
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "order").checkpoint()
    held_back = F.pmod("order", F.lit(3)) == 0
    first = labelled.where(~held_back)
    counts = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
    weighed = _term_counts(first).where(F.col("toxic") >= LEAST_DOCUMENTS).select(
        "term", _term_weight(counts.get(1, 0), counts.get(0, 0)).alias("weight")
    )
    grammar = build_grammar(weighed.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "term").limit(lexicon).collect())
    rows = _map_features(labelled.where(held_back), "toxic", grammar).collect()
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if len(set(toxic)) < 2:
        return replace(grammar, worth=DEFAULT_WORTH)
    return replace(grammar, worth=fit_worth(np.array([r["features"] for r in rows]), toxic))


def toxicity(text: Column | str, grammar: Grammar) -> Column:
    """The probability that a text is toxic. A NULL text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # One text at a time leaves the Arrow batch, which may hold very long ones.
        rows = np.array([features(t.as_py(), grammar) for t in texts]).reshape(len(texts), FEATURES)
        return pa.array(scores(rows, grammar.worth))

    return score(text)


def without_toxic(documents: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``; columns and row order within files stay as they are."""
    return documents.where(toxicity(documents["text"], grammar) < threshold)
