"""Toxic texts by a fuzzy word list, the words around each hit, and a small model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table, staged

#: Insults that are known from the start; more are learned from labelled texts.
INSULTS = (
    "clown", "crap", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "vermin", "worthless",
)
#: Labelled texts used for learning at most, the first by a hash of their id.
FIT_DOCS = 8_000
#: Terms that are learned at most, the clearest first.
FIT_TERMS = 400
STEM_LETTERS = (4, 5, 6, 7)
#: Shorter terms must be spelled right; longer ones may have one letter wrong.
FUZZY_LETTERS = 5
WINDOW_WORDS = 25
TOXIC_SCORE = 0.7
#: Characters matched at once.
CALL_CHARS = 2_000_000
WORD = r"[\p{L}\p{N}]+"

DEAD = 0
NOTHING, EXACT, FUZZY, ORDINARY = range(4)


@dataclass(frozen=True)
class Automaton:
    """All texts within the allowed edits of a term, as one table of moves.

    ``classes`` gives each code point its column; column 0 ends a word.
    ``moves[state, column]`` is the next state and ``verdict[state]`` what a word
    that ends there is.
    """

    classes: np.ndarray
    moves: np.ndarray
    verdict: np.ndarray


def build_automaton(terms: list[str], stems: list[str] = (), ordinary: list[str] = ()) -> Automaton:
    """Intersect the Levenshtein automaton for one edit with the trie of all terms.

    A position is a trie node and the number of edits used so far.  The sets of
    positions that a word can lead to become the states.  ``stems`` match any word
    that starts with them; ``ordinary`` words are no misspellings.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, set[str]] = {}
    for kind, words in (("term", terms), ("stem", stems), ("ordinary", ordinary)):
        for word in words:
            node = 0
            for letter in word:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends.setdefault(node, set()).add("fuzzy" if kind == "term" and len(word) >= FUZZY_LETTERS else kind)
            if kind == "term":
                ends[node].add("term")
    # Nodes from which a term that allows edits can still be reached.
    open_to_edits = {n for n, kinds in ends.items() if "fuzzy" in kinds}
    for node in range(len(children) - 1, -1, -1):
        if open_to_edits & set(children[node].values()):
            open_to_edits.add(node)

    def closure(places: set[tuple[int, int]]) -> frozenset:
        """Leaving out a letter of the term costs an edit and no letter of the word."""
        more = {(c, 1) for n, e in places if e == 0 for c in children[n].values() if c in open_to_edits}
        return frozenset(places | more)

    def step(places: frozenset, letter: str | None) -> frozenset:
        if "stem" in places:
            return places
        after = set()
        for node, edits in places:
            if (child := children[node].get(letter)) is not None:
                if "stem" in ends.get(child, ()) and edits == 0:
                    return frozenset(["stem"])
                if edits == 0 or child in open_to_edits:
                    after.add((child, edits))
            if edits == 0:
                after |= {(c, 1) for c in children[node].values() if c in open_to_edits}
                if node in open_to_edits:
                    after.add((node, 1))
        return closure(after)

    def judge(places: frozenset) -> int:
        if "stem" in places:
            return EXACT
        kinds = {(k, e) for n, e in places for k in ends.get(n, ())}
        return (
            EXACT if ("term", 0) in kinds else ORDINARY if ("ordinary", 0) in kinds
            else FUZZY if ("fuzzy", 1) in kinds else NOTHING
        )

    letters = sorted({letter for node in children for letter in node})
    first = closure({(0, 0)})
    numbers, todo, moves = {frozenset(): DEAD, first: 1}, [first], {DEAD: [DEAD] * (len(letters) + 2)}
    while todo:
        places = todo.pop()
        row = [DEAD]
        for letter in (None, *letters):
            target = step(places, letter)
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(numbers[target])
        moves[numbers[places]] = row
    classes = np.zeros(0x110000, dtype=np.uint16)
    classes[[i for i in range(0x110000) if not 0xD800 <= i < 0xE000 and chr(i).isalnum()]] = 1
    for i, letter in enumerate(letters, 2):
        classes[[ord(letter), *(ord(u) for u in [letter.upper()] if len(u) == 1)]] = i
    verdict = np.zeros(len(numbers), dtype=np.uint8)
    for places, number in numbers.items():
        verdict[number] = judge(places) if places else NOTHING
    return Automaton(classes, np.array([moves[i] for i in range(len(numbers))], dtype=np.int32), verdict)


def match_words(codes: np.ndarray, machine: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, place in the word order and verdict of all hits, and all word starts.

    All words take their next letter together; most leave after two or three.
    """
    columns = machine.classes[codes]
    columns = np.append(columns, 0)
    inside = columns > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    state, at, word = np.ones(len(starts), dtype=np.int32), starts.copy(), np.arange(len(starts))
    hits, verdicts = [], []
    while len(word):
        column = columns[at]
        over = column == 0
        if over.any():
            said = machine.verdict[state[over]]
            hits.append(word[over][said > 0])
            verdicts.append(said[said > 0])
        state = machine.moves[state, column]
        on = ~over & (state != DEAD)
        state, at, word = state[on], at[on] + 1, word[on]
    if not hits:
        return starts[:0], starts[:0], starts[:0], starts
    word, said = np.concatenate(hits), np.concatenate(verdicts)
    order = np.argsort(word)
    return starts[word[order]], word[order], said[order], starts


def quoted(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether places lie between quotation marks of their line."""
    lines = np.flatnonzero(codes == ord("\n"))
    begin = np.where((i := np.searchsorted(lines, at)) > 0, lines[np.maximum(i - 1, 0)] if len(lines) else 0, 0)
    total = lambda marks: np.concatenate([[0], np.cumsum(np.isin(codes, [ord(m) for m in marks]))])
    straight, opened, closed = total('"'), total("“«„"), total("”»")
    within = lambda c: c[at] - c[begin]
    return (within(straight) % 2 == 1) | (within(opened) > within(closed))


def features(texts: list[str | None], machine: Automaton) -> np.ndarray:
    """What the model sees of each text.

    Columns: the highest weight of hits in a window of words, with misspelled hits
    at half weight and quoted ones at none; then the logarithms of the numbers of
    plain, misspelled and quoted hits.
    """
    out = np.zeros((len(texts), 4))
    start = 0
    while start < len(texts):
        stop, chars = start, 0
        while stop < len(texts) and (stop == start or chars + len(texts[stop] or "") <= CALL_CHARS):
            chars += len(texts[stop] or "") + 1
            stop += 1
        part = [t or "" for t in texts[start:stop]]
        codes = np.frombuffer("\n".join(part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        at, word, said, _ = match_words(codes, machine)
        keep = said != ORDINARY
        at, word, said = at[keep], word[keep], said[keep]
        if len(at):
            doc, calm = np.searchsorted(edges, at, side="right") - 1, quoted(codes, at)
            weight = np.where(calm, 0.0, np.where(said == FUZZY, 0.5, 1.0))
            place = word + doc * (2 * WINDOW_WORDS)  # texts lie apart by more than a window
            sums = np.concatenate([[0.0], np.cumsum(weight)])
            near = sums[np.searchsorted(place, place + WINDOW_WORDS, side="right")] - sums[np.searchsorted(place, place - WINDOW_WORDS)]
            rows = out[start:stop]
            np.maximum.at(rows[:, 0], doc, near)
            for column, of in enumerate((~calm & (said == EXACT), ~calm & (said == FUZZY), calm), 1):
                rows[:, column] = np.log1p(np.bincount(doc[of], minlength=len(part)))
        start = stop
    out[:, 0] = np.log1p(out[:, 0])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    shrink = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (p - y) + shrink @ w)
    return w


def learn_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[list[str], list[str]]:
    """Words and word stems that mark toxic texts of ``sample``.

    A term must occur in toxic texts so often, and among different neighbours,
    that chance or copied passages do not explain it, and hardly in clean ones.
    """
    if not n_toxic or not n_clean:
        return [], []
    # So many texts would all be toxic by chance for one in a thousand corpora.
    least = max(5, ceil(log(1e9) / log((n_toxic + n_clean) / n_toxic)))
    listed = sample.withColumn("w", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    placed = listed.select("toxic", "w", F.posexplode("w").alias("i", "word")).select(
        "toxic", "word", F.expr("hash(get(w, i - 1), get(w, i + 1))").alias("beside")
    )
    forms = F.array(
        F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")),
        *[F.struct(F.when(F.length("word") > n, F.left("word", F.lit(n))).alias("term"), F.lit(True).alias("stem")) for n in STEM_LETTERS],
    )
    terms = placed.select("toxic", "beside", F.explode(forms).alias("t")).select("toxic", "beside", "t.*").where(
        "length(term) >= 4"
    )
    marks = terms.where("toxic = 1").groupBy("term", "stem").agg(F.count_distinct("beside").alias("toxic_uses")).where(
        F.col("toxic_uses") >= least
    )
    marks = staged(marks, "toxic-terms")
    clean = terms.where("toxic = 0").join(marks, ["term", "stem"]).groupBy("term", "stem").agg(
        F.count("*").alias("clean_uses")
    )
    best = marks.join(clean, ["term", "stem"], "left").fillna(0, ["clean_uses"]).where(
        "clean_uses * 20 < toxic_uses"
    ).orderBy(F.desc("toxic_uses"), "term", "stem").limit(FIT_TERMS).collect()
    return [r.term for r in best if not r.stem], [r.term for r in best if r.stem]


def fit_detector(labelled: DataFrame, insults: tuple[str, ...] = INSULTS) -> tuple[Automaton, np.ndarray]:
    """Learn terms, ordinary look-alikes and weights from ``doc_id``, ``text``, ``toxic``.

    At most ``FIT_DOCS`` texts are used, whatever the size of the table.
    """
    usable = labelled.where("toxic in (0, 1)")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS)
    sample = staged(usable.join(chosen, "doc_id", "left_semi"), "labelled").repartition(24)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    terms, stems = learn_terms(sample, counts.get(1, 0), counts.get(0, 0))
    words = sorted({*insults, *terms})
    rough = build_automaton(words, stems)

    def look_alikes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text, toxic in part[["text", "toxic"]].dropna().itertuples(index=False):
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
                at, _, said, _ = match_words(codes, rough)
                at = at[(said == FUZZY) & ~quoted(codes, at)]
                found = {re.match(r"[^\W_]+", text[i:])[0].lower() for i in at if text[i].isalnum()}
                if found:
                    yield pd.DataFrame({"word": sorted(found), "toxic": toxic})

    # Within one edit of the terms there are only so many words.  A single clean text
    # may be labelled wrongly, and a real misspelling is much commoner in toxic ones.
    uses = sample.select("text", "toxic").mapInPandas(look_alikes, "word string, toxic int").groupBy("word").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    as_frequent = 2 * F.col("clean") * counts.get(1, 0) >= F.col("toxic") * counts.get(0, 0)
    ordinary = [r.word for r in uses.where((F.col("clean") > 1) & as_frequent).collect()]
    machine = build_automaton(words, stems, ordinary)

    def seen(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = features(list(part["text"]), machine)
            yield pd.DataFrame({"toxic": part["toxic"], **{f"x{i}": x[:, i] for i in range(x.shape[1])}})

    rows = sample.select("text", "toxic").mapInPandas(seen, "toxic int, x0 double, x1 double, x2 double, x3 double").toPandas()
    if rows.empty:
        return machine, np.array([2.0, 1.0, 0.5, 0.0, -3.0])
    return machine, fit_logistic(rows.iloc[:, 1:].to_numpy(), rows["toxic"].to_numpy(dtype=float))


def toxicity_score(spark: SparkSession, text: str, detector: tuple[Automaton, np.ndarray]) -> Column:
    """Score of a text column, from 0 to 1, higher for texts that are likelier toxic.

    Whole texts are read.  Null and empty texts get the score of a text without
    hits.  The detector is sent to every executor once; its size is bounded by the
    number of terms.
    """
    sent = spark.sparkContext.broadcast(detector)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, weights = sent.value
        for texts in parts:
            x = features([t if isinstance(t, str) else None for t in texts], machine)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, detector: tuple[Automaton, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, which replaces a column of that name; repeated rows stay."""
    return docs.withColumn("score", toxicity_score(docs.sparkSession, "text", detector))


def held_out() -> Column:
    """Every third document by checksum is kept from learning, to measure the scores."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[Automaton, np.ndarray]:
    """Learn from the labels of a table folder, without the held-out documents."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return fit_detector(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_on_labels(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
