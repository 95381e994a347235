"""Token counts of whole texts, by a public tokenizer's own vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
#: Characters encoded in one call at most, and pieces remembered per task.
CALL_CHARS = 1_000_000
MEMORY_PIECES = 600_000
#: A longer piece is not remembered.
PIECE_CHARS = 40

# A byte-level split pattern never joins a visible character with the blank that
# follows it, and takes one blank together with the visible text behind it.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_UNSAFE = re.compile(r"\s\s")
# Within a piece of Latin text, runs of letters and what stands between them are
# independent too, unless an apostrophe or white space of two characters is there.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_OTHER = re.compile("[^\0-ɏ]")
_RUNS = re.compile(f" ?[{_LETTERS}]+| ?[^{_LETTERS} ]+|.", re.DOTALL)


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte.

    Bytes that print in Latin-1 stand for themselves, the others for the
    characters from code point 256 on, in order.
    """
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return {b: 256 + i for i, b in enumerate(others)}


def pieces_of(text: str) -> list[str]:
    """Cut a text before single blanks, where the tokens of both sides are independent."""
    parts = _BOUNDARY.split(text) if _UNSAFE.search(text) else text.split(" ")
    if text[:1].isspace() or text[-1:].isspace():
        parts = _BOUNDARY.split(text)
    return [parts[0], *[" " + p for p in parts[1:]]]


class TokenCounter:
    """Counts tokens with the library that owns the vocabulary file.

    Texts for byte-level vocabularies are cut where tokens cannot reach across,
    and each distinct run of letters is encoded once, by the vocabulary's own
    merges; all other vocabularies take whole texts.
    """

    def __init__(self, path: str) -> None:
        self.known: dict[str, int] = {}
        self.by_piece = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode: Callable[[list[str]], list[int]] = lambda texts: [
                len(x) for x in model.encode(texts, num_threads=1)
            ]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import json

        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in rules["added_tokens"]]
        plain = all(not (t["lstrip"] or t["rstrip"] or " " in t["content"]) for t in rules["added_tokens"])
        self.by_piece = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not rules.get("normalizer") and plain
        )
        self.encode = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        self.merge, self.letters = model.model.tokenize, byte_letters()
        self.blank = chr(self.letters[32])

    def _run(self, run: str) -> int:
        """Tokens of a run of letters or of other characters, for the first time."""
        if run[-1].isalpha():
            text = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            n = len(self.merge(text.replace(" ", self.blank)))
        else:
            n = self.encode([run])[0]
        if len(self.known) > MEMORY_PIECES:
            self.known.clear()
        if len(run) <= PIECE_CHARS:
            self.known[run] = n
        return n

    def _plain(self, text: str) -> bool:
        """Whether the runs of a text are independent."""
        return not (
            "'" in text or any(x in text for x in self.special)
            or not text.isascii() and _OTHER.search(text) or _UNSAFE.search(text)
        )

    def _by_runs(self, text: str) -> int:
        runs = _RUNS.findall(text)
        counts = list(map(self.known.get, runs))
        if None in counts:
            counts = [self._run(r) if n is None else n for r, n in zip(runs, counts)]
        return sum(counts)

    def count(self, text: str) -> int:
        """Tokens of a whole text, without added begin and end tokens."""
        if not self.by_piece:
            return self.encode([text])[0]
        if self._plain(text):
            return self._by_runs(text)
        total, call, chars = 0, [], 0
        for p in pieces_of(text):
            if self._plain(p):
                total += self._by_runs(p)
                continue
            call.append(p)
            chars += len(p)
            if chars >= CALL_CHARS:
                total += sum(self.encode(call))
                call, chars = [], 0
        return total + sum(self.encode(call))


def token_count(text: str | Column, vocabulary_path: str) -> Column:
    """Column of token counts; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def counts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary_path)
        for texts in parts:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return counts(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Size of each text in bytes and tokens, and whether it exceeds the context.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for
    every row.  Spark caps the bytes of each Arrow batch, so a batch of long
    texts holds fewer rows.  Null and empty texts count zero; repeated rows stay.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > context_tokens)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a table folder."""
    return count_tokens(read_table(spark, folder, "documents"), default_vocabulary())
