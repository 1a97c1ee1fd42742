"""Drop low-quality texts with a cascade of rules, the most useful for its cost first."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.repeats import BYTE_CODES, Hashes
from outbreak_analytics.llm.storage import with_columns_replaced
from outbreak_analytics.llm.words import word_edges
from outbreak_analytics.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL = CAPITALS.lower()
#: ASCII letters and all bytes of characters outside ASCII.
LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


@dataclass
class Measured:
    """One text and the counts that every text gets."""

    text: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    words_with_letters: int


def repeated_words(codes: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    if len(codes) < 4:
        return 0
    _, window, found = np.unique(Hashes(codes).windows(3), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(found[window] > 1)
    return len(np.unique(np.concatenate((starts, starts + 1, starts + 2))))


def measure(text: bytes) -> Measured:
    data = np.frombuffer(text, np.uint8)
    start, stop = word_edges(data)
    characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))  # continuation bytes don't count
    letters = np.concatenate(([0], np.cumsum(LETTERS[data])))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return Measured(
        text,
        n_words=len(start),
        word_chars=int((characters[stop] - characters[start]).sum()),
        n_symbols=_count(text, SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(Hashes(BYTE_CODES[data]).spans(start, stop)),
        words_with_letters=int((letters[stop] > letters[start]).sum()),
    )


def passes_base(m: Measured) -> bool:
    return m.n_words >= MIN_WORDS and 100 * m.n_repeat_words <= MAX_REPEATED_PERCENT * m.n_words


#: Each rule is true for a text to reject. Thresholds follow published web-corpus filters,
#: loosened where a table or a list inside a good text would otherwise cost it.
RULES: dict[str, Callable[[Measured], bool]] = {
    "many symbols": lambda m: m.n_symbols > 0.3 * m.n_words,
    "odd word length": lambda m: not 2.5 <= m.word_chars / m.n_words <= 15,
    "repeated lines": lambda m: m.n_dup_lines > 0.5 * (m.text.count(b"\n") + 1),
    "mostly capitals": lambda m: _count(m.text, CAPITALS) > _count(m.text, SMALL),
    "few words with letters": lambda m: m.words_with_letters < 0.7 * m.n_words,
}


def _tried(batches):
    """Seconds that each rule took on a batch and how many texts it rejected."""
    for batch in batches:
        texts = [m for m in (measure(t.as_py() or b"") for t in batch.column(0).cast(pa.binary())) if passes_base(m)]
        rows = []
        for name, rejects in RULES.items():
            began = time.perf_counter()
            rows.append((name, sum(map(rejects, texts)), time.perf_counter() - began))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["rule", "rejected", "seconds"])


def rule_order(documents: DataFrame, text_column: str = "text", sampled: float = 0.01) -> list[str]:
    """Rule names by rejected texts per second of work, measured on a share of the texts."""
    sample = documents.select(text_column).sample(sampled, seed=1)
    tried = sample.mapInArrow(_tried, "rule string, rejected long, seconds double").groupBy("rule")
    gain = {r.rule: r.gain for r in tried.agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return sorted(RULES, key=lambda name: -(gain.get(name) or 0))


def _judged(position: int, order: list[str]):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(position).cast(pa.binary()):
                m = measure(text.as_py() or b"")
                passed = passes_base(m)
                # The first rule that rejects a text ends its cascade.
                rejected_by = next((name for name in order if RULES[name](m)), None) if passed else None
                counts = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
                rows.append((*counts, not passed, rejected_by, passed and rejected_by is None))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.string(), pa.bool_()]
            added = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
            names = [*batch.schema.names, *MEASURES, "base_failed", "rejected_by", "kept"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    return run


def judge_quality(documents: DataFrame, text_column: str = "text", sampled: float = 0.01) -> DataFrame:
    """Counts, verdict and reason for every text.

    A text fails the base test if it has under 50 words or if over half of its
    words stand in repeated three-word windows; the others run through
    :data:`RULES` until one rejects them.  The order of the rules comes from a
    sample and changes the cost only: ``kept`` is the same for any order, while
    ``rejected_by`` names the first rule that applied.  A NULL text has no words.
    """
    added = [*MEASURES, "base_failed", "rejected_by", "kept"]
    columns = with_columns_replaced(documents, added)
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    schema += ", " + ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, rejected_by string, kept boolean"
    return source.mapInArrow(_judged(columns.index(text_column), rule_order(documents, text_column, sampled)), schema)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")).drop("text")
