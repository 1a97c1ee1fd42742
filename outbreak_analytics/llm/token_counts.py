"""Count the tokens of texts under a scored piece vocabulary without building the tokens."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.pieces import (
    REMEMBERED,
    SPACE,
    Pieces,
    Segmenter,
    _fields,
    default_model,
    load_pieces,
    parts,
)
from outbreak_analytics.llm.storage import with_columns_replaced
from outbreak_analytics.sources.tables import table_path

#: A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Score of each ordinary piece of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_byte, model.is_control, model.is_unknown)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(s(i) for s in special)}


def matcher(scores: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for piece, score in scores.items():
        found.add_word(piece, (len(piece), score))
    found.make_automaton()
    return found


def best_count(chunk: str, found: ahocorasick.Automaton, unknown: float) -> int:
    """Pieces in the segmentation of ``chunk`` with the highest total score.

    Matches come by their end, longest first, and replace the best path only if
    they score higher, so the longest last piece wins a tie.  A character that is
    no piece itself counts as its UTF-8 bytes.
    """
    best, count = [0.0] + [-np.inf] * len(chunk), [0] * (len(chunk) + 1)
    ends: list[list[tuple[int, float]]] = [[] for _ in chunk]
    for end, match in found.iter(chunk):
        ends[end].append(match)
    for end, matches in enumerate(ends, 1):
        for length, score in matches:
            if (total := best[end - length] + score) > best[end]:
                best[end], count[end] = total, count[end - length] + 1
        if (not matches or matches[-1][0] > 1) and (total := best[end - 1] + unknown) > best[end]:
            best[end], count[end] = total, count[end - 1] + len(chunk[end - 1].encode("utf-8", "replace"))
    return count[-1]


class Counter(Segmenter):
    """Remembers for each chunk how many pieces it has, in place of the pieces."""

    def __init__(self, pieces: Pieces, scores: dict[str, float]):
        super().__init__(pieces, dropout=0.0, seed=0)
        self.found, self.unknown = matcher(scores), min(scores.values()) - UNKNOWN_PENALTY

    def learn(self, keys: np.ndarray, joined: bytes, start: np.ndarray, stop: np.ndarray) -> None:
        if len(self.keys) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        chunks = (joined[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), stop[new].tolist()))
        counts = [best_count(c.replace(" ", SPACE), self.found, self.unknown) for c in chunks]
        order = np.argsort(every := np.concatenate((self.keys, keys[new])))
        self.first = np.concatenate((self.first, len(self.ids) + np.arange(len(new))))[order]
        self.size = np.ones(len(every), np.int64)
        self.ids = np.concatenate((self.ids, np.array(counts, np.int32)))
        self.keys = every[order]

    def count(self, texts: list[bytes]) -> np.ndarray:
        counts, chunks = self.encode(texts, np.zeros(len(texts), np.uint64))
        return np.diff(np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[np.concatenate(([0], np.cumsum(chunks)))])


def _counted(position: int, pieces: Pieces, scores: dict[str, float]):
    def run(batches):
        counter = Counter(pieces, scores)
        for part in parts(batches, position):
            counts = counter.count([t or b"" for t in part.column(position).cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts)], names=[*part.schema.names, "n_tokens"])

    return run


def count_tokens(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the pieces in each text's best-scored segmentation, in place of a column of that name.

    A NULL or empty text has none.
    """
    columns = with_columns_replaced(documents, ["n_tokens"])
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    run = _counted(columns.index(text_column), load_pieces(model_file), piece_scores(model_file))
    return source.mapInArrow(run, f"{_fields(source)}, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return count_tokens(documents, default_model()).drop("text")
