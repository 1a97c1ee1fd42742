"""Encode texts with a merge-type piece vocabulary, with seeded merge dropout, and decode them."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.repeats import BASE, BYTE_CODES, Hashes, mix
from outbreak_analytics.llm.storage import with_columns_replaced
from outbreak_analytics.sources.tables import table_path

SPACE = "▁"
#: Chunks that a worker remembers.
REMEMBERED = 4_000_000
#: Chunks whose merges are chosen side by side.
TOGETHER = 1 << 16
#: Bytes of text that are segmented side by side with a first one of any length.
SIDE_BY_SIDE = 1 << 20
#: Characters above which a chunk is merged on its own.
LONG = 48
#: No merge; above all ranks.
NEVER = 1 << 30
#: Above the number of symbols that are merged side by side.
POSITIONS = 1 << 32
GONE = -(1 << 20)


@dataclass
class Pieces:
    """A vocabulary of merge-type pieces."""

    ids: dict[str, int]
    #: Every pair of pieces that forms a piece, as the first id * 2**20 + the second, in ascending order;
    #: the piece it forms; and the place of that merge in their order, which pieces of equal score share.
    pairs: np.ndarray
    formed: np.ndarray
    ranks: np.ndarray
    #: Id of each character, by code point; -1 if it has none.
    characters: np.ndarray
    byte_ids: list[int]
    #: The bytes that each id stands for.
    decoded: list[bytes]
    #: By byte: characters that are in no longer piece and so stand alone.
    alone: np.ndarray

    def symbols(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all chunks in a row, and each one's chunk.

        A character without a piece, or a space mark of the text itself, never
        merges; it stands as -1 - its code point until it is written as bytes.
        """
        codes = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ids = np.where(codes == 32, self.ids[SPACE], np.where(codes == ord(SPACE), -1, self.characters[codes]))
        return np.where(ids < 0, -1 - codes, ids), np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = np.where((left < 0) | (right < 0), -1, left << 20 | right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return at, self.pairs[at] == pair

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, found = self._found(left, right)
        return np.where(found, self.ranks[at], NEVER)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.formed[self._found(left, right)[0]]

    def with_bytes(self, symbols: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same with characters that have no piece replaced by the ids of their bytes."""
        odd = np.flatnonzero(symbols < 0)
        if not len(odd):
            return symbols, own
        octets = [[self.byte_ids[b] for b in chr(-1 - s).encode("utf-8", "replace")] for s in symbols[odd].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(o) for o in octets]
        out = np.repeat(symbols, times)
        out[np.repeat(symbols < 0, times)] = list(chain.from_iterable(octets))
        return out, np.repeat(own, times)


def drops_out(key: np.ndarray, candidate: np.ndarray, dropout: float) -> np.ndarray:
    """Whether a candidate, its place in the chunk * 2**20 + the piece it forms, is skipped."""
    return mix(key + candidate.astype(np.uint64) * np.uint64(BASE)) < np.uint64(dropout * (2**64 - 2**11))


def word_keys(texts: np.ndarray, chunks: np.ndarray, seed: int) -> np.ndarray:
    """A key for each chunk from its text's key and its place there; ``chunks`` counts those of each text."""
    place = ranges(np.zeros(len(chunks), np.int64), chunks).astype(np.uint64)
    salted = mix(texts + mix(np.array([seed + 1]).astype(np.uint64) * np.uint64(BASE)))
    return mix(mix(np.repeat(salted, chunks) + place * np.uint64(BASE)))


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its ``size``, in a row."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with BPE pieces and byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, byte_ids, decoded = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            decoded.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i):
            decoded.append(b"")
        else:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} reaches across words")
            ids[piece] = i
            decoded.append(piece.replace(SPACE, " ").encode())
    merges = {
        ids[piece[:cut]] << 20 | ids[piece[cut:]]: i
        for piece, i in ids.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ids and piece[cut:] in ids
    }
    pairs = np.array(sorted(merges))
    formed = np.array([merges[p] for p in pairs.tolist()])
    ranks = np.unique([-model.get_score(i) for i in formed.tolist()], return_inverse=True)[1]
    characters = np.full(0x110000, -1)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    alone = np.zeros(256, bool)
    for c in "\n\t\r":
        alone[ord(c)] = not any(c in p for p in ids if len(p) > 1)
    return Pieces(ids, pairs, formed, ranks, characters, byte_ids, decoded, alone)


def merge_words(
    chunks: list[str], keys: np.ndarray, pieces: Pieces, dropout: float, met: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Final symbols of all chunks, merged side by side, and the chunk of each.

    An agenda holds the possible merges of neighbours, best score first, then
    leftmost.  Each candidate taken from it is skipped if a hash of the chunk's
    key and the candidate's place falls below ``dropout``.  In each turn every
    chunk takes one candidate from its agenda.  The chunks and candidates of each
    turn are added to ``met``.
    """
    symbols, own = pieces.symbols(chunks)
    place = np.arange(len(symbols)) - np.searchsorted(own, own)
    ended: list[tuple[np.ndarray, np.ndarray]] = [(symbols[:0], own[:0])]
    ranks = np.full(len(symbols), NEVER)
    inside = np.flatnonzero(own[1:] == own[:-1])
    ranks[inside] = pieces.rank(symbols[inside], symbols[inside + 1])
    while len(symbols):
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        best = np.minimum.reduceat(ranks * POSITIONS + np.arange(len(ranks)), first)
        done = best >= NEVER * POSITIONS
        if done.any():
            sizes = np.diff(np.concatenate((first, [len(own)])))
            stay = np.repeat(~done, sizes)
            ended.append((symbols[~stay], own[~stay]))
            shift = np.cumsum(~stay)[best[~done] % POSITIONS]
            symbols, own, place, ranks = symbols[stay], own[stay], place[stay], ranks[stay]
            left = best[~done] % POSITIONS - shift
        else:
            left = best % POSITIONS
        piece = pieces.merge(symbols[left], symbols[left + 1])
        candidate = place[left] << 20 | piece
        if met is not None:
            met.append((own[left], candidate))
        skip = drops_out(keys[own[left]], candidate, dropout)
        ranks[left[skip]] = NEVER
        left, piece = left[~skip], piece[~skip]
        symbols[left] = piece
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        left = left - np.searchsorted(left, left)  # one symbol goes for each merge further left
        symbols, own, place, ranks = symbols[keep], own[keep], place[keep], ranks[keep]
        for a in (left - 1, left):
            a = a[(a >= 0) & (a + 1 < len(own))]
            pair = own[a] == own[a + 1]
            ranks[a[~pair]] = NEVER
            ranks[a[pair]] = pieces.rank(symbols[a[pair]], symbols[a[pair] + 1])
        ranks[-1:] = NEVER
    symbols, own = (np.concatenate(x) for x in zip(*ended))
    order = np.argsort(own, kind="stable")
    return symbols[order], own[order]


def merge_long(chunk: str, key: np.ndarray, pieces: Pieces, dropout: float) -> list[int]:
    """The same for one long chunk, with a heap over linked symbols as its agenda."""
    symbols = pieces.symbols([chunk])[0].tolist()
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    agenda: list[tuple[int, int, int, int]] = []

    def consider(lefts: list[int]):
        pairs = [(i, symbols[i], symbols[after[i]]) for i in lefts if 0 <= i and after[i] < size]
        if pairs:
            _, a, b = np.array(pairs).T
            for (i, x, y), rank in zip(pairs, pieces.rank(a, b).tolist()):
                if rank != NEVER:
                    heapq.heappush(agenda, (rank, i, x, y))

    consider(list(range(size - 1)))
    while agenda:
        _, left, a, b = heapq.heappop(agenda)
        right = after[left]
        if symbols[left] != a or right >= size or symbols[right] != b:
            continue  # one of the two has merged otherwise since
        piece = int(pieces.merge(np.array([a]), np.array([b]))[0])
        if drops_out(key, np.array([left << 20 | piece]), dropout)[0]:
            continue
        symbols[left], symbols[right] = piece, GONE
        after[left] = after[right]
        if after[left] < size:
            before[after[left]] = left
        consider([before[left], left])
    return [s for s in symbols if s != GONE]


class Segmenter:
    """Encodes texts, deciding at every place of a word anew which merges are skipped.

    A chunk is a run of spaces with the characters up to the next one: no piece
    reaches across.  Remembered are, by a 64-bit hash of a chunk's bytes, its ids
    without dropout and the candidates on the way there.  Where none of these is
    skipped, the ids hold; everywhere else the chunk is merged again.
    """

    def __init__(self, pieces: Pieces, dropout: float, seed: int):
        self.pieces, self.dropout, self.seed = pieces, dropout, seed
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = self.size = self.first_met = self.n_met = np.empty(0, np.int64)
        self.ids = self.met = np.empty(0, np.int32)

    def encode(self, texts: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; ``keys`` tell texts apart."""
        joined = b"".join([b" " + t if t else t for t in texts])  # the vocabulary expects a space before a first word
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(joined, np.uint8)
        edges = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
        space, alone = data == 32, self.pieces.alone[data]
        begins = np.ones(len(data), bool)
        begins[1:] = alone[1:] | alone[:-1] | (space[1:] & ~space[:-1])
        begins[edges[:-1][np.diff(edges) > 0]] = True
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(data))
        words, one, which = np.unique(
            Hashes(BYTE_CODES[data]).spans(start, stop), return_index=True, return_inverse=True
        )
        self.learn(words, joined, start[one], stop[one])
        at = np.searchsorted(self.keys, words)[which]
        bounds = np.searchsorted(start, edges)
        own = word_keys(keys, np.diff(bounds), self.seed)
        cuts = [slice(i, i + TOGETHER) for i in range(0, len(start), TOGETHER)]
        found = [self.choose(joined, start[c], stop[c], at[c], own[c]) for c in cuts]
        ids, size = (np.concatenate(x) for x in zip(*found))
        return ids, np.diff(np.append(0, np.cumsum(size))[bounds])

    def choose(
        self, joined: bytes, start: np.ndarray, stop: np.ndarray, at: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks that are remembered ``at`` these places, and how many each has."""
        size = self.size[at]
        if not self.dropout:
            return self.ids[ranges(self.first[at], size)], size
        anew = size == 0
        chunk = np.repeat(np.arange(len(at)), self.n_met[at])
        met = self.met[ranges(self.first_met[at], self.n_met[at])]
        anew[chunk[drops_out(keys[chunk], met, self.dropout)]] = True
        again = np.flatnonzero(anew)
        chunks = [joined[a:b].decode("utf-8", "replace") for a, b in zip(start[again].tolist(), stop[again].tolist())]
        merged, size[again] = self.segment(chunks, keys[again], self.dropout)
        new = np.repeat(anew, size)
        ids = np.empty(len(new), np.int32)
        ids[new] = merged
        ids[~new] = self.ids[ranges(self.first[at[~anew]], size[~anew])]
        return ids, size

    def segment(
        self, chunks: list[str], keys: np.ndarray, dropout: float, met: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge chunks of any length: all ids in a row, and how many each chunk has."""
        long = [i for i, c in enumerate(chunks) if len(c) > LONG]
        words = ["" if len(c) > LONG else c for c in chunks] if long else chunks
        symbols, own = merge_words(words, keys, self.pieces, dropout, met)
        if long:
            more = [merge_long(chunks[i], keys[i : i + 1], self.pieces, dropout) for i in long]
            symbols = np.concatenate((symbols, *more))
            own = np.concatenate((own, np.repeat(long, [len(m) for m in more])))
            order = np.argsort(own, kind="stable")
            symbols, own = symbols[order], own[order]
        symbols, own = self.pieces.with_bytes(symbols, own)
        return symbols.astype(np.int32), np.bincount(own, minlength=len(chunks))

    def learn(self, keys: np.ndarray, joined: bytes, start: np.ndarray, stop: np.ndarray) -> None:
        """Segment the chunks that are new without dropout; with dropout, long ones are left to each place."""
        if len(self.keys) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if not len(new):
            return
        chunks = [joined[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), stop[new].tolist())]
        if self.dropout:
            chunks = ["" if len(c) > LONG else c for c in chunks]
        turns = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        ids, size = self.segment(chunks, keys[new], 0.0, turns if self.dropout else None)
        own, met = (np.concatenate(x) for x in zip(*turns))
        n_met = np.bincount(own, minlength=len(new))
        order = np.argsort(every := np.concatenate((self.keys, keys[new])), kind="stable")
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(size) - size))[order]
        self.size = np.concatenate((self.size, size))[order]
        self.first_met = np.concatenate((self.first_met, len(self.met) + np.cumsum(n_met) - n_met))[order]
        self.n_met = np.concatenate((self.n_met, n_met))[order]
        self.ids = np.concatenate((self.ids, ids))
        self.met = np.concatenate((self.met, met[np.argsort(own, kind="stable")].astype(np.int32)))
        self.keys = every[order]


def parts(batches: Iterator[pa.RecordBatch], position: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded bytes of text, so that memory does not follow the length of texts."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // SIDE_BY_SIDE)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(begin, end - begin)


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Adds, as the last column, a key that tells documents apart by id and text."""
    return documents.select("*", F.xxhash64(id_column, text_column).alias("document key"))


def _encoded(position: int, pieces: Pieces, dropout: float, seed: int):
    """Puts the ids in place of the last column, the documents' keys."""

    def run(batches):
        segmenter = Segmenter(pieces, dropout, seed)
        for part in parts(batches, position):
            texts = part.column(position).cast(pa.binary())
            keys = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False).astype(np.uint64)
            ids, sizes = segmenter.encode([t or b"" for t in texts.to_pylist()], keys)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids), mask=texts.is_null())
            names = [*part.schema.names[:-1], "token_ids"]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=names)

    return run


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def encode(
    documents: DataFrame,
    pieces: Pieces,
    text_column: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Adds ``token_ids``, a segmentation of each text that :func:`decode` restores exactly.

    With ``dropout`` 0 these are the vocabulary's usual pieces.  Above it, merges
    are skipped by a hash of the seed, the document (its id and text) and the
    word's place in it: every occurrence of a word is segmented on its own, a run
    can be repeated exactly, and another ``seed`` gives other segmentations.  A
    NULL text gets NULL and an empty one no ids.  A column named ``token_ids`` is
    replaced.
    """
    columns = with_columns_replaced(documents, ["token_ids"])
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    run = _encoded(columns.index(text_column), pieces, dropout, seed)
    return _keyed(source, id_column, text_column).mapInArrow(run, f"{_fields(source)}, token_ids array<int>")


def _decoded(position: int, decoded: list[bytes]):
    def run(batches):
        table = np.frombuffer(b"".join(decoded), np.uint8)
        size = np.array([len(d) for d in decoded])
        first = np.cumsum(size) - size
        for batch in batches:
            column = batch.column(position)
            texts = []
            for ids in column:
                if not ids.is_valid:
                    texts.append(None)
                    continue
                ids = ids.values.to_numpy()
                ends = np.cumsum(size[ids])
                inside = np.arange(ends[-1] if len(ends) else 0)
                texts.append(table[np.repeat(first[ids] - ends + size[ids], size[ids]) + inside].tobytes()[1:])
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return run


def decode(encoded: DataFrame, pieces: Pieces, ids_column: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for (NULL for NULL), in place of a column of that name."""
    columns = with_columns_replaced(encoded, ["decoded"])
    source = encoded.select(*[F.col(f"`{c}`") for c in columns])
    return source.mapInArrow(_decoded(columns.index(ids_column), pieces.decoded), f"{_fields(source)}, decoded string")


def round_trip(
    documents: DataFrame,
    pieces: Pieces,
    text_column: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass, without sending the ids from one Python worker to another.

    Adds ``token_ids`` and ``restored``, whether they decode to exactly the text,
    in place of ``text_column``; the options are those of :func:`encode`.
    """
    columns = with_columns_replaced(documents, ["token_ids", "restored"])
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    at = columns.index(text_column)
    encoding, decoding = _encoded(at, pieces, dropout, seed), _decoded(len(columns), pieces.decoded)

    def run(batches):
        for batch in decoding(encoding(batches)):
            text, decoded = batch.column(at), batch.column(len(columns) + 1)
            same = pc.or_(pc.fill_null(pc.equal(text, decoded), False), pc.and_(text.is_null(), decoded.is_null()))
            yield batch.drop_columns([text_column, "decoded"]).append_column("restored", same)

    schema = f"{_fields(source.drop(text_column))}, token_ids array<int>, restored boolean"
    return _keyed(source, id_column, text_column).mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    pieces = load_pieces(model_file or default_model())
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return round_trip(documents, pieces).select(
        "doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"), "token_ids", "restored"
    )
