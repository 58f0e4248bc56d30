"""Counts the tokens of texts without producing them.

A byte-level BPE tokenizer is compiled into two deterministic transducers:

* The splitter reads characters and tells where words start. It has eight states.
  Texts are read in chunks, all at the same time: each chunk is read from every
  state, which gives a map from the state before it to the state after it. A
  parallel prefix scan composes these maps, so that the state before each chunk
  is known and the chunk can be read once more for its word starts.
* The merger reads the bytes of a word. Its transitions say by how many tokens the
  encoding grows, so that a path adds up to the number of tokens. What comes next
  depends only on the ends of the word so far that begin a longer token, on the
  token before each, and on the tokens since; these make up a state. States
  are compiled when a text first leads to them. All words are read at the same time.

No token ids are made, and words are never looked up whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookroll.llm.batches import batches_by_bytes

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Characters of a chunk; all chunks advance together.
CHUNK = 128
#: When fewer words than this are left, each is read to its end on its own.
FEW_WORDS = 64
#: Compiled states are given up and compiled anew beyond this number.
MOST_STATES = 300_000

# Symbols that the splitter reads. Of white space it matters what comes next, of an
# apostrophe whether a contraction follows.
END, LETTER, NUMBER, OTHER, JOINED_SPACE, LAST_SPACE, SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(9)
# States of the splitter: what the word so far consists of.
FRESH, LETTERS, NUMBERS, OTHERS, SPACES, SPACE_BEFORE, ONE_LEFT, TWO_LEFT = range(8)
#: Separates texts; it is no character.
BETWEEN = 0x110000
#: Letters and numbers are assigned below this code point only.
ASSIGNED = 0x34000


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word starts here" for each state and symbol."""
    first = {END: FRESH, LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, JOINED_SPACE: SPACE_BEFORE, LAST_SPACE: FRESH,
             SPACE: SPACES, SHORT_CONTRACTION: ONE_LEFT, LONG_CONTRACTION: TWO_LEFT}
    following = np.tile(np.array([first[s] for s in range(9)], np.uint8), (8, 1))
    starts = np.ones((8, 9), bool)
    starts[:, END] = False

    def goes_on(state: int, symbols: tuple[int, ...], to: int) -> None:
        for symbol in symbols:
            following[state, symbol], starts[state, symbol] = to, False

    others = (OTHER, SHORT_CONTRACTION, LONG_CONTRACTION)
    goes_on(LETTERS, (LETTER,), LETTERS)
    goes_on(NUMBERS, (NUMBER,), NUMBERS)
    goes_on(OTHERS, others, OTHERS)
    goes_on(SPACES, (SPACE,), SPACES)
    for symbols, to in (((LETTER,), LETTERS), ((NUMBER,), NUMBERS), (others, OTHERS)):
        goes_on(SPACE_BEFORE, symbols, to)
    goes_on(ONE_LEFT, (LETTER,), FRESH)
    goes_on(TWO_LEFT, (LETTER,), ONE_LEFT)
    return following.ravel(), starts.ravel()


FOLLOWING, STARTS = _splitter()


def states_before_chunks(symbols: np.ndarray) -> np.ndarray:
    """The splitter's state before each row of ``symbols``, the rows being one text in pieces."""
    maps = np.repeat(np.arange(8, dtype=np.uint8)[None], len(symbols), axis=0)
    for column in symbols.T:
        maps = FOLLOWING[maps * np.uint8(9) + column[:, None]]
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    return np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions at which words start."""
    rows = np.full((-(-len(symbols) // CHUNK), CHUNK), END, np.uint8)
    rows.ravel()[: len(symbols)] = symbols
    state = states_before_chunks(rows)
    starts = np.empty(rows.shape, bool)
    for i, column in enumerate(rows.T):
        step = state * np.uint8(9) + column
        starts[:, i], state = STARTS[step], FOLLOWING[step]
    return np.flatnonzero(starts)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """``OTHER``, ``LETTER``, ``NUMBER`` or ``SPACE`` for each code point, as the tokenizer library sees it."""
    from tokenizers import Regex, pre_tokenizers

    points = np.array([c for c in range(ASSIGNED) if not 0xD800 <= c < 0xE000], "<u4")
    characters = points.tobytes().decode("utf-32-le")
    kinds = np.full(BETWEEN + 1, OTHER, np.uint8)
    for pattern, kind in ((r"[^\p{L}]+", LETTER), (r"[^\p{N}]+", NUMBER), (r"\S+", SPACE)):
        for _, (first, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(characters):
            kinds[points[first:end]] = kind
    kinds[BETWEEN] = END
    return kinds


def symbols_of(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """What the splitter reads for each code point."""
    symbols = kinds[points]
    after = np.append(symbols[1:], np.uint8(END))
    last = (symbols == SPACE) & (after != SPACE) & (after != END)
    symbols[last] = np.where(points[last] == ord(" "), JOINED_SPACE, LAST_SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        one, two = (np.append(points, [BETWEEN, BETWEEN])[quotes + i] for i in (1, 2))
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[long]] = LONG_CONTRACTION
    return symbols


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Merger:
    """The transducer from the bytes of a word to its number of tokens.

    A state holds, for each end of the word that begins a longer token, the node
    of that end in the tree of tokens, the token before it and by how many tokens
    the encoding has grown since.
    """

    def __init__(self, merges: list):
        byte = _byte_characters()
        self.halves: list[tuple[int, int]] = [(-1, -1)] * 256
        self.rank = [-1] * 256
        self.merged: dict[tuple[int, int], int] = {}
        spelled = [bytes([b]) for b in range(256)]
        number = {s: i for i, s in enumerate(spelled)}
        for rank, pair in enumerate(merges):
            left, right = (bytes(byte[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            halves = number[left], number[right]
            if left + right in number:
                raise ValueError(f"two merges give the token {left + right!r}")
            self.merged[halves] = number[left + right] = len(spelled)
            spelled.append(left + right)
            self.halves.append(halves)
            self.rank.append(rank)
        self.child: dict[int, int] = {}
        self.token, self.leads_on = [-1], [False]
        for token, spelling in enumerate(spelled):
            node = 0
            for b in spelling:
                below = self.child.get(node << 8 | b)
                if below is None:
                    below = self.child[node << 8 | b] = len(self.token)
                    self.token.append(-1)
                    self.leads_on.append(False)
                    self.leads_on[node] = True
                node = below
            self.token[node] = token
        self._start()

    def _start(self) -> None:
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.keys = np.full(1 << 16, -1, np.int64)
        self.values = np.zeros(1 << 16, np.int64)
        self.transitions = 0
        self.followed: dict[int, tuple[int, int]] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are left as they are by the merges.

        Undoes their merges one by one, the latest first, and looks for a merge
        across their border that would have come earlier.
        """
        left_until = right_until = len(self.rank)
        while True:
            across = self.merged.get((left, right))
            if across is not None and self.rank[across] < left_until and self.rank[across] <= right_until:
                return False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.halves[left][1]
            else:
                right_until, right = self.rank[right], self.halves[right][0]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and by how many tokens the encoding grows."""
        longer = [(self.child.get(node << 8 | byte), before, since) for node, before, since in self.states[state]]
        token, growth = next(
            (self.token[node], since + 1)
            for node, before, since in longer
            if node and self.token[node] >= 0 and (before < 0 or self.stay_apart(before, self.token[node]))
        )
        ends = tuple((node, before, since - growth) for node, before, since in longer if node and self.leads_on[node])
        reached = (*ends, (0, token, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number, growth

    def _slots(self, steps: np.ndarray) -> np.ndarray:
        """Where each step stands in the table, or the empty place where it belongs."""
        mask = len(self.keys) - 1
        slots = (steps * np.int64(0x9E3779B97F4A7C1 | 1) >> np.int64(20)) & mask
        met = self.keys[slots]
        astray = np.flatnonzero((met != steps) & (met != -1))
        while len(astray):
            slots[astray] = (slots[astray] + 1) & mask
            met = self.keys[slots[astray]]
            astray = astray[(met != steps[astray]) & (met != -1)]
        return slots

    def _insert(self, steps: np.ndarray, values: np.ndarray) -> None:
        if (self.transitions + len(steps)) * 2 > len(self.keys):
            held = self.keys >= 0
            steps, values = np.concatenate([self.keys[held], steps]), np.concatenate([self.values[held], values])
            size = 1 << int(len(steps) * 4).bit_length()
            self.keys, self.values, self.transitions = np.full(size, -1, np.int64), np.zeros(size, np.int64), 0
        self.transitions += len(steps)
        while len(steps):
            slots = self._slots(steps)
            _, first = np.unique(slots, return_index=True)
            self.keys[slots[first]], self.values[slots[first]] = steps[first], values[first]
            left = np.ones(len(steps), bool)
            left[first] = False
            steps, values = steps[left], values[left]

    def step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after reading one byte each, and the growth of each encoding."""
        steps = states << 8 | read
        slots = self._slots(steps)
        missing = self.keys[slots] == -1
        if missing.any():
            new = np.unique(steps[missing])
            compiled = [self._compile(step >> 8, step & 255) for step in new.tolist()]
            self._insert(new, np.array([state << 8 | growth + 128 for state, growth in compiled], np.int64))
            slots = self._slots(steps)
        values = self.values[slots]
        return values >> 8, (values & 255) - 128

    def _read_on(self, state: int, data: bytes) -> int:
        """The growth of one encoding over all of ``data``."""
        tokens = 0
        for byte in data:
            found = self.followed.get(state << 8 | byte)
            if found is None:
                found = self.followed[state << 8 | byte] = self._compile(state, byte)
            state = found[0]
            tokens += found[1]
        return tokens

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each word; ``starts`` and ``lengths`` are places in ``data``."""
        if len(self.states) > MOST_STATES:
            self._start()
        order = np.argsort(-lengths, kind="stable")
        starts, longest = starts[order], lengths[order]
        states, tokens = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        alive, i = len(order), 0
        while True:
            alive = int(np.searchsorted(-longest[:alive], -i, "left"))
            if alive < FEW_WORDS:
                break
            states[:alive], growth = self.step(states[:alive], data[starts[:alive] + i])
            tokens[:alive] += growth
            i += 1
        for word in range(alive):
            tokens[word] += self._read_on(int(states[word]), data[starts[word] + i : starts[word] + longest[word]].tobytes())
        counts = np.empty(len(order), np.int64)
        counts[order] = tokens
        return counts


class TokenCounter:
    """The compiled tokenizer of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, splitting = described["model"], described["pre_tokenizer"]
        plain = splitting.get("use_regex", True) and not splitting.get("add_prefix_space")
        if model["type"] != "BPE" or splitting["type"] != "ByteLevel" or not plain or described["normalizer"] or model.get("ignore_merges"):
            raise ValueError(f"{path} does not hold a byte-level BPE tokenizer without normalisation")
        self.merger = Merger(model["merges"])
        self.special = [token["content"] for token in described["added_tokens"]]

    def _parts(self, text: str) -> list[str]:
        """The stretches between special tokens; the longest token counts where two begin."""
        parts = [text]
        for special in sorted(self.special, key=len, reverse=True):
            if special in text:
                parts = [piece for part in parts for piece in part.split(special)]
        return parts

    def count(self, texts: list[str | None], kinds: np.ndarray) -> np.ndarray:
        """Number of tokens of each text, special tokens written in it included."""
        parts = [self._parts(text or "") for text in texts]
        tokens = np.array([len(p) - 1 for p in parts], np.int64)
        stretches = [piece for p in parts for piece in p]
        points = np.frombuffer("\n".join(stretches).encode("utf-32-le"), "<u4").copy()
        if not len(points):
            return tokens
        lengths = np.array([len(s) for s in stretches], np.int64)
        borders = np.cumsum(lengths[:-1] + 1) - 1
        points[borders] = BETWEEN
        starts = word_starts(symbols_of(points, kinds))
        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        widths[borders] = 1
        places = np.append(np.cumsum(widths) - widths, widths.sum())
        ends = np.append(starts[1:], len(points))
        stretch = np.searchsorted(borders, starts)
        ends = np.minimum(ends, np.append(borders, len(points))[stretch])
        data = np.frombuffer("\n".join(stretches).encode(), np.uint8)
        counts = self.merger.count(data, places[starts], places[ends] - places[starts])
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in parts])[stretch]
        return tokens + np.bincount(text_of, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The tokenizer of a file, compiled once in each process."""
    return TokenCounter(path)


def with_token_counts(documents: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit``, replacing columns of these names.

    ``vocabulary`` is the file of a byte-level BPE tokenizer that every executor
    can read. The counts are those of the tokenizer library without added special
    tokens; a special token written inside a text counts as one. A null text has
    0 bytes and tokens. All rows stay, repeated ones too.
    """
    kept = documents.drop("n_bytes", "n_tokens", "over_limit")
    names = [*kept.columns, "n_bytes", "n_tokens", "over_limit"]
    kinds = character_kinds()
    changes = np.flatnonzero(np.diff(kinds)) + 1
    runs = np.append(0, changes), kinds[np.append(0, changes)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        kinds = np.repeat(runs[1], np.diff(np.append(runs[0], BETWEEN + 1)))
        for batch in batches_by_bytes(batches):
            tokens = counter.count(batch["text"].to_pylist(), kinds)
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, size, pa.array(tokens), pa.array(tokens > limit)], names)

    added = [("n_bytes", T.LongType()), ("n_tokens", T.LongType()), ("over_limit", T.BooleanType())]
    return kept.mapInArrow(count, T.StructType([*kept.schema, *(T.StructField(*c) for c in added)]))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each text of the table ``documents`` has."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return with_token_counts(documents.select("doc_id", "text"), vocabulary).drop("text")
