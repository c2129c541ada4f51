"""Token counts of whole texts by compiled finite-state machines.

Counting needs no token ids.  Two deterministic machines do it:

* The *splitting machine* reads character classes and marks where the tokenizer's
  pattern starts a new word.  A text is cut into chunks of equal length; each chunk
  is summed up as a state map (for every entry state, the state it ends in), a
  parallel prefix scan composes the maps, and then all chunks run side by side from
  their now known entry states.  A text of any length is thus handled in parallel.
* The *merging machine* reads the bytes of one word.  Its transitions carry the
  change in the number of emitted tokens.  Its states say which tokens can still take
  part in a merge; they are compiled when a word first needs them.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, tokenizer_bytes, whole_text
from burstguard.llm.merges import MergeOrder, RecentWords

# Character classes of the pattern
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
# An apostrophe that begins a contraction has its own class by the contraction's
# length, and the last of a run of white space before other text its own as well:
# it stands alone, or joins the next word if it is a plain space.
# END follows each text.
LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, LAST_WHITE, LAST_SPACE, END = range(9)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

# States of the splitting machine: what the current word is made of.  OPEN is a
# space that takes any next word, IN2 and IN1 are inside a contraction with that many
# characters to come, and DONE is where the next character starts a word.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, OPEN, IN2, IN1, DONE = range(8)


def _splitting_machine() -> tuple[np.ndarray, np.ndarray]:
    """next[class, state] and starts[class, state]: does this character start a word?"""
    after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: IN1, LONG: IN2, WHITE: IN_WHITE, LAST_WHITE: DONE, LAST_SPACE: OPEN, END: DONE}
    step, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), np.uint8)
    for kind in range(9):
        for state in range(8):
            step[kind, state] = after[kind]
            apostrophe = kind in (SHORT, LONG)
            if state in (IN2, IN1) and kind != END:
                step[kind, state], starts[kind, state] = (IN1 if state == IN2 else DONE), 0
            elif state in (IN_OTHERS, OPEN) and apostrophe:  # amid other signs it is one of them
                step[kind, state], starts[kind, state] = IN_OTHERS, 0
            elif state == OPEN and kind in (LETTER, NUMBER, OTHER) or (kind, state) in (
                (LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (WHITE, IN_WHITE)
            ):
                starts[kind, state] = 0
    return step, starts


_STEP, _STARTS = _splitting_machine()
_classes: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """Class of every code point, made once per process from the Unicode categories."""
    if not _classes:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        table[[ord(c) for c in WHITE_SPACE]] = WHITE
        _classes.append(table)
    return _classes[0]


def classify(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Character classes of texts given as code points, with a line feed at each of ``ends``."""
    kinds = character_classes()[codes]
    solid = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE))
    kinds[solid] = np.where(codes[solid] == 32, LAST_SPACE, LAST_WHITE)
    for at in np.flatnonzero(codes == ord("'")).tolist():
        tail = "".join(map(chr, codes[at + 1 : at + 3].tolist()))
        if tail[:1] in ("s", "t", "m", "d"):
            kinds[at] = SHORT
        elif tail in ("re", "ve", "ll"):
            kinds[at] = LONG
    kinds[ends] = END
    return kinds


def word_starts(joined: str, ends: np.ndarray, chunk: int = 128) -> np.ndarray:
    """Positions at which the pattern starts a word, by state maps and a prefix scan.

    ``joined`` holds texts with a line feed after each, at the positions ``ends``;
    these line feeds are reported as words of their own.
    """
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    count = -(-len(codes) // chunk)
    kinds = np.full(count * chunk, END, np.uint8)
    kinds[: len(codes)] = classify(codes, ends)
    kinds = kinds.reshape(count, chunk).T.astype(np.intp) * 8  # row offsets in the flat tables
    step, begins = _STEP.reshape(-1), _STARTS.reshape(-1)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], count, axis=1)
    for column in kinds:
        maps = step.take(column + maps)
    reach = 1
    while reach < count:  # compose each map with those before it, doubling the reach
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate([[DONE], maps[DONE, :-1]])
    starts = np.empty((chunk, count), np.uint8)
    for n, column in enumerate(kinds):
        at = column + state
        starts[n] = begins.take(at)
        state = step.take(at)
    return np.flatnonzero(starts.T.reshape(-1)[: len(codes)])


class MergingMachine:
    """Transducer over bytes whose transitions give the change in emitted tokens.

    After some bytes of a word, a later merge can only reach back to places from which
    the bytes read so far are the start of a vocabulary entry.  A state is the list of
    these places' trie nodes, each with the last token before it and the number of
    tokens up to it, counted from the present total.  From it follow the last token and
    the new total for any next byte; equal states are shared between words.
    """

    STATES_KEPT = 150_000  # compiled states; they are dropped when full and compiled anew

    def __init__(self, model: dict):
        alphabet = byte_alphabet()
        vocab: dict[str, int] = model["vocab"]
        parts: dict[int, tuple[int, int] | None] = {i: None for t, i in vocab.items() if len(t) == 1}
        rank = dict.fromkeys(parts, -1)
        joins: dict[tuple[int, int], int] = {}
        for n, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            joins.setdefault(pair, n)
            parts.setdefault(vocab[left + right], pair)
            rank.setdefault(vocab[left + right], n)
        self._order = MergeOrder(parts, rank, lambda a, b: joins.get((a, b)))
        # a trie of the entries: child node by (node * 256 + byte), entry per node
        self._child: dict[int, int] = {}
        self._entry: list[int] = [-1]
        codes = {symbol: byte for byte, symbol in alphabet.items()}
        for text, token in vocab.items():
            if token not in parts:
                continue
            node = 0
            for symbol in text:
                key = node << 8 | codes[symbol]
                if key not in self._child:
                    self._child[key] = len(self._entry)
                    self._entry.append(-1)
                node = self._child[key]
            self._entry[node] = token
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self._states = [start]
        self._number = {start: 0}
        self._moves: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Transition for a byte: (next state, change in the number of tokens)."""
        going, last, change = [], -1, 0
        for node, before, behind in self._states[state]:
            child = self._child.get(node << 8 | byte)
            if child is None:
                continue
            going.append((child, before, behind))
            token = self._entry[child]
            if last < 0 and token >= 0 and (before < 0 or self._order.compatible(before, token)):
                last, change = token, 1 - behind
        after = (*((node, before, behind + change) for node, before, behind in going), (0, last, 0))
        number = self._number.get(after)
        if number is None:
            number = self._number[after] = len(self._states)
            self._states.append(after)
        self._moves[state << 8 | byte] = number, change
        return number, change

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self._states) > self.STATES_KEPT:
            self._reset()
        moves, state, total = self._moves, 0, 0
        for byte in word:
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


def byte_alphabet() -> dict[int, str]:
    """The printable symbol that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the others are numbered from U+0100.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the tokenizers library does with a byte-level BPE file.

    Texts of special tokens inside a text count as one token each, which is the
    library's default.  Files with other processing steps are refused.
    """

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or spec["normalizer"] is not None
            or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space")
            or not split.get("use_regex", True)
            or model.get("end_of_word_suffix")
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        ):
            raise ValueError("the file must be plain byte-level BPE")
        self._special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._machine = MergingMachine(model)
        self._words = RecentWords(lambda word: self._machine.count(word.encode()))

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        for special in self._special:
            if any(special in text for text in texts):
                parts = [text.split(special) for text in texts]
                inner = iter(self.counts([part for some in parts for part in some]))
                return [len(some) - 1 + sum(next(inner) for _ in some) for some in parts]
        if not texts:
            return []
        joined = "\n".join([*texts, ""])
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        at = word_starts(joined, ends)
        places = at.tolist()
        found = np.array(self._words.of([joined[a:b] for a, b in zip(places, [*places[1:], len(joined)])]))
        before = np.concatenate([[0], np.cumsum(found)])
        last = np.searchsorted(at, ends)  # the line feed after each text
        first = np.concatenate([[0], last[:-1] + 1])
        return (before[last] - before[first]).tolist()


def in_groups(texts: Iterator[str], size: int = 500_000) -> Iterator[list[str]]:
    """Texts in groups of about ``size`` characters, which bounds the memory of a step."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


_counters: dict[bytes, TokenCounter] = {}


def token_counter(file: bytes) -> TokenCounter:
    """The counter of a tokenizer file, built once per Python process."""
    key = hashlib.md5(file).digest()
    if key not in _counters:
        _counters[key] = TokenCounter(file)
    return _counters[key]


def with_token_counts(docs: DataFrame, file: bytes) -> DataFrame:
    """Columns doc_id, n_bytes and n_tokens for each row; null and empty texts have none.

    Repeated rows give repeated results; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(file)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(2))
            counts = [n for group in in_groups(texts) for n in counter.counts(group)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = with_token_counts(read_corpus_table(spark, folder, "documents"), tokenizer_bytes("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
