"""Byte-pair encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens. It starts with one arc per byte, and each merge ``u v -> uv``, in
order, adds a gadget: ``v`` may no longer follow ``u``, and a new arc ``uv`` enters where ``u``
entered and leaves where ``v`` leaves. Exactly one path then spells each word, and its labels are
the word's tokens. Gadgets share what they copy: an arc's right to follow another is read off the
gadgets that the two were made of.

To read letters without ever stepping back, the automaton is made deterministic: a state holds all
tokens that may have begun, and each transition names the one that ends with its letter. States are
built when a text first reaches them, and are then only looked up.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from layerflow.llm.shared import Recent, in_slices
from layerflow.llm.tokenizer_files import WORD_BORDER, TokenizerFile, special_strings, splits_before_spaces

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
#: The automaton keeps so many states; beyond that it builds them anew.
STATES = 400_000
#: And so many words, with what they encode to.
WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes, in order, have the
    letters from code 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Encodes words and decodes ids of a byte-level vocabulary with its ordered merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.length = {number: len(token) for token, number in vocabulary.items()}
        # Tokens by their letters: each node has the nodes after it, and the token that ends there. Node 0 begins all.
        self.after: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        leaf: dict[str, int] = {}  # most nodes have none after them and share this
        for token, number in vocabulary.items():
            node = 0
            for letter in token:
                if letter not in self.after[node]:
                    if self.after[node] is leaf:
                        self.after[node] = {}
                    self.after[node][letter] = len(self.after)
                    self.after.append(leaf)
                    self.ends.append(None)
                node = self.after[node][letter]
            self.ends[node] = number
        self.gadgets: dict[tuple[int, int], int] = {}  # (u, v) -> the merge's place in the order
        self.made_at = dict.fromkeys(vocabulary.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for place, (left, right) in enumerate(merges):
            token = vocabulary[left + right]
            if token in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            u, v = vocabulary[left], vocabulary[right]
            self.gadgets[u, v] = place
            self.made_at[token], self.parts[token] = place, (u, v)
        self.spelled = Recent(self._spells_itself)
        # A state maps letters to transitions. Under "" are the tokens begun, each as the token before it and its node.
        self.states: dict[tuple, dict] = {}
        self.start: dict = {"": (None, 0)}

    def _may_follow(self, u: int, v: int, until: float = float("inf")) -> bool:
        """Whether no merge before ``until`` joins the end of token ``u`` to the start of token ``v``.

        Takes the two apart, latest merge first. A merge inside ``u`` comes before an equal one
        across the border, which comes before an equal one inside ``v``: merges run left to right.
        """
        while True:
            if self.gadgets.get((u, v), until) < until:
                return False
            at_u, at_v = self.made_at[u], self.made_at[v]
            if at_u < 0 and at_v < 0:
                return True
            if at_u > at_v:
                until, u = at_u, self.parts[u][1]
            else:
                until, v = at_v + 1, self.parts[v][0]

    def _spells_itself(self, token: int) -> bool:
        """Whether encoding the token's own letters gives the token back; others are on no path."""
        if token not in self.parts:
            return True
        u, v = self.parts[token]
        return self.spelled[u] and self.spelled[v] and self._may_follow(u, v, self.made_at[token])

    def _step(self, state: dict, letter: str) -> tuple[dict, int]:
        """Builds the transition from ``state`` with ``letter``: the next state, and the token that ends.

        One path spells each prefix of a word, so exactly one token ends with every letter.
        """
        ended, begun, known = None, [], iter(state[""])
        for before, node in zip(known, known):
            node = self.after[node].get(letter)
            if node is None:
                continue
            token = self.ends[node]
            if token is not None and ended is None and self.spelled[token] and (before is None or self._may_follow(before, token)):
                ended = token
            if self.after[node]:
                begun += before, node
        if ended is None:
            raise ValueError(f"the vocabulary cannot spell {letter!r}")
        if len(self.states) >= STATES:
            self.forget()
        name = (*begun, ended, 0)
        found = self.states.get(name)
        if found is None:
            found = self.states[name] = {"": name}
        state[letter] = found, ended
        return state[letter]

    def forget(self) -> None:
        """Starts anew. States refer to each other, so their transitions are taken out to free them."""
        for state in self.states.values():
            begun = state[""]
            state.clear()
            state[""] = begun
        self.states.clear()
        self.start = {"": self.start[""]}

    def encode(self, word: str) -> list[int]:
        """The word's tokens: transitions name the last token of each prefix, and are read from the end."""
        state, last = self.start, []
        for letter in word:
            state, token = state.get(letter) or self._step(state, letter)
            last.append(token)
        path, at = [], len(word)
        while at:
            path.append(last[at - 1])
            at -= self.length[path[-1]]
        return path[::-1]


class ByteBpe:
    """Whole texts: special strings are cut out, the rest is split into words and encoded."""

    def __init__(self, file: TokenizerFile) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        if file.kind != "json" or not splits_before_spaces(file):
            raise ValueError("needs a byte-level BPE tokenizer file without a normalizer")
        config = json.loads(file.content)
        letters = byte_letters()
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in config["model"]["merges"]]
        vocabulary = config["model"]["vocab"]
        self.automaton = MergeAutomaton(vocabulary, merges)
        self.special = {x["content"]: str(x["id"]) for x in config["added_tokens"]}
        longest_first = sorted(special_strings(file), key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.labels = {str(i): bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self._split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self._as_letters = {b: letter for letter, b in letters.items()}
        self._words = Recent(self._spell, WORDS)
        self._after_space = Recent(self._encode_after_space, WORDS)

    def encode(self, text: str) -> str:
        """Decimal ids joined by commas."""
        if self.cut and self.cut.search(text):
            parts = [self.special[x] if i % 2 else self._plain(x) for i, x in enumerate(self.cut.split(text))]
            return ",".join(filter(None, parts))
        return self._plain(text)

    def forget(self) -> None:
        """Gives back the memory of everything that texts have added; the vocabulary stays."""
        for values in (self._words, self._after_space, self.automaton.spelled):
            values.forget()
        self.automaton.forget()
        gc.collect()
        pa.default_memory_pool().release_unused()

    def _spell(self, word: str) -> str:
        return ",".join(map(str, self.automaton.encode(word)))

    def _piece(self, text: str) -> str:
        return ",".join(self._words[word] for word, _ in self._split(text))

    def _encode_after_space(self, text: str) -> str:
        """Ids of a space and ``text``. Letters form one word, and a mark after them another."""
        if text.isalpha():
            return self._spell((" " + text).encode().decode("latin-1").translate(self._as_letters))
        if text[-1:] in (".", ",") and text[:-1].isalpha():
            return f"{self._after_space[text[:-1]]},{self._words[text[-1]]}"
        return self._piece(" " + text)

    def _plain(self, text: str) -> str:
        first, *rest = WORD_BORDER.split(text)
        ids = ",".join(map(self._after_space.__getitem__, rest))
        return ",".join(filter(None, (self._piece(first), ids)))

    def decode(self, ids: str) -> str:
        """The text that the ids' labels spell; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


@functools.lru_cache(maxsize=2)
def open_bpe(file: TokenizerFile) -> ByteBpe:
    return ByteBpe(file)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Digests of the ids of every text, and of the text decoded from them.

    ``docs`` has ``doc_id, text``; other columns are ignored. A null text counts as empty and has
    no tokens. ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text in UTF-8. ``with_ids`` adds ``ids``, an array of integers, and ``decoded``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = open_bpe(sent.value)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in in_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "")
                decoded = bpe.decode(ids)
                row = (ids.count(",") + 1 if ids else 0, digest(ids), digest(decoded))
                rows.append((*row, np.fromstring(ids, np.int32, sep=","), decoded) if with_ids else row)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            columns = list(zip(*rows)) if rows else [[]] * (5 if with_ids else 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_ids else [])],
            )
        bpe.forget()

    schema = SCHEMA + (", ids array<int>, decoded string" if with_ids else "")
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
