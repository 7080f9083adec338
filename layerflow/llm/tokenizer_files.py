"""Tokenizer files: read once by the driver, sent to the executors, opened once per worker."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from dataclasses import dataclass

#: A space after something other than white space always begins a word. Within white space none need begin.
WORD_BORDER = re.compile(r"(?<=\S) ")
#: Changes when texts are cut differently, so that counts stored before are not used again.
CUTTING = 2


@dataclass(frozen=True)
class TokenizerFile:
    """The bytes of a tokenizer file and its kind: ``json`` (tokenizers) or ``model`` (sentencepiece)."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        kind = path.rsplit(".", 1)[-1]
        if kind not in ("json", "model"):
            raise ValueError(f"not a .json or .model tokenizer file: {path}")
        with open(path, "rb") as file:
            return cls(kind, file.read())

    @property
    def version(self) -> str:
        """Digest of everything that decides how a text is cut: the file, the library's release and our cuts."""
        import importlib.metadata as metadata

        library = "tokenizers" if self.kind == "json" else "sentencepiece"
        return hashlib.sha256(f"{library} {metadata.version(library)} {CUTTING} ".encode() + self.content).hexdigest()


@functools.lru_cache(maxsize=4)
def open_tokenizer(file: TokenizerFile):
    """The library's tokenizer, without truncation or padding."""
    if file.kind == "model":
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=file.content)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(file: TokenizerFile) -> list[str]:
    """Strings that a .json tokenizer takes out of a text before anything else, in the file's order."""
    return [x["content"] for x in json.loads(file.content)["added_tokens"]]


def splits_before_spaces(file: TokenizerFile) -> bool:
    """Whether a .json tokenizer cuts texts into words that may begin, but never end, with a space.

    Then a text may also be cut at every :data:`WORD_BORDER`.
    """
    config = json.loads(file.content)
    words = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and words.get("type") == "ByteLevel"
        and words.get("use_regex", True)
        and not words.get("add_prefix_space")
    )
