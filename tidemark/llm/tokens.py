"""Token ids of whole texts, fast enough for a full corpus.

Byte-level BPE never merges across a single space between two words, so a text
is cut there and a frequent word is encoded once per Python worker. Where white
space runs make the cuts unsafe, the text is encoded as a whole. The string of a
special token, such as ``<|endoftext|>``, is one id wherever it stands.

The vocabulary is a ``tokenizers`` file. Its ids are computed by ``tiktoken``
from the same merges, several times faster on short strings; the tests hold the
two libraries against each other.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import tiktoken

#: Words remembered by a worker; the frequent ones come early. Bounds its memory.
REMEMBERED = 500_000
#: A space with white space on both sides, or at the end of the text.
_UNSAFE = re.compile(r"\s (?:\s|$)")
#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others,
    in order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Ids of words with their leading space, computed when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to ids; the string of an added token becomes its one id."""

    loaded: dict[str, "Encoder"] = {}

    @classmethod
    def at(cls, path: str) -> "Encoder":
        """The encoder of this process for a ``tokenizers`` file."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special, byte = {t["content"] for t in model["added_tokens"] if t["special"]}, _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        merged = [model["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in model["model"]["merges"]]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("only byte-level BPE with ids in the order of its merges is supported")
        self.one = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = Words(self.one)
        if any(t[how] for t in model["added_tokens"] for how in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only added tokens that match their exact string are supported")
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in model["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if self.added else "(?!)")

    def _ordinary(self, text: str) -> bytes:
        first, *words = [text] if _UNSAFE.search(text) else text.split(" ")
        return array("I", self.one(first)).tobytes() + b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        out = []
        for text in texts:
            # Added tokens stand at the odd places, what lies between them at the even ones.
            parts = self.cuts.split(text or "")
            parts[::2], parts[1::2] = map(self._ordinary, parts[::2]), map(self.added.__getitem__, parts[1::2])
            out.append(np.frombuffer(b"".join(parts), np.uint32))
        return out


def piece_lengths(n: int, most: int) -> list[int]:
    """Cuts n tokens into pieces of ``most``; only the first may be shorter."""
    return [n % most or most, *[most] * ((n - 1) // most)] if n > 0 else []
