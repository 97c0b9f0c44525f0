"""Vocabularies of public tokenizers, read from their files."""

from __future__ import annotations

import json
import os


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for characters from number 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the tokens by their bytes, and those of the added tokens by their text."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    added = {token["content"]: token["id"] for token in parts["added_tokens"]}
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): n for token, n in parts["model"]["vocab"].items() if token not in added}, added
