"""Tokenizer vocabulary files, read once where the job starts and shipped to the tasks."""

from __future__ import annotations

import base64
import os
from pathlib import Path

LARGEST = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_shared_file(path: str) -> bytes:
    """The content of a vocabulary file, which must be small enough to broadcast."""
    if os.path.getsize(path) > LARGEST:
        raise ValueError(f"{path} is larger than {LARGEST} bytes")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: a base64 token and a number a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
