"""Read the vocabularies of public byte-level tokenizers.

Vocabularies are read on the driver and broadcast, so executors do not need a local copy of the
file.
"""

import base64
import os
from pathlib import Path

from placeloom.errors import SpecError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def vocabulary_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SpecError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return Path(directory) / file_name


def read_pieces(path: str | Path) -> list[bytes]:
    """Return a rank file's tokens in rank order. Each line holds a base64 token and its rank."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise SpecError(f"{path} is too large to be broadcast as a vocabulary")
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(lines))):
        raise SpecError(
            f"the ranks in {path} must count from 0 without gaps or repeats"
        )
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) < 256:
        raise SpecError(
            f"{path} must hold every single byte, or some texts cannot be spelled"
        )
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
