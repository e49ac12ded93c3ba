"""Token ids of whole texts, as little-endian unsigned 32-bit bytes.

Texts are encoded by the ``tokenizers`` library. Where the tokenizer drops white
space and splits at it (``drops_white_space``), a text's ids are those of its
words one after the other, so each distinct word is encoded once per worker and
looked up afterwards; that is several times faster than encoding every text
whole. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_TOKENIZER = "word_bpe_49k.json"
# Words whose ids a worker remembers; beyond it, it starts over.
REMEMBERED_WORDS = 500_000
# Split pattern of word tokenizers that drop white space.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for lower-case text of ASCII and precomposed Latin-1 letters.
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default the word tokenizer in ``$TOKENIZER_DIR``.

    It is read where the job is defined and sent along with the tasks (one or two
    megabytes), so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def drops_white_space(spec: dict) -> bool:
    """Whether the ids of a text are those of its white-space separated words in a row."""
    normalizers = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": WORD_SPLIT}
        and splits[0]["behavior"] == "Removed"
        and splits[0]["invert"]
        and not splits[1]["use_regex"]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Callable[[Iterable[bytes | None]], list[bytes]]:
    """A function from UTF-8 texts (null: empty) to their ids, without special tokens added."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    whole = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)

    if not drops_white_space(spec):
        return lambda texts: [_as_bytes(whole.encode((t or b"").decode("utf-8", "replace"), add_special_tokens=False).ids) for t in texts]

    # Plain lower-case pieces need no normalizing and no further splitting: the model
    # takes them as they are, with their bytes written as the byte-level step writes them.
    merge = whole.model.tokenize
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    written = {i: byte_level.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
    special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)").search
    known_words: dict[bytes, bytes] = {}
    known_pieces: dict[str, bytes] = {}

    def learn(words: set[bytes]) -> None:
        if len(known_pieces) > REMEMBERED_WORDS:
            known_pieces.clear()
        for raw in words:
            word = raw.decode("utf-8", "replace")
            if not _PLAIN_WORD(word) or special(word):
                known_words[raw] = _as_bytes(whole.encode(word, add_special_tokens=False).ids)
                continue
            ids = []
            for piece in _PLAIN_SPLIT.findall(word.lower()):
                if (found := known_pieces.get(piece)) is None:
                    tokens = merge(piece if piece.isascii() else piece.translate(written))
                    found = known_pieces[piece] = _as_bytes([t.id for t in tokens])
                ids.append(found)
            known_words[raw] = b"".join(ids)

    def encode(texts: Iterable[bytes | None]) -> list[bytes]:
        out = []
        for text in texts:
            words = (text or b"").split()  # at ASCII white space; words with other white space stay whole
            if len(known_words) > REMEMBERED_WORDS:
                known_words.clear()
            if new := set(words).difference(known_words):
                learn(new)
            out.append(b"".join(map(known_words.__getitem__, words)))
        return out

    return encode
