"""Token ids of a text column, with a subword vocabulary of the ``tokenizers`` library.

Byte-level vocabularies split a text before a space that stands between two words, and
between a letter or digit and the punctuation after it. The pieces between such places are
encoded one by one. Corpora repeat the same pieces over and over: each distinct piece is
encoded once and remembered, and a text's ids are put together from them, for a whole column
at once. Texts with any other use of spaces, or with one of the vocabulary's added tokens,
are encoded whole. Both ways give the ids that encoding the whole text gives.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .arrays import text_bytes

#: Pieces remembered in each worker; beyond that, the less used half is forgotten.
CACHE_PIECES = 500_000

#: Pieces encoded together when they are new.
RUN_PIECES = 1_000

#: A space next to other white space, or at the start or end of a text.
_ODD_SPACE = r"(^|[\s\pZ\x0b\x{85}\x{1c}-\x{1f}]) | ([\s\pZ\x0b\x{85}\x{1c}-\x{1f}]|$)"

#: ASCII letters and digits, and ASCII punctuation.
_IS_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_IS_PUNCTUATION = np.array([32 < b < 127 for b in range(256)]) & ~_IS_ALNUM


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes string columns; made once per task from the vocabulary file's path."""

    _shared: dict[str, "TokenEncoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.splits_at_spaces = _is_plain_byte_level(self.tokenizer)
        self.id_bytes = _bytes_of_ids(self.tokenizer) if self.splits_at_spaces else None
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.odd = "|".join([_ODD_SPACE, *(re.escape(t.content) for t in added)])
        # Piece k has the ids from id_ends[k] to id_ends[k + 1] and was met uses[k] times.
        self.known = pa.array([], pa.large_string())
        self.ids, self.id_ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    @classmethod
    def shared(cls, path: str) -> "TokenEncoder":
        """One encoder per worker process and path, kept between tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``i`` has ``ids[offsets[i]:offsets[i+1]]``; NULL has none."""
        column = column.cast(pa.large_string()).fill_null("")
        if self.splits_at_spaces:
            odd = pc.match_substring_regex(column, self.odd).to_numpy(zero_copy_only=False)
        else:
            odd = np.ones(len(column), bool)
        plain = column.filter(pa.array(~odd))
        ids, sizes = self._by_piece(plain) if len(plain) else (np.zeros(0, np.uint32), [])
        lengths = np.zeros(len(column), np.int64)
        lengths[~odd] = sizes
        if not odd.any():
            return ids, np.concatenate([[0], np.cumsum(lengths)])
        whole = self._whole(column.filter(pa.array(odd)).to_pylist())
        lengths[odd] = [len(x) for x in whole]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        out = np.empty(offsets[-1], np.uint32)
        from_plain = np.repeat(~odd, lengths)
        out[from_plain] = ids
        out[~from_plain] = np.concatenate(whole)
        return out, offsets

    def _by_piece(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text) of texts that may be cut into pieces."""
        if len(self.known) > CACHE_PIECES:
            self._forget()
        data, offsets = text_bytes(column)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = data == 0x20
        cut[1:-1] |= _IS_ALNUM[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = _strings(data, bounds)
        # The known pieces come first, so they keep their numbers and new ones follow them.
        n = len(self.known)
        coded = pa.concat_arrays([self.known, pieces]).dictionary_encode()
        self.known = coded.dictionary
        code = coded.indices[n:]
        self._encode_from(n)
        self.uses += np.bincount(code, minlength=len(self.known))
        each = pa.ListArray.from_arrays(pa.array(self.id_ends, pa.int32()), pa.array(self.ids))
        texts = each.take(code)
        ends = np.asarray(texts.offsets, np.int64)[np.searchsorted(bounds, offsets)]
        return texts.flatten().to_numpy(), np.diff(ends)

    def _encode_from(self, n: int) -> None:
        """Encode the known pieces from number ``n`` on, which have no ids yet."""
        data, offsets = text_bytes(self.known[n:])
        if not len(data):
            return
        # Encoded in runs and cut by length: a piece that begins with a space has the same ids
        # after any other piece, and each id stands for a known number of bytes.
        begins = data[offsets[:-1]] != 0x20
        begins[::RUN_PIECES] = True
        runs = _strings(data, np.append(offsets[:-1][begins], len(data)))
        ids = np.concatenate(self._whole(runs.to_pylist()))
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), offsets[1:]) + 1
        self.id_ends = np.concatenate([self.id_ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(ends), np.int64)])

    def _forget(self) -> None:
        keep = self.uses > np.median(self.uses)
        sizes = np.diff(self.id_ends)
        self.known = self.known.filter(pa.array(keep))
        self.ids = self.ids[np.repeat(keep, sizes)]
        self.id_ends = np.concatenate([[0], np.cumsum(sizes[keep])])
        self.uses = self.uses[keep] // 2


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The strings between neighbouring ``bounds`` of UTF-8 bytes."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def _bytes_of_ids(tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level vocabulary stands for."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = np.zeros(max(vocabulary.values()) + 1, np.int64)
    out[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one character a byte
    for at, token in tokenizer.get_added_tokens_decoder().items():
        out[at] = len(token.content.encode())
    return out


def _is_plain_byte_level(tokenizer) -> bool:
    """Whether texts may be cut before single spaces without changing their ids."""
    spec = json.loads(tokenizer.to_str())
    before = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not any(" " in t["content"] for t in spec.get("added_tokens", [])))
