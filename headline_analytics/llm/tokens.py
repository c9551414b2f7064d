"""Token ids of whole texts, encoded with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: Encoded words that a worker remembers; when there are more, only those of the current texts stay.
REMEMBERED_WORDS = 400_000
#: Characters that are split into words at once; bounds a worker's memory.
BATCH_CHARS = 1_000_000
#: New words that are encoded as one string.
JOINED_WORDS = 500
#: A cut in front of a blank that follows ink, or of an ASCII sign that follows a letter
#: or digit, never divides what the vocabulary's split pattern keeps together.  Other
#: white space can join such blanks.
_CHUNK = re.compile(r"[ \n]*[A-Za-z0-9\xc0-\xd6\xd8-\xf6\xf8-\u024f]++(?![^\x00-\x7f])|[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    The ids equal those of encoding the whole text with ``add_special_tokens``
    off; a special token that is written out in a text has its own id.  Such texts,
    and those with white space other than blanks and line feeds, are encoded as a whole.
    """

    def __init__(self, path: str, dtype: np.dtype = np.uint32):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.added_tokens = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype(dtype).newbyteorder("<")
        self.words: dict[str, bytes] = {}
        self.lengths = self._token_lengths()

    def _token_lengths(self) -> np.ndarray:
        """Bytes of text behind each id; the vocabulary writes one character for each byte."""
        lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            lengths[token_id] = len(token)
        return lengths

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: set[str]) -> None:
        """Encode new words; those led by a blank or line feed are joined and cut apart again."""
        led = [x for x in chunks if x[0] in " \n" and x[-1] not in " \n"]
        alone = list(chunks.difference(led))
        self.words.update(zip(alone, (x.tobytes() for x in self._encode_each(alone)), strict=True))
        groups = [led[k : k + JOINED_WORDS] for k in range(0, len(led), JOINED_WORDS)]
        for group, ids in zip(groups, self._encode_each(["".join(x) for x in groups]), strict=True):
            ends = np.cumsum([len(x.encode()) for x in group])
            cuts = ((np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * self.dtype.itemsize).tolist()
            raw = ids.tobytes()
            self.words.update(zip(group, (raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian ids of each text, one after another; none for null and empty texts."""
        run, size = [], 0
        for text in texts:
            run.append(text or "")
            size += len(run[-1])
            if size >= BATCH_CHARS:
                yield from self._encode_run(run)
                run, size = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, whole: list[str]) -> list[bytes]:
        chunks = [None if _OTHER_SPACE.search(x) or any(t in x for t in self.added_tokens) else _CHUNK.findall(x) for x in whole]
        wanted = set().union(*(x for x in chunks if x))
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {x: self.words[x] for x in wanted.intersection(self.words)}
        self._learn(wanted.difference(self.words))
        find = self.words.__getitem__
        return [self._encode_each([text])[0].tobytes() if x is None else b"".join(map(find, x)) for text, x in zip(whole, chunks, strict=True)]


_encoders: dict[tuple[str, str], WordEncoder] = {}


def encoder(path: str, dtype: np.dtype = np.uint32) -> WordEncoder:
    """This worker's encoder for a vocabulary file, loaded once."""
    key = (path, np.dtype(dtype).str)
    if key not in _encoders:
        _encoders[key] = WordEncoder(path, dtype)
    return _encoders[key]
