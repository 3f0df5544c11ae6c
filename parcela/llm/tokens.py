"""Token ids of texts, encoding each distinct word once.

Both tokenizer families split a text at white space before they merge
anything, so a text's ids are its words' ids joined together.  Natural text
repeats its words; remembering a word's ids saves most of the merge work.
Plain words also skip the bookkeeping of text positions and go straight to
the tokenizer's merge model.  Texts with unusual white space are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct

# Words kept at most; the memory is emptied when full (about 200 bytes a word).
MEMORY_WORDS = 400_000
# Longer words hardly repeat and are not kept.
LONGEST_KEPT = 48

# Western letters with at most a space before and a full stop or comma after
# them: both families cut these between the letters and the mark.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

# Marks where to cut a text; a text that holds it is encoded whole.
_CUT = "\0"


class _Forms(dict):
    """How the merge model sees a character, asked of the tokenizer once for each."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = chr(code)
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        self[code] = "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return self[code]


class TextEncoder(dict):
    """Encodes texts with one tokenizer file into little-endian unsigned 32-bit ids.

    As a dictionary it holds the ids of the words it has met.
    """

    def __init__(self, path: str):
        super().__init__()
        # Spark runs one such process for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Text that spells a special token is ordinary text.
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._merge, self._forms = self._tokenizer.model.tokenize, _Forms(self._tokenizer)
        self._drops_spaces = self._whole("a b") == self._whole("a  b")

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            ids = self._whole(word)
        else:
            tokens = self._merge(plain[1].translate(self._forms))
            if plain[2]:
                tokens += self._merge(plain[2].translate(self._forms))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes an id."""
        if len(self) > MEMORY_WORDS:
            self.clear()
        words = text.split()
        # Only single spaces and line ends between words keep them independent.
        if " ".join(words) != text.replace("\n", " ") or _CUT in text:
            return self._whole(text)
        if not self._drops_spaces:
            # A word takes the space or line end before it.
            words = text.replace(" ", _CUT + " ").replace("\n", _CUT + "\n").split(_CUT)
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)
