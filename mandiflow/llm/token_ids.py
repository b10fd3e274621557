"""Token ids of many texts with a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stand in a list of words for "no space before this" and for the end of a text.
_BARE, _END = "\x01", "\x02"
#: Punctuation after a Latin letter or digit, where a new token begins.
_MARK = r"""([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([!"'(),./:;?-])"""
#: Where tokens end around white space; its last space belongs to the word after it.
_AROUND_SPACE = re.compile(r"(?<=[^ \t\n\r\xa0])(?=[ \t\n\r\xa0])|(?<=[ \t\n\r\xa0])(?=[ \t\n\r\xa0][^ \t\n\r\xa0])|(?<=[\t\n\r\xa0])(?=[^ \t\n\r\xa0])")
#: With one of these in it, a text is cut by the pattern above instead of at single spaces and line ends.
_TOUCHING = ("  ", " \n", "\n ", "\n\n\n", "\t", "\r", "\xa0")
_RARE_SPACE = "\x0b\x0c\x1c\x1d\x1e\x1f\x85\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts with the tokenizer in ``path``, remembering the ids of words already seen.

    The tokenizer never joins a word with the space after it, nor with the
    punctuation or line end after it, so the ids of a text are those of such
    parts, one after another. New parts are encoded many at a time.
    When more than ``remembered`` parts are new since the last time, those not
    used since are forgotten. Texts with rare kinds of white space or the name of
    a special token, and all texts of a tokenizer with other rules, are encoded as
    a whole. The name of a special token gives that token's id, as in a plain call
    of the tokenizer.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        rules = self.tokenizer.pre_tokenizer
        self.in_parts = isinstance(rules, ByteLevel) and rules.use_regex and not rules.add_prefix_space and self.tokenizer.normalizer is None
        self.uncut = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] + [*_RARE_SPACE, _BARE, _END]
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spaced, self.line = np.array([t.startswith("Ġ") for t in tokens]), np.array([t == "Ċ" for t in tokens])
        # Parts that begin with a space are kept without it, all others with a mark before them.
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = remembered

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of ``words``, which are not in ``seen``."""
        seen, older = self.seen, self.older
        new = []
        for word in words:
            if word in older:
                seen[word] = older[word]
            else:
                new.append(word)
        bare = [w for w in new if w[:1] == _BARE and not w[1:].isspace() and w != _BARE]
        spaced = [w for w in new if w and w[0] != _BARE]
        alone = [w for w in new if not w or w == _BARE or w[0] == _BARE and w[1:].isspace()]
        for words, lead, begins, skipped in (spaced, " ", self.spaced, 0), (bare, "\n", self.line, 4):
            runs = [words[at : at + 500] for at in range(0, len(words), 500)]
            for at in range(0, len(runs), 32):  # the tokenizer's own results are large
                some = runs[at : at + 32]
                joined = [lead + lead.join(run).replace(_BARE, "") for run in some]
                for run, ids in zip(some, self._encode(joined), strict=True):
                    starts = np.flatnonzero(begins[np.frombuffer(ids, np.uint32)]) * 4
                    if len(starts) == len(run):
                        seen.update(zip(run, [ids[a + skipped : b] for a, b in pairwise([*starts.tolist(), len(ids)])], strict=True))
                    else:
                        alone += run
        seen.update(zip(alone, self._encode([w[1:] if w[:1] == _BARE else " " + w for w in alone]), strict=True))

    def _plain(self, texts: list[str], end: bytes) -> list[np.ndarray]:
        """The ids of texts in which all white space is single spaces and one or two line ends."""
        marked = pc.replace_substring_regex(pa.array([f"{_BARE}{t} {_END}" for t in texts], pa.large_string()), _MARK, rf"\1 {_BARE}\2")
        split = pc.split_pattern(pc.replace_substring(marked, "\n", f" {_BARE}\n {_BARE}"), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.seen[_END] = end
        self._learn([w for w in words if w not in self.seen])
        ids = pa.array(map(self.seen.__getitem__, words), pa.large_binary()).take(coded.indices)
        edges = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()] // 4
        return [np.frombuffer(ids.buffers()[2], "<u4", b - a, a * 4) for a, b in pairwise(edges.tolist())]

    def __call__(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text, and ``end`` after them, as unsigned 32-bit integers."""
        if len(self.seen) > self.remembered:
            self.seen, self.older = {}, self.seen
        last, plain, cut, whole = np.uint32(end).tobytes(), [], {}, []
        for i, text in enumerate(texts):
            if not self.in_parts or any(map(text.__contains__, self.uncut)):
                whole.append(i)
            elif text.endswith("\n\n") or any(map(text.__contains__, _TOUCHING)):
                parts = _AROUND_SPACE.split(text)
                cut[i] = [p[1:] if p[:1] == " " and not p.isspace() else _BARE + p for p in parts]
            else:
                plain.append(i)
        found = dict(zip(plain, self._plain([texts[i] for i in plain], last), strict=True)) if plain else {}
        self._learn(set(chain.from_iterable(cut.values())).difference(self.seen))
        found |= {i: np.frombuffer(b"".join([*map(self.seen.__getitem__, parts), last]), "<u4") for i, parts in cut.items()}
        found |= {i: np.frombuffer(ids + last, "<u4") for i, ids in zip(whole, self._encode([texts[i] for i in whole]), strict=True)}
        return [found[i] for i in range(len(texts))]


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks that a process runs, so that later ones know the words of earlier ones."""
    return Encoder(path, 600_000)
