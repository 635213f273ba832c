"""Token ids of whole texts, with equal words encoded once.

The tokenizer must lower-case, drop white space, treat words and the punctuation
around them apart, and pass ASCII letters to its model unchanged and unsplit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from repscope.llm.text import LOWER, hashed, runs, spans

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Words that the tokenizer prepares at once; it takes longer for each word of a very long text.
WORDS_PER_CALL = 200

#: Of each byte: 1 for ASCII letters and digits, 2 for common punctuation, 3 for the apostrophe.
_KINDS = np.zeros(256, np.uint8)
_KINDS[48:58] = _KINDS[65:91] = _KINDS[97:123] = 1
_KINDS[list(b'!"(),-./:;?_')] = 2
_KINDS[ord("'")] = 3


def _ids_of(tokenizer, texts: list[str]) -> list[bytes]:
    """Ids of single words: the model takes ASCII letters as they are, all else is prepared by the tokenizer."""
    out = [np.array([x.id for x in tokenizer.model.tokenize(text.lower())], "<u4").tobytes()
           if text.isascii() and text.isalpha() else None for text in texts]
    others = [k for k, ids in enumerate(out) if ids is None]
    for k in range(0, len(others), WORDS_PER_CALL):
        some = others[k:k + WORDS_PER_CALL]
        for n, ids in zip(some, _prepared(tokenizer, [texts[n] for n in some]), strict=True):
            out[n] = ids
    return out


def _prepared(tokenizer, texts: list[str]) -> list[bytes]:
    """Ids of words of any kind, from one call: a byte that no word has parts them."""
    mark = tokenizer.encode("\0", add_special_tokens=False).ids
    joined = tokenizer.encode_batch_fast([" \0 ".join(texts)], add_special_tokens=False)[0]
    joined = np.array(joined.ids, "<u4")
    ends = np.flatnonzero(joined == mark[0])
    if len(mark) != 1 or len(ends) != len(texts) - 1:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return [joined[a:b].tobytes() for a, b in zip(np.r_[0, ends + 1], np.r_[ends, len(joined)], strict=True)]


def encoder(model: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that gives the ids of each text of a column, in order; null texts are empty.

    ``model`` is the text of a tokenizer file. The function keeps the ids of words it has met.
    """
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_str(model), {}

    def encode(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, starts in runs(column):
            opens, closes = spans(data, starts, cuts=_cuts(data, starts))
            # Special tokens count only in their own case.
            found = hashed(data if b"<|" in data.tobytes() else LOWER[data], starts, opens, closes)
            unique, at, where = np.unique(found.hashes, return_index=True, return_inverse=True)
            keys = unique.tolist()
            new = [k for k, key in enumerate(keys) if key not in known]
            if new:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = range(len(keys))
                texts = [data[a:b].tobytes().decode() for a, b in zip(opens[at[new]], closes[at[new]], strict=True)]
                known.update(zip([keys[n] for n in new], _ids_of(tokenizer, texts), strict=True))
            coded = [known[key] for key in keys]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            flat = np.frombuffer(b"".join(coded), "<u4")
            begin, size = (np.cumsum(sizes) - sizes)[where], sizes[where]
            ends = np.cumsum(size)
            every = flat[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            bound = np.r_[0, ends][found.first].tolist()
            for a, b in zip(bound[:-1], bound[1:], strict=True):
                yield every[a:b]

    return encode


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where ASCII letters or digits meet common punctuation within a row.

    An apostrophe stays with the letters after it, as in "'ll". The signs of special
    tokens, such as "<|", are no such punctuation, so these tokens stay whole.
    """
    kinds = _KINDS[data]
    a, b = kinds[:-1], kinds[1:]
    cut = ((a == 1) & (b > 1)) | ((a == 2) & (b == 1))
    cut[starts[(starts > 0) & (starts < len(data))] - 1] = False
    return np.flatnonzero(cut) + 1
