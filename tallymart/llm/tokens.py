"""Encode batches of texts as token ids using a `tokenizers` file."""

import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymart.llm import arrays

WORDS_PER_CALL = 256
# Synthetic text that encodes differently word by word unless the tokenizer ignores whitespace.
PROBE_TEXT = " It's a\ttest:  1 2,\n\nnaïve, (a)\x0b\x0c b. \r\nNew York "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from `word_bpe_49k.json` in $TOKENIZER_DIR."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return file.read_text(encoding="utf-8")


class BatchEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace and never merges across it, each distinct word in a batch is
    encoded only once, which produces the same ids several times faster. If it also ignores case and
    splits off trailing periods and commas, "Word," and "word" are treated as the same word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        expected_ids = self._encode(PROBE_TEXT).ids
        per_word_ids = [
            token for word in PROBE_TEXT.split() for token in self._encode(word).ids
        ]
        self.word_by_word = per_word_ids == expected_ids
        self.simplifies = (
            self._encode(self._simplify(pa.array([PROBE_TEXT]))[0].as_py()).ids
            == expected_ids
        )

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text, in input order."""
        if not self.word_by_word:
            yield from (
                np.array(self._encode(text.as_py()).ids, np.uint32) for text in texts
            )
            return
        words = pc.ascii_split_whitespace(
            self._simplify(texts) if self.simplifies else texts
        )
        word_counts = words.value_lengths().to_numpy()
        dict_encoded = words.flatten().dictionary_encode()
        ids, lengths = self._encode_words(dict_encoded.dictionary)
        offsets = arrays.lengths_to_offsets(lengths)
        for codes in np.split(
            dict_encoded.indices.to_numpy(), np.cumsum(word_counts)[:-1]
        ):
            yield ids[arrays.concat_ranges(offsets[codes], lengths[codes])]

    def _simplify(self, texts: pa.Array) -> pa.Array:
        """Lowercase texts and split off trailing periods and commas to reduce distinct words.

        A text is left unchanged if it contains an added token, which must match exactly, or an
        uppercase letter followed by a combining mark, which may compose differently in lowercase.
        """
        lowercased = pc.ascii_lower(texts)
        keep_original = pc.match_substring_regex(texts, r"[A-Z]\pM")
        for token in self.added:
            keep_original = pc.or_(
                keep_original, pc.match_substring(lowercased, token.lower())
            )
        normalized = pc.replace_substring_regex(
            lowercased, r"([a-z])([.,]\s)", r"\1 \2"
        )
        return pc.if_else(keep_original, texts, normalized)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        widths = pc.utf8_length(words).to_numpy() + 1
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = slice(start, start + WORDS_PER_CALL)
            encoding = self._encode(" ".join(words[chunk].to_pylist()))
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.diff(
                    np.searchsorted(
                        token_starts, arrays.lengths_to_offsets(widths[chunk])
                    )
                )
            )
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)
