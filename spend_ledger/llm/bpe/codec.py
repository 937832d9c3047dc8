"""Encode and decode slices of texts with a byte-level BPE tokenizer that uses an end-of-word suffix.

The tokenizer is defined by a `tokenizers` JSON file. It applies NFC normalization, lowercases, splits
words by regex and drops whitespace. A text's tokens are therefore the concatenated tokens of its
whitespace-separated chunks, so each distinct chunk in a slice is encoded only once.
"""

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from spend_ledger.llm.batches import Words, sizes_to_offsets, ranges
from spend_ledger.llm.bpe.merging import Merges

# Matches chunks of precomposed Latin characters that all Unicode versions lowercase and classify identically.
# Other chunks, including any with the `<` that starts a special token, fall back to the tokenizer's own rules.
_PLAIN_TEXT_PATTERN = r"^[\x{21}-\x{3B}\x{3D}-\x{7E}\x{A1}-\x{12F}\x{131}-\x{17F}]+$"
# Fast path: the most common plain chunk, a word with optional trailing punctuation, skips the tokenizer's regex.
_PUNCTUATION = '.,;:!?")'
_WORD_PATTERN = rf"^\pL+[{_PUNCTUATION}]*$"


class Codec:
    """A BPE encoder and decoder built from a tokenizer's vocabulary and merges."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        require_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = Merges(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        self.inner_bytes = np.array(
            [vocabulary[symbol] for symbol in _bytes_to_unicode()], np.int32
        )
        self.final_bytes = np.array(
            [vocabulary[symbol + self.suffix] for symbol in _bytes_to_unicode()],
            np.int32,
        )
        self.pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.specials).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks = Words.of(texts)
        words = self._split(chunks.distinct)
        token_ids, word_offsets = self._encode_words(words.distinct)
        token_ids, chunk_offsets = _gather_text_tokens(token_ids, word_offsets, words)
        token_ids, text_offsets = _gather_text_tokens(token_ids, chunk_offsets, chunks)
        return pa.ListArray.from_arrays(text_offsets, token_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens, skipping null and unknown ids. A null list counts as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids[is_known])), " "
        )

    def _split(self, chunks: pa.Array) -> Words:
        """Split each chunk into normalized words and special tokens."""
        chunks = chunks.cast(pa.string())
        lowercased = pc.utf8_lower(chunks)
        is_plain = pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN)
        delimited = pc.replace_substring_regex(
            lowercased, f"[{_PUNCTUATION}]+$", r" \0"
        )
        needs_regex = pc.and_not(
            is_plain, pc.match_substring_regex(lowercased, _WORD_PATTERN)
        )
        needs_fallback = pc.invert(is_plain)
        for mask, source, split in (
            (needs_regex, lowercased, self.pattern.findall),
            (needs_fallback, chunks, self._split_unusual),
        ):
            replacements = [
                " ".join(split(chunk))
                for chunk in source.filter(mask).to_numpy(zero_copy_only=False)
            ]
            delimited = pc.replace_with_mask(
                delimited, mask, pa.array(replacements, pa.string())
            )
        return Words.of(delimited)

    def _split_unusual(self, chunk: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self.specials:
                words.append(part)
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids for `words` and each word's offset into them."""
        special_idx = (
            pc.index_in(words, pa.array(self.specials, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        masked_words = pc.if_else(special_idx < 0, words, "?")
        offsets = sizes_to_offsets(pc.binary_length(masked_words).to_numpy())
        word_bytes = np.frombuffer(
            masked_words.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        symbols = self.inner_bytes[word_bytes]
        symbols[offsets[1:] - 1] = self.final_bytes[word_bytes[offsets[1:] - 1]]
        symbols[offsets[:-1][special_idx >= 0]] = np.array(
            list(self.specials.values())
        )[special_idx[special_idx >= 0]]
        return self.merges.apply(symbols, offsets)

    @cached_property
    def _rules(self) -> Tokenizer:
        """The tokenizer's normalizer and pre-tokenizer, loaded without its vocabulary."""
        overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return Tokenizer.from_str(json.dumps(json.loads(self.definition) | overrides))

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


@lru_cache(maxsize=2)
def load_codec(definition: str) -> Codec:
    """Return the codec for a tokenizer's JSON definition, cached per process."""
    return Codec(definition)


def _gather_text_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of each distinct word into token ids and offsets for each text in `words`."""
    sizes = np.diff(offsets)[words.ids]
    return (
        token_ids[ranges(offsets[words.ids], sizes)],
        sizes_to_offsets(sizes)[words.offsets],
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def require_supported(config: dict) -> None:
    """Raise `ValueError` if the tokenizer config does not match the pipeline in the module docstring."""

    def get_step_types(stage: str, key: str) -> list[str]:
        return [step["type"] for step in (config[stage] or {}).get(key, [])]

    is_supported = (
        config["model"].get("end_of_word_suffix")
        and get_step_types("normalizer", "normalizers")
        == ["NFC", "Replace", "Lowercase"]
        and get_step_types("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        and all(token["content"].startswith("<") for token in config["added_tokens"])
        and config["decoder"] is None
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a lower-casing byte-level BPE with word ends and no decoder"
        )
