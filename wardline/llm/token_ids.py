"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

import os
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardline.errors import UsageError
from wardline.llm.words import WHITESPACE, TokenIdCache, SpacedWords

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ENCODE_BATCH_SIZE = 512
_PUNCTUATION = b"!#$%&)*,.:;?"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TOKENIZER_PROBE_TEXT = (
    "One of the  two,\n\nit's 12 345\tcafé ünd \u00a0 x;\r\nin the end. "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise UsageError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer that is serialized with its definition, so executors do not need a copy of the file."""

    definition: str
    by_word: bool

    @classmethod
    def from_file(cls, path: str, by_word: bool = True) -> "TextEncoder":
        """Load a tokenizer. ``by_word`` encodes each distinct word in a batch once, which is several times faster.

        Disable it if a token can span a word and the whitespace or punctuation that follows.
        """
        definition = Path(path).read_text("utf-8")
        sample = pa.array([_TOKENIZER_PROBE_TEXT])
        if by_word and cls(definition, True).encode(sample) != cls(
            definition, False
        ).encode(sample):
            raise UsageError(
                f"The tokens of {path} reach across words; load it with by_word=False"
            )
        return cls(definition, by_word)

    def encode(self, texts: pa.Array, cache: TokenIdCache | None = None) -> pa.Array:
        """Return each text's token IDs, without truncating or adding special tokens. Null texts yield empty lists."""
        if not self.by_word:
            return self._encode_each(texts.fill_null(""))
        words = SpacedWords(texts, WHITESPACE, _PUNCTUATION)
        return words.join(
            (cache or TokenIdCache()).encode(words.distinct, self._encode_each)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        """Encode each string independently.

        Space-prefixed Latin words are passed directly to the model, at a quarter of the full pipeline's cost.
        """
        tokenizer = self._tokenizer
        char_map = self._spelling
        tokenize = tokenizer.model.tokenize
        list_type = pa.list_(pa.uint32())
        latin_mask = pc.match_substring_regex(
            texts, f"^ [{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)

        def encode_text(text: str, is_latin_word: bool) -> list[int]:
            if is_latin_word and char_map:
                return [token.id for token in tokenize(text.translate(char_map))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        encoded = [pa.array([], list_type)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = slice(start, start + _ENCODE_BATCH_SIZE)
            encoded.append(
                pa.array(
                    map(
                        encode_text,
                        texts[batch].to_numpy(zero_copy_only=False),
                        latin_mask[batch],
                    ),
                    list_type,
                )
            )
        return pa.concat_arrays(encoded)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        return _get_model_char_map(self._tokenizer) if self.by_word else None


def _get_model_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each character of a space-prefixed Latin word to its normalized, pre-tokenized form.

    Returns None if the tokenizer might split such a word before passing it to the model.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    prefix = "".join(pre_tokenize(" a"))
    char_map = {
        ord(letter): "".join(pre_tokenize(" a" + letter)).removeprefix(prefix)
        for letter in _LATIN_LETTERS
    }
    char_map[ord(" ")] = prefix.removesuffix(char_map[ord("a")])
    probe = " " + _LATIN_LETTERS + _LATIN_LETTERS[::-1]
    has_latin_added_tokens = any(
        set(token.content) <= set(probe)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        char_map
        if pre_tokenize(probe) == [probe.translate(char_map)]
        and not has_latin_added_tokens
        else None
    )
