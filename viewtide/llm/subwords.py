"""Wrappers that expose the pipeline steps of pretrained ``tokenizers`` and ``sentencepiece`` subword tokenizers."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Byte-level vocabularies encode printable bytes as themselves and all others as characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# In a ``tokenizers`` pipeline, splitting steps end a pre-token at every space after a word, and local steps never
# cross such a space. Text can safely be split there if the pipeline has a splitting step and no unrecognized steps.
_WORDS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORDS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class TokenizerFile:
    """An in-memory tokenizer file. Its content is serialized with the job, so executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file from the given path, falling back to ``$TOKENIZER_DIR``."""
        path = (
            Path(name)
            if Path(name).exists()
            else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        )
        if path.suffix not in _MODEL_CLASS_BY_SUFFIX:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    def model(self) -> HuggingFaceModel | SentencePieceModel:
        """Return the tokenizer, cached per process."""
        return _load_model(self)


class HuggingFaceModel:
    """A ``tokenizers`` tokenizer. If ``cuts_at_words`` is true, splitting into ``SegmentedTexts`` preserves tokens."""

    prefix = ""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._normalizer, self._splitter = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        self._merges = self._tokenizer.model
        steps = [
            *_get_pipeline_steps(self._normalizer),
            *_get_pipeline_steps(self._splitter),
        ]
        self.cuts_at_words = any(
            _step_matches_any(step, _SPLITTING_STEPS) for step in steps
        ) and all(
            _step_matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps
        )
        added = self._tokenizer.get_added_tokens_decoder().values()
        self.cuts_at_words &= not any(
            token.rstrip or token.single_word or " " in token.content for token in added
        )
        variants = {
            variant
            for token in added
            for variant in (token.content, self._normalized(token.content))
        }
        self._added = re.compile("|".join(map(re.escape, variants)) or "(?!)")

    def strings(self) -> list[str]:
        """Return the vocabulary in pre-token form."""
        suffix = getattr(self._merges, "end_of_word_suffix", None) or ""
        return sorted(
            {
                token.removesuffix(suffix)
                for token in self._tokenizer.get_vocab(with_added_tokens=False)
            }
        )

    def pre_tokens(self, text: str) -> list[str] | None:
        """Normalize and pre-tokenize ``text``, or return None if it may contain a special token."""
        normalized = self._normalized(text)
        if self._added.search(text) or self._added.search(normalized):
            return None
        return (
            [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]
            if self._splitter
            else [normalized]
        )

    def count_merged(self, pre_token: str) -> int:
        """Count the tokens in a pre-token after applying the merges."""
        return len(self._merges.tokenize(pre_token))

    def count_with_specials(self, text: str) -> int:
        """Count the tokens in ``text``, parsing special token strings as special tokens."""
        self._tokenizer.encode_special_tokens = False
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids, treating special token strings as ordinary text."""
        self._tokenizer.encode_special_tokens = True
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token in a byte-level vocabulary, indexed by token id."""
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        decoded = [
            (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if _CHAR_TO_BYTE.keys() >= set(token)
                else token
            )
            for token in tokens
        ]
        return pa.array(decoded, pa.binary())

    def _normalized(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text


class SentencePieceModel:
    """A ``sentencepiece`` model. It prepends a space to every text, so inputs must start with that ``prefix``."""

    prefix = " "

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._pieces = [
            self._processor.id_to_piece(token_id)
            for token_id in range(self._processor.vocab_size())
        ]
        preserves_spaces = self._processor.normalize(" a  b ") == "  a  b ".replace(
            " ", _SPACE_MARKER
        )
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._pieces
        )
        self.cuts_at_words = preserves_spaces and not has_multiword_pieces

    def strings(self) -> list[str]:
        """Return the word-initial pieces in pre-token form."""
        return [
            piece.replace(_SPACE_MARKER, " ")
            for piece in self._pieces
            if piece.startswith(_SPACE_MARKER)
        ]

    def pre_tokens(self, text: str) -> list[str]:
        """Return ``text`` as a single pre-token, since the model has no pre-tokenization step."""
        return [text]

    def count_merged(self, pre_token: str) -> int:
        """Count the tokens in a pre-token after applying the merges."""
        return len(self._ids(pre_token))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids."""
        return list(map(self._ids, texts))

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ")
            )
            for token_id, piece in enumerate(self._pieces)
        ]
        return pa.array(decoded, pa.binary())

    def _ids(self, text: str) -> list[int]:
        return (
            [self._processor.piece_to_id(_SPACE_MARKER)]
            if text == " "
            else self._processor.encode(text[1:])
        )


_MODEL_CLASS_BY_SUFFIX = {".json": HuggingFaceModel, ".model": SentencePieceModel}


@lru_cache(maxsize=2)
def _load_model(file: TokenizerFile) -> HuggingFaceModel | SentencePieceModel:
    return _MODEL_CLASS_BY_SUFFIX[file.suffix](file.content)


def _get_pipeline_steps(component: object | None) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers") or config.get("pretokenizers") or [config]


def _step_matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
