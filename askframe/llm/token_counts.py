"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory, so large texts are encoded as overlapping chunks.
Tokens near a chunk boundary may be wrong, because it can split a word, a special token or a combining sequence.
However, tokenizers split text into words from left to right and never merge across words. If two chunks agree on a
word's offsets and tokens, far enough from both boundaries, the left chunk is correct up to that word and the right
chunk from that word on, so they are spliced there. If the overlap contains no such word, it is doubled until one is
found or the end of the text is reached.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from askframe.llm.arrays import find_runs
from askframe.llm.columns import sanitize_utf8, with_struct_fields

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# No normalisation rule or split pattern looks further than this many characters past the end of a word.
_LOOKAHEAD = 4
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_CHARS = 64
_WHITESPACE_PROBE = "It's  1234 é́s,\tdon't \n\n(a) 'll\r\n\x0b\x0c!? 文字 "


@dataclass(frozen=True)
class Chunk:
    """The token ids of a text chunk, with each word's character offset and first token index."""

    ids: np.ndarray
    word_starts: np.ndarray
    first_tokens: np.ndarray

    def word(self, index: int) -> tuple[int, list[int]]:
        """Return the next word's start offset and the token ids of the word at ``index``."""
        return (
            self.word_starts[index + 1],
            self.ids[slice(*self.first_tokens[index : index + 2])].tolist(),
        )


class JsonEncoder:
    """An encoder backed by the Hugging Face ``tokenizers`` library."""

    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:stop], add_special_tokens=False)
        first_tokens, _ = find_runs(np.array(encoding.word_ids))
        offsets = np.array(
            [encoding.token_to_chars(token)[0] for token in first_tokens.tolist()], int
        )
        return Chunk(np.array(encoding.ids, int), start + offsets, first_tokens)


class SentencePieceEncoder:
    """An encoder backed by the ``sentencepiece`` library. Words start at its whitespace marker (U+2581)."""

    margin = _LOOKAHEAD

    def __init__(self, model_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_bytes, num_threads=1)

    def ids(self, text: str) -> Sequence[int]:
        return self._processor.encode(text)

    def encode(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._processor.encode(text[start:stop], out_type="offset_mapping")
        first_tokens = np.flatnonzero(
            [piece.startswith("▁") for piece in encoding["pieces"]]
        )
        offsets = np.array(
            [encoding["offsets"][token][0] for token in first_tokens.tolist()], int
        )
        return Chunk(np.array(encoding["ids"], int), start + offsets, first_tokens)


class CachedWordEncoder(dict[str, bytes]):
    """Wraps an encoder that discards whitespace with a bounded cache of packed token ids per word.

    The cache is only used for single-chunk texts. Splicing chunks requires the underlying tokenizer's offsets.
    """

    def __init__(self, encoder: JsonEncoder | SentencePieceEncoder):
        self._encoder = encoder
        self.margin = encoder.margin
        self.encode = encoder.encode
        if list(self.ids(_WHITESPACE_PROBE)) != encoder.ids(_WHITESPACE_PROBE):
            raise ValueError(
                "This tokenizer encodes white space, so its words cannot be encoded apart"
            )

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        packed_ids = array("i", self._encoder.ids(word)).tobytes()
        return (
            self.setdefault(word, packed_ids)
            if len(word) <= _MAX_CACHED_WORD_CHARS
            else packed_ids
        )

    def ids(self, text: str) -> Sequence[int]:
        return np.frombuffer(b"".join(map(self.__getitem__, _words(text))), np.intc)


Encoder = JsonEncoder | SentencePieceEncoder | CachedWordEncoder
ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    by_word: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full ``text``, and ``n_chunks``, the number of chunks encoded.

    ``tokenizer_file`` is the path of a ``.json`` or ``.model`` file, or its name within ``$TOKENIZER_DIR``. It is read
    once and broadcast to the executors. No special tokens are added, and those already in the text follow the
    tokenizer's default handling. ``by_word`` enables a per-task word cache for single-chunk texts, which is much faster.
    It requires a tokenizer that discards whitespace and raises ``ValueError`` otherwise.

    Null and empty texts have zero tokens. There is no shuffle, duplicate rows are retained, and empty input returns an
    empty result. Existing ``n_tokens`` and ``n_chunks`` columns are replaced.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps must be at least one character long")
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"{tokenizer_file} is none of the kinds {', '.join(ENCODERS)}")
    encoder_cls = ENCODERS[path.suffix]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def load_encoder() -> Encoder:
        return (
            CachedWordEncoder(encoder_cls(model_broadcast.value))
            if by_word
            else encoder_cls(model_broadcast.value)
        )

    def count_text_tokens(encoder: Encoder, text: str) -> dict[str, int]:
        lengths = list(
            map(len, encode_in_chunks(encoder, text, chunk_chars, overlap_chars))
        )
        return {"n_tokens": sum(lengths), "n_chunks": len(lengths)}

    @arrow_udf("n_tokens long, n_chunks long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            yield pa.array([count_text_tokens(encoder, text.as_py()) for text in texts])

    # Validate the tokenizer on the driver so that it fails here rather than in every task.
    load_encoder()
    return with_struct_fields(docs, count_tokens_udf(sanitize_utf8()))


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[Sequence[int]]:
    """Yield the text's token ids one chunk at a time. The next chunk overlaps the current one from ``next_start``."""
    start = 0
    next_start = chunk_chars
    stop = chunk_chars + overlap_chars
    if stop >= len(text):
        yield encoder.ids(text)
        return
    chunk = encoder.encode(text, start, stop)
    first_token = 0
    while stop < len(text):
        next_chunk = encoder.encode(text, next_start, stop + chunk_chars)
        splice_point = _find_splice_point(
            chunk,
            first_token,
            next_chunk,
            next_start + encoder.margin,
            stop - encoder.margin,
        )
        if splice_point is None:
            stop += stop - next_start
            chunk = encoder.encode(text, start, stop)
            continue
        yield chunk.ids[first_token : splice_point[0]]
        chunk = next_chunk
        first_token = splice_point[1]
        start = next_start
        stop = stop + chunk_chars
        next_start = stop - overlap_chars
    yield chunk.ids[first_token:]


def _find_splice_point(
    left: Chunk, first_token: int, right: Chunk, min_offset: int, max_offset: int
) -> tuple[int, int] | None:
    """Find a word within the offset bounds that both chunks encode identically; return its token index in each."""
    common_starts = np.intersect1d(
        left.word_starts[:-1], right.word_starts[:-1], return_indices=True
    )
    for offset, left_idx, right_idx in zip(*common_starts):
        in_bounds = (
            min_offset <= offset and left.word_starts[left_idx + 1] <= max_offset
        )
        if (
            in_bounds
            and left.first_tokens[left_idx] >= first_token
            and left.word(left_idx) == right.word(right_idx)
        ):
            return left.first_tokens[left_idx], right.first_tokens[right_idx]
    return None


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")
