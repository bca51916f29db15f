"""A SentencePiece model whose pieces never reach from one word into the next."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import Chunks, split_chunks

# The character that represents a space inside pieces.
MARKER = "▁"

DEFAULT_FILE = "piece_bpe_32k.model"

# Any normalisation beyond inserting space markers changes this text.
_PROBE_TEXT = " A  \tﬁ é\n "

_CHUNKS_PER_BATCH = 2**15


@lru_cache(maxsize=4)
def _load_processor(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@dataclass(frozen=True)
class PieceModel:
    """The bytes of a model file, serialised with each task so executors do not need the file."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @property
    def processor(self) -> SentencePieceProcessor:
        return _load_processor(self.content)

    def text_pieces(self) -> list[str]:
        """Return all but the control, unknown and byte pieces, with markers replaced by spaces."""
        model = self.processor
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        return [
            model.id_to_piece(piece_id).replace(MARKER, " ")
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        ]

    def require_separable(self) -> None:
        """Raise ``ValueError`` if encoding by chunk could differ from encoding the whole text."""
        if self.processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", MARKER
        ):
            raise ValueError(
                "the model must mark spaces and the start, and change nothing else"
            )
        if any(" " in piece.lstrip(" ") for piece in self.text_pieces()):
            raise ValueError(
                "the model has pieces that reach from one word into the next"
            )

    def chunks(self, texts: pa.StringArray) -> Chunks:
        """Split texts into word chunks, treating any marker in the input as a space."""
        return split_chunks(pc.replace_substring(texts, MARKER, " "))

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode each chunk as a list of piece ids."""
        model = self.processor
        ids_type = pa.list_(pa.int32())
        marker_ids = [model.piece_to_id(MARKER)]
        batches = [pa.array([], ids_type)]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            # SentencePiece adds the leading marker itself, except for empty input.
            stripped = [
                chunk[1:]
                for chunk in chunks.slice(start, _CHUNKS_PER_BATCH).to_pylist()
            ]
            encoded = model.encode(stripped, num_threads=1)
            batches.append(pa.array([ids or marker_ids for ids in encoded], ids_type))
        return pa.concat_arrays(batches)
