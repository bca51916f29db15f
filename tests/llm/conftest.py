"""Shared tokenizer fixture."""

import pytest

from tillbook.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel.load()
