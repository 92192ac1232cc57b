"""Load the vocabulary of a pretrained SentencePiece model."""

import os

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, which it also prepends to every text.
SPACE_MARK = "▁"


def load_model(path: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """Load the model at ``path``, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. The pieces are shipped to the executors.
    """
    model_path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def text_pieces(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Map each text piece to its score, excluding byte, control, unknown and unused pieces."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
