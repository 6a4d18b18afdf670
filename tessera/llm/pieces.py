"""What SentencePiece encoding and token counting share: the model and its marked words.

A model whose pieces carry the word marker only at their start can never join characters
across the start of a marked word. Each marked word is then segmented on its own, and the
results put side by side equal the segmentation of the whole text.
"""

from __future__ import annotations

import os
import re

import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb

MARKER = "▁"
MARKED_WORDS = re.compile(" +[^ ]*")


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the tasks in its place."""
    with open(path, "rb") as f:
        return f.read()


def default_model_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def parse(model: bytes) -> model_pb.ModelProto:
    proto = model_pb.ModelProto()
    proto.ParseFromString(model)
    return proto


def check_splits_at_markers(model: bytes) -> None:
    """Refuse a model under which marked words can't be segmented one by one."""
    proto = parse(model)
    spec = proto.normalizer_spec
    plain = (spec.name == "identity" or not spec.precompiled_charsmap) and not spec.remove_extra_whitespaces
    crossing = [p.piece for p in proto.pieces if re.search(f"[^{MARKER}]{MARKER}", p.piece)]
    if not plain or not spec.add_dummy_prefix or not spec.escape_whitespaces or crossing:
        raise ValueError("the model normalises text or has pieces that cross a word marker")


def word_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model without its added first marker, for words that bring their own."""
    proto = parse(model)
    proto.normalizer_spec.add_dummy_prefix = False
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def marked_words(text: str) -> list[str]:
    """Cut a text into words that each begin with their blanks; the first gets the one that
    the model adds. Joined, they are the text with one blank before it."""
    if not text:
        return []
    return MARKED_WORDS.findall(" " + text.replace(MARKER, " "))
