"""Vectorized line-level counts and features for the non-blank lines of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    Words,
    to_binary_array,
    hash_windows,
    is_space,
    mix64,
    owners,
    duplicate_mask,
    split_words,
    sum_ranges,
    to_terminated_bytes,
)

# Characters that are common in markup and tables but rare in prose.
SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 3

FEATURES = (
    "bias",
    "log_words",
    "word_length",
    "ends_sentence",
    "symbols",
    "punctuation",
    "digits",
    "capitals",
    "repeated_words",
    "repeated_line",
)

_CHARACTER_CLASSES = {
    "symbols": SYMBOLS,
    "punctuation": "".join(sorted(set(string.punctuation) - set(SYMBOLS + ".,'"))),
    "digits": string.digits,
    "capitals": string.ascii_uppercase,
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _number


@dataclass(frozen=True)
class LineMetrics:
    """Per-line counts and features; ``bounds`` holds the line offsets of each text."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    def totals(self) -> dict[str, np.ndarray]:
        """Return the counts summed per text."""
        return {
            name: sum_ranges(values, self.bounds)
            for name, values in self.counts.items()
        }


def measure_lines(texts: pa.StringArray) -> LineMetrics:
    """Split the texts on line feeds and compute metrics for each non-blank line."""
    data, text_byte_bounds = to_terminated_bytes(texts)
    words = split_words(data, text_byte_bounds)
    line_byte_bounds = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    line_word_bounds = np.searchsorted(words.starts, line_byte_bounds)
    text_line_bounds = np.searchsorted(line_byte_bounds, text_byte_bounds)

    space_mask = is_space(data)
    is_char_start = ~space_mask & (data & 0xC0 != 0x80)
    class_counts = _count_character_classes(data, line_byte_bounds)
    counts = {
        "n_words": np.diff(line_word_bounds),
        "word_chars": sum_ranges(is_char_start, line_byte_bounds),
        "n_symbols": class_counts["symbols"],
        "n_dup_lines": _duplicate_line_mask(
            to_binary_array(data, line_byte_bounds), text_line_bounds
        ),
        "n_repeat_words": sum_ranges(_repeated_window_mask(words), line_word_bounds),
    }
    non_blank = np.flatnonzero(counts["n_words"])
    counts = {name: values[non_blank] for name, values in counts.items()}

    word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1])
    last_byte = data[word_ends[line_word_bounds[non_blank + 1] - 1]]
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    features = {
        "bias": np.ones(len(non_blank)),
        "log_words": np.minimum(np.log(n_words), 4) / 4,
        "word_length": np.minimum(n_chars / n_words, 20) / 20,
        "ends_sentence": np.isin(last_byte, list(b".?!")),
        **{
            name: np.sqrt(values[non_blank] / n_chars)
            for name, values in class_counts.items()
        },
        "repeated_words": counts["n_repeat_words"] / n_words,
        "repeated_line": counts["n_dup_lines"],
    }
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return LineMetrics(
        np.searchsorted(non_blank, text_line_bounds), counts, feature_matrix
    )


def _count_character_classes(
    data: np.ndarray, line_byte_bounds: np.ndarray
) -> dict[str, np.ndarray]:
    class_ids = _BYTE_TO_CLASS.take(data)
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), line_byte_bounds)
        )
        for class_id, name in enumerate(_CHARACTER_CLASSES, start=1)
    }


def _duplicate_line_mask(
    lines: pa.BinaryArray, text_line_bounds: np.ndarray
) -> np.ndarray:
    """Flag lines that duplicate an earlier line of the same text."""
    keys = (
        owners(text_line_bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Flag words in any n-gram that repeats within its text, comparing by 64-bit hash."""
    text_indices = owners(words.bounds)
    window_hashes = hash_windows(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] + mix64(text_indices[starts].view(np.uint64))
    order = np.argsort(keys)
    repeated_starts = starts[order[duplicate_mask(keys[order])]]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
