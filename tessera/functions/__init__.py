"""Column expressions: parsing, string shaping and keyed hashing."""

from tessera.functions.hashing import in_training, key_unit, split_label
from tessera.functions.parsing import day_first_timestamp, decimal_comma, int_div, money, text_to_int
from tessera.functions.strings import capitalize_words, characters, space_tokens, title_words

__all__ = [
    "capitalize_words", "characters", "day_first_timestamp", "decimal_comma", "in_training",
    "int_div", "key_unit", "money", "space_tokens", "split_label", "text_to_int", "title_words",
]
