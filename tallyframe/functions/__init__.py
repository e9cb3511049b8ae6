"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from tallyframe.functions.text import split_words, utf16_length, register_value_length
from tallyframe.functions.paths import parent_path, base_name
from tallyframe.functions.hashing import seeded_hash32

__all__ = [
    "split_words",
    "utf16_length",
    "register_value_length",
    "parent_path",
    "base_name",
    "seeded_hash32",
]
