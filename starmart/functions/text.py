"""Normalization of names, addresses and phone numbers for matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7
UPPERCASE_WORD_PATTERN = r"(?<![\p{L}\p{M}])\p{Lu}+(?![\p{L}\p{M}])"
COMBINING_ACCENTS = "[\u0300-\u036f]"


def normalize_phone(phone: str) -> Column:
    """Extract a phone number's ASCII digits; null if too few or all identical (a placeholder)."""
    digits = f"regexp_replace({phone}, '[^0-9]', '')"
    not_placeholder = f"replace({digits}, left({digits}, 1)) <> ''"
    return F.expr(
        f"IF(length({digits}) >= {MIN_PHONE_DIGITS} AND {not_placeholder}, {digits}, NULL)"
    )


def normalize_ascii_text(text: str) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces; null if the result is empty."""
    lowered = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.nullif(F.trim(F.regexp_replace(lowered, " +", " ")), F.lit(""))


def normalize_unicode_text(text: Column | str) -> Column:
    """Case-fold Unicode text and strip accents and extra whitespace; null if it becomes empty."""

    # Spark has no built-in function for Unicode normalization.
    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        decomposed = values.astype("string").str.normalize("NFKD").str.casefold()
        unaccented = decomposed.str.replace(COMBINING_ACCENTS, "", regex=True)
        return (
            unaccented.str.replace(r"\s+", " ", regex=True)
            .str.strip()
            .replace("", pd.NA)
        )

    return normalize(text)


def extract_acronyms(name: str) -> Column:
    """Extract uppercase words, such as AB in AB Ltd; null if the entire name is uppercase."""
    words = F.regexp_extract_all(name, F.lit(UPPERCASE_WORD_PATTERN), 0)
    return F.when(F.col(name) != F.upper(name), F.array_join(words, " "))


def fuzzy_match_keys(text: str, exact_words: str = "NULL") -> Column:
    """Return blocking keys: the text's hash, followed by hashes of its single-character deletions.

    Two texts of any length share a key if they differ by one inserted, deleted, substituted or
    moved character. Deletions must leave the space-separated `exact_words` intact.
    """
    variant = f"overlay({text} PLACING '' FROM at FOR 1)"
    words_intact = f"forall(split({exact_words}, ' '), word -> contains({variant}, word)) IS NOT FALSE"
    positions = f"filter(sequence(1, length({text})), at -> {words_intact})"
    variant_hashes = f"transform({positions}, at -> xxhash64({variant}))"
    return F.expr(f"array_union(array(xxhash64({text})), {variant_hashes})")
